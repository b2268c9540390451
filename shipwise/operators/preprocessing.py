"""Training-set preparation: exact split, target clipping, ordinal encoding,
median imputation and standardisation of the 17 model inputs.

Every fitted statistic is an aggregate computed by Spark; only the small fitted
state (bounds, vocabularies, medians, means and scales) reaches the driver, and
it is applied back as column expressions, so transforming a table is one
narrow stage.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.functions.stats import exact_percentiles
from shipwise.operators.features import CATEGORICALS, FEATURES, NUMERIC_FEATURES

SPLITS = ("train", "validation", "test")
# Split buckets: the top bits of the row hash. Bucket counts are the only
# thing collected to find the exact split boundaries.
SPLIT_BUCKET_BITS = 16
# Ordinal codes are for categorical columns; a column with more distinct
# values than this is refused rather than pulled into the fitted state.
MAX_VOCABULARY = 1_000_000


# ------------------------------------------------------------------ split


def _split_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"split:{seed}"), F.col(key))


def _exact_share(fraction: float, n: int) -> int:
    return int(math.floor(round(fraction * n, 9)))


def split_assignment(
    df: DataFrame, key: str = "order_id", fractions: Sequence[float] = (0.6, 0.2, 0.2), seed: int = 42
) -> DataFrame:
    """Adds ``split``: exactly floor(f0*n) train, floor(f1*n) validation rows
    and the rest test, by rank of a seeded hash of ``key``.

    Membership depends on the key and the seed only. Rows are ranked by
    (hash, key) without a global sort: per-bucket counts give each bucket's
    offset, and only the at most two buckets holding a boundary are ranked
    inside, to find the boundary rows.
    """
    keyed = df.withColumn("_h", _split_hash(key, seed)).withColumn("_b", F.shiftright("_h", 64 - SPLIT_BUCKET_BITS))
    counts = sorted((r["_b"], r["n"]) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    r1 = _exact_share(fractions[0], n)
    r2 = r1 + _exact_share(fractions[1], n)

    targets: dict[int, tuple[int, int]] = {}
    for r in (r1, r2):
        if r >= n:
            continue
        offset = 0
        for b, c in counts:
            if offset + c > r:
                targets[r] = (b, r - offset + 1)
                break
            offset += c
    bounds: dict[int, tuple[int, str]] = {}
    if targets:
        wanted = F.lit(False)
        for b, rn in targets.values():
            wanted = wanted | ((F.col("_b") == b) & (F.col("_rn") == rn))
        boundary = (
            keyed.filter(F.col("_b").isin([b for b, _ in targets.values()]))
            .select("_b", "_h", F.col(key).alias("_k"))
            .withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_k")))
            .filter(wanted)
            .collect()
        )
        found = {(row["_b"], row["_rn"]): (row["_h"], row["_k"]) for row in boundary}
        for r, (b, rn) in targets.items():
            bounds[r] = found[(b, rn)]

    def below(r: int) -> Column:
        if r not in bounds:
            return F.lit(r >= n)
        h, k = bounds[r]
        return (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(key) < F.lit(k)))

    split = F.when(below(r1), "train").when(below(r2), "validation").otherwise("test")
    return keyed.withColumn("split", split).drop("_h", "_b")


# ------------------------------------------------------------- clip bounds


def middle_bounds(train: DataFrame, col: str = "delivery_days", middle: float = 75.0, floor: float | None = 0.0) -> tuple:
    """[max(floor, P(50 - middle/2)), P(50 + middle/2)] by linear interpolation."""
    lo_p = (50.0 - middle / 2.0) / 100.0
    hi_p = (50.0 + middle / 2.0) / 100.0
    row = exact_percentiles(train, col, [lo_p, hi_p]).collect()[0]
    lo, hi = row["p0"], row["p1"]
    if lo is not None and floor is not None:
        lo = max(floor, lo)
    return lo, hi


def iqr_bounds(train: DataFrame, col: str = "delivery_days", k: float = 1.5, floor: float | None = 0.0) -> tuple:
    """[max(floor, Q1 - k*IQR), Q3 + k*IQR]."""
    row = exact_percentiles(train, col, [0.25, 0.75]).collect()[0]
    q1, q3 = row["p0"], row["p1"]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    lo = q1 - k * iqr
    if floor is not None:
        lo = max(floor, lo)
    return lo, q3 + k * iqr


def approx_middle_bounds(
    train: DataFrame, col: str = "delivery_days", middle: float = 75.0, floor: float | None = 0.0, accuracy: int = 10_000
) -> tuple:
    """As :func:`middle_bounds` from a mergeable sketch, for very large inputs."""
    lo_p = (50.0 - middle / 2.0) / 100.0
    hi_p = (50.0 + middle / 2.0) / 100.0
    q = train.agg(F.percentile_approx(col, [lo_p, hi_p], accuracy).alias("q")).collect()[0]["q"]
    lo, hi = (q[0], q[1]) if q else (None, None)
    if lo is not None and floor is not None:
        lo = max(floor, lo)
    return lo, hi


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Winsorise to [lo, hi]; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return out


# -------------------------------------------------------------- encoding


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (code = position)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias(
            "x"
        )
    ).select("x.column", "x.value")
    rows = long.filter(F.col("value").isNotNull()).distinct().limit(MAX_VOCABULARY * len(columns) + 1).collect()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    if len(rows) > MAX_VOCABULARY * len(columns):
        raise ValueError(f"more than {MAX_VOCABULARY} distinct values in {list(columns)}; not a categorical input")
    for r in rows:
        vocab[r["column"]].append(r["value"])
    for c in vocab:
        if len(vocab[c]) > MAX_VOCABULARY:
            raise ValueError(f"more than {MAX_VOCABULARY} distinct values in {c}; not a categorical input")
        vocab[c].sort(key=lambda s: s.encode("utf-8"))
    return vocab


def encode(df: DataFrame, column: str, values: Sequence[str], out: str) -> DataFrame:
    """Code of each value by position in ``values``; null and unseen give -1.

    The codes are joined. As an expression with a branch for each value they
    would make a method so long that the JVM only interprets it."""
    table = df.sparkSession.createDataFrame([(v, i) for i, v in enumerate(values)], f"`{column}` string, `{out}` int")
    return df.join(F.broadcast(table), column, "left").withColumn(out, F.coalesce(F.col(out), F.lit(-1)))


def vocabulary_table(spark: SparkSession, vocab: dict[str, list[str]]) -> DataFrame:
    rows = [(c, v, i) for c, values in vocab.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "column string, value string, code int")


# ------------------------------------------------------------- imputation


def _finite_or_null(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def split_medians(df: DataFrame, columns: Sequence[str], by: str | None = "split", approx: bool = False) -> DataFrame:
    """Median of each column's non-null values (infinities included) per group
    of ``by``; one row per (group, feature). Exact by default."""
    keys = [by] if by else []
    long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _finite_or_null(c).alias("v")) for c in columns])).alias("x"),
    ).select(*keys, "x.feature", "x.v")
    if approx:
        return long.groupBy(*keys, "feature").agg(F.percentile_approx("v", 0.5, 10_000).alias("median"))
    return exact_percentiles(long, "v", [0.5], [*keys, "feature"]).withColumnRenamed("p0", "median")


def impute(df: DataFrame, columns: Sequence[str], medians: dict, by: str | None = "split") -> DataFrame:
    """Replaces missing and infinite values with the group's median."""
    out = df
    for c in columns:
        x = F.col(c).cast("double")
        if by:
            fill = F.lit(None).cast("double")
            for g, per in medians.items():
                if per.get(c) is not None:
                    fill = F.when(F.col(by) == F.lit(g), F.lit(float(per[c]))).otherwise(fill)
        else:
            fill = F.lit(medians.get(c)).cast("double")
        # NaN counts as greater than infinity.
        out = out.withColumn(c, F.coalesce(F.when(F.abs(x) < F.lit(float("inf")), x), fill))
    return out


def medians_dict(rows: list, by: str | None = "split") -> dict:
    out: dict = {}
    for r in rows:
        if by:
            out.setdefault(r[by], {})[r["feature"]] = r["median"]
        else:
            out[r["feature"]] = r["median"]
    return out


# ---------------------------------------------------------- standardising


def fit_scaler(train: DataFrame, columns: Sequence[str]) -> tuple[list[float], list[float], list[float]]:
    """Means, population standard deviations and scales (1 where std is 0)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    means = [row[f"m_{c}"] for c in columns]
    stds = [row[f"s_{c}"] for c in columns]
    scales = [1.0 if (s is None or s == 0.0) else s for s in stds]
    return means, stds, scales


def scaled_array(columns: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> Column:
    return F.array(*[(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(columns, means, scales)])


# ------------------------------------------------------------ fitted state


@dataclass
class PreparedState:
    """Everything fitted while preparing a training set, enough to score raw
    orders later: clip bounds, vocabularies, medians and the scaler."""

    features: list[str] = field(default_factory=lambda: list(FEATURES))
    clip_lower: float | None = None
    clip_upper: float | None = None
    vocabularies: dict = field(default_factory=dict)
    split_medians: dict = field(default_factory=dict)
    means: list = field(default_factory=list)
    stds: list = field(default_factory=list)
    scales: list = field(default_factory=list)
    n_rows: dict = field(default_factory=dict)

    @property
    def train_medians(self) -> dict:
        return self.split_medians.get("train", {})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "PreparedState":
        return cls(**json.loads(text))


def encode_all(df: DataFrame, vocab: dict[str, list[str]]) -> DataFrame:
    out = df
    for raw, coded in CATEGORICALS.items():
        out = encode(out, raw, vocab.get(raw, []), coded)
    return out


def prepare(
    features: DataFrame,
    fractions: Sequence[float] = (0.6, 0.2, 0.2),
    seed: int = 42,
    clip_mode: str = "middle",
    clip_bounds: tuple | None = None,
    middle: float = 75.0,
    target: str = "delivery_days",
) -> tuple[DataFrame, PreparedState]:
    """Split, clip, encode, impute and standardise; returns the prepared rows
    (order_id, split, features, delivery_days, delivery_days_raw) and the
    fitted state. ``clip_mode`` is 'middle', 'iqr', 'bounds' or 'none'. With
    ``target='is_late'`` nothing is clipped and the rows carry is_late, 0 or 1,
    in place of the delivery days."""
    state = PreparedState()
    if target == "is_late":
        clip_mode = "none"
        labels = [F.col("is_late").cast("int").alias("is_late")]
    else:
        labels = [F.col("delivery_days"), F.col("delivery_days_raw")]
    # Rows that already carry their split (for example a stored split table)
    # keep it; otherwise it is assigned here.
    split = features if "split" in features.columns else split_assignment(features, "order_id", fractions, seed)
    train = split.filter(F.col("split") == "train")
    if clip_mode == "middle":
        lo, hi = middle_bounds(train, "delivery_days", middle)
    elif clip_mode == "iqr":
        lo, hi = iqr_bounds(train, "delivery_days")
    elif clip_mode == "bounds":
        lo, hi = clip_bounds if clip_bounds else (None, None)
    else:
        lo, hi = None, None
    state.clip_lower, state.clip_upper = lo, hi
    state.vocabularies = fit_vocabularies(train, list(CATEGORICALS))
    state.split_medians = medians_dict(split_medians(split, NUMERIC_FEATURES).collect())

    rows = encode_all(
        split.withColumn("delivery_days_raw", F.col("delivery_days")).withColumn(
            "delivery_days", clip("delivery_days", lo, hi)
        ),
        state.vocabularies,
    )
    rows = impute(rows, NUMERIC_FEATURES, state.split_medians)
    # Only an input without any value in a split is still missing there.
    unknown = [c for c in NUMERIC_FEATURES if any(per.get(c) is None for per in state.split_medians.values())]
    if unknown:
        rows = rows.dropna(subset=unknown)
    state.means, state.stds, state.scales = fit_scaler(rows.filter(F.col("split") == "train"), FEATURES)
    prepared = rows.select(
        "order_id",
        "split",
        scaled_array(FEATURES, state.means, state.scales).alias("features"),
        *labels,
    )
    return prepared, state


def save_state(spark: SparkSession, state: PreparedState, path: str) -> None:
    """Writes the fitted state as a one-line text table (any shared filesystem)."""
    spark.createDataFrame([(state.to_json(),)], "value string").coalesce(1).write.text(path)


def load_state(spark: SparkSession, path: str) -> PreparedState:
    return PreparedState.from_json(spark.read.text(path).collect()[0]["value"])
