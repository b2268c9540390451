"""Distributed statistics helpers: exact percentiles, histograms, one-row totals.

Exact percentiles never hold a whole group in one task. A mergeable sketch
(``percentile_approx``) first brackets each wanted rank; one more pass counts
the values below the bracket and keeps only the distinct values inside it,
which by the sketch's rank guarantee are a small share of the group. The
exact order statistics are then read off that short list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of groups whose per-group constants are broadcast to every
# task; beyond it the same join runs as a shuffle join.
MAX_BROADCAST_GROUPS = 100_000
# Groups up to this many values are handled by Spark's exact percentile
# aggregate in one task each; larger ones are bracketed first.
SMALL_GROUP_ROWS = 2_000_000


def one_row_totals(df: DataFrame, *aggs: Column) -> DataFrame:
    """A global aggregate: exactly one row, so safe to broadcast."""
    return F.broadcast(df.agg(*aggs))


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles by linear interpolation between closest ranks, per group.

    The p-th percentile of sorted values v0..v(m-1) sits at position p*(m-1).
    Nulls are skipped; a group with no value gives nulls. Returns the group
    columns and one column ``p{i}`` per entry of ``probs``.
    """
    groups = list(group_cols)
    keys = groups if groups else []
    vals = df.select(*[F.col(g) for g in groups], F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull()
    )
    # Group sizes decide the plan: groups no larger than SMALL_GROUP_ROWS are
    # small enough for Spark's exact ``percentile`` aggregate, which keeps a
    # group's values in one task; larger groups take the bracketed path.
    # One row per group (groups whose values are all null included, with m = 0);
    # kept for the final join so that those groups still appear.
    group_sizes = (
        df.select(*[F.col(g) for g in groups], F.col(value_col).alias("v")).groupBy(*keys).agg(F.count("v").alias("m"))
    ).cache()
    sizes = group_sizes.agg(F.max("m").alias("largest"), F.count(F.lit(1)).alias("groups")).collect()[0]
    largest = sizes["largest"] or 0
    small = (not keys) or sizes["groups"] <= MAX_BROADCAST_GROUPS
    if largest <= SMALL_GROUP_ROWS:
        result = vals.groupBy(*keys).agg(F.percentile("v", list(probs)).alias("_p")).select(
            *keys, *[F.col("_p")[j].alias(f"p{j}") for j in range(len(probs))]
        )
    else:
        result = _bracketed(vals, probs, keys, accuracy, small)
    if keys:
        # Groups with no non-null value still appear, with null percentiles.
        return group_sizes.select(*keys).join(result, keys, "left")
    return _single_row(df, result, len(probs))


def order_statistic(df: DataFrame, value_col: str, rank: int, few: int = 100_000) -> float:
    """The value at ``rank`` (from 0) of the sorted non-null values.

    A mergeable sketch narrows the range around the rank until at most ``few``
    distinct values are left; only these are sorted."""
    vals = df.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    within, below = vals, 0
    while True:
        size = within.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("v").alias("values")).first()
        if size["values"] <= few:
            counts = within.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
            upto = F.sum("c").over(Window.orderBy("v"))
            return counts.withColumn("upto", upto + below).filter(F.col("upto") > rank).agg(F.min("v")).first()[0]
        share = (rank - below) / size["n"]
        low, high = within.agg(F.percentile_approx("v", [max(0.0, share - 0.001), min(1.0, share + 0.001)], 10_000)).first()[0]
        within = vals.filter(F.col("v").between(low, high))
        below = vals.filter(F.col("v") < low).count()


def _bracketed(vals: DataFrame, probs: Sequence[float], keys: list[str], accuracy: int, small: bool) -> DataFrame:
    eps = 1.0 / accuracy
    qs: list[float] = []
    for p in probs:
        qs.append(max(0.0, p - 3 * eps))
        qs.append(min(1.0, p + 3 * eps))
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.min("v").alias("mn"),
        F.max("v").alias("mx"),
        F.percentile_approx("v", qs, accuracy).alias("ap"),
    )
    # Per wanted percentile: target ranks and a bracket that should hold them.
    brackets = sketch.select(
        *keys,
        "m",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(j).alias("j"),
                        (F.lit(float(p)) * (F.col("m") - 1)).alias("pos"),
                        F.col("ap")[2 * j].alias("lo"),
                        F.col("ap")[2 * j + 1].alias("hi"),
                        F.col("mn").alias("mn"),
                        F.col("mx").alias("mx"),
                    )
                    for j, p in enumerate(probs)
                ]
            )
        ).alias("b"),
    ).select(*keys, "m", "b.*")
    brackets = brackets.withColumn("k0", F.floor("pos")).withColumn("k1", F.ceil("pos")).cache()
    located = _locate(vals, brackets, keys, small).cache()
    # A bracket that missed a target rank (possible only when the sketch's
    # rank bound fails) is redone over the group's full range.
    if located.filter(~F.col("ok")).limit(1).count() > 0:
        missed = located.filter(~F.col("ok")).select(*keys, "j")
        retry = brackets.join(missed, [*keys, "j"], "left_semi").withColumn("lo", F.col("mn")).withColumn("hi", F.col("mx"))
        located = located.filter(F.col("ok")).unionByName(_locate(vals, retry, keys, small))
    return located.groupBy(*keys).agg(
        *[F.max(F.when(F.col("j") == j, F.col("value"))).alias(f"p{j}") for j in range(len(probs))]
    )


def _single_row(df: DataFrame, result: DataFrame, n: int) -> DataFrame:
    base = df.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return base.join(F.broadcast(result.withColumn("_k", F.lit(1))), "_k", "left").select(
        *[F.col(f"p{j}") for j in range(n)]
    )


def _locate(vals: DataFrame, brackets: DataFrame, keys: list[str], small: bool) -> DataFrame:
    """Exact values at ranks k0, k1 of each (group, j), given a bracket.

    Output: one row per bracket with keys, j, ok (the bracket held both
    ranks) and value (interpolated).
    """
    b = brackets.select(*keys, "j", "pos", "k0", "k1", "lo", "hi")
    if keys:
        joined = vals.join(F.broadcast(b) if small else b, keys, "inner")
    else:
        joined = vals.crossJoin(F.broadcast(b))
    below = F.col("v") < F.col("lo")
    inside = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    tagged = joined.filter(below | inside).select(
        *keys,
        "j",
        F.when(inside, F.col("v")).alias("v"),
    )
    counted = tagged.groupBy(*keys, "j", "v").agg(F.count(F.lit(1)).alias("c"))
    # The null-valued row of each (group, j) carries the count below the bracket.
    w = Window.partitionBy(*keys, "j").orderBy(F.col("v").asc_nulls_first())
    ranked = (
        counted.withColumn("hi_rank", F.sum("c").over(w))  # ranks < hi_rank are at or before this value
        .withColumn("lo_rank", F.col("hi_rank") - F.col("c"))
        .join(b.select(*keys, "j", "pos", "k0", "k1"), [*keys, "j"], "inner")
    )
    picks = ranked.groupBy(*keys, "j").agg(
        F.first("pos").alias("pos"),
        F.first("k0").alias("k0"),
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("below"),
        F.max(
            F.when(
                F.col("v").isNotNull() & (F.col("lo_rank") <= F.col("k0")) & (F.col("k0") < F.col("hi_rank")), F.col("v")
            )
        ).alias("v0"),
        F.max(
            F.when(
                F.col("v").isNotNull() & (F.col("lo_rank") <= F.col("k1")) & (F.col("k1") < F.col("hi_rank")), F.col("v")
            )
        ).alias("v1"),
    )
    return b.select(*keys, "j").join(picks, [*keys, "j"], "left").select(
        *keys,
        "j",
        F.coalesce(F.col("v0").isNotNull() & F.col("v1").isNotNull(), F.lit(False)).alias("ok"),
        F.when(F.col("v0") == F.col("v1"), F.col("v0"))
        .otherwise(F.col("v0") + (F.col("pos") - F.col("k0")) * (F.col("v1") - F.col("v0")))
        .alias("value"),
    )


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, count_name: str) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest value.

    Bin i holds lower <= v < upper with lower = lo + i*w; the last bin also
    holds the maximum; when all values are equal they all fall in bin 0.
    Empty bins are kept. Only the one-row min/max is broadcast.
    """
    v = values.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = one_row_totals(v, F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    guess = F.floor(F.try_divide(F.col("v") - F.col("lo"), F.col("w"))).cast("int")

    def lower(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    # Correct the float guess against the exact bin edges, then cap.
    adjusted = (
        F.when(F.col("w") == 0, F.lit(0))
        .when(F.col("v") < lower(guess), guess - 1)
        .when(F.col("v") >= lower(guess + 1), guess + 1)
        .otherwise(guess)
    )
    binned = v.crossJoin(bounds).select(F.greatest(F.lit(0), F.least(F.lit(bins - 1), adjusted)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    frame = (
        values.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(bounds)
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        )
    )
    return (
        frame.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )
