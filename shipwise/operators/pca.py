"""Principal components of the scaled delivery features and how they relate
to lateness.

All feature rows are encoded, imputed and standardised with statistics over
all rows (no split). MLlib's PCA computes the covariance as a distributed
tree aggregate; only the 17x17 eigen-decomposition happens on the driver.
Scores are one small matrix product for each batch of rows, and the correlation
of every component with lateness is one more aggregate.
"""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.operators import network as nn
from shipwise.operators import preprocessing as pp
from shipwise.operators.features import CATEGORICALS, FEATURES, NUMERIC_FEATURES

# The matrix product travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[nn.__name__])

MAX_COMPONENTS = 15


@dataclass
class PcaResult:
    """Kept components: names, explained-variance ratios and unit loadings
    (``loadings[c][f]`` for component c and feature f), each signed so its
    largest-magnitude entry is positive."""

    names: list[str]
    ratios: list[float]
    loadings: list[list[float]]
    r: list = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "PcaResult":
        return cls(**json.loads(text))


def scaled_inputs(features: DataFrame) -> DataFrame:
    """order_id, is_late and ``x``: the 17 inputs encoded with vocabularies of
    all rows, imputed with all-row medians and standardised (population std)."""
    vocab = pp.fit_vocabularies(features, list(CATEGORICALS))
    medians = pp.medians_dict(pp.split_medians(features, NUMERIC_FEATURES, by=None).collect(), by=None)
    rows = pp.impute(pp.encode_all(features, vocab), NUMERIC_FEATURES, medians, by=None).dropna(subset=list(FEATURES))
    means, _, scales = pp.fit_scaler(rows, FEATURES)
    return rows.select("order_id", "is_late", pp.scaled_array(FEATURES, means, scales).alias("x"))


def fit_pca(scaled: DataFrame, max_components: int = MAX_COMPONENTS) -> PcaResult:
    """Eigenvectors of the covariance of ``x`` by decreasing eigenvalue, with
    k = min(max_components, d, n - 1)."""
    d = len(FEATURES)
    n = scaled.count()
    k = max(0, min(max_components, d, n - 1))
    if k == 0:
        return PcaResult([], [], [])
    model = PCA(k=k, inputCol="v").fit(scaled.select(array_to_vector("x").alias("v")))
    pc = model.pc.toArray()  # d x k
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    loadings = []
    for c in range(k):
        col = [float(pc[i, c]) for i in range(d)]
        largest = max(range(d), key=lambda i: (abs(col[i]), -i))
        if col[largest] < 0:
            col = [-v for v in col]
        loadings.append(col)
    return PcaResult([f"PC{c + 1}" for c in range(k)], ratios, loadings)


def pca_scores(scaled: DataFrame, pca: PcaResult) -> DataFrame:
    """Each row's scaled inputs projected on every kept component, PC1 first.

    One product for each Arrow batch: as column expressions, the terms of all
    components make a method so long that the JVM only interprets it."""
    weights = np.array(pca.loadings).T

    @F.pandas_udf("array<double>")
    def project(xs: pd.Series) -> pd.Series:
        return pd.Series(list(nn.rowwise_matmul(np.stack(xs.to_numpy()), weights)) if len(xs) else [], dtype=object)

    scores = project("x") if pca.names else F.array().cast("array<double>")
    return scaled.select("order_id", scores.alias("scores"), "is_late")


def explained_variance(spark: SparkSession, pca: PcaResult) -> DataFrame:
    """Ratio per component and the running total."""
    rows = [(name, i + 1, r) for i, (name, r) in enumerate(zip(pca.names, pca.ratios))]
    df = spark.createDataFrame(rows, "component string, position int, ratio double")
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("cumulative", F.sum("ratio").over(running))


def correlations(scores: DataFrame, pca: PcaResult) -> list[float | None]:
    """Pearson r of each component's scores with lateness, in one aggregate;
    null where either side is constant."""
    k = len(pca.names)
    if k == 0:
        return []
    y = F.col("is_late").cast("double")
    aggs = [F.stddev_pop(y).alias("sy")]
    for c in range(k):
        s = F.col("scores")[c]
        aggs += [F.covar_pop(s, y).alias(f"c{c}"), F.stddev_pop(s).alias(f"s{c}")]
    row = scores.agg(*aggs).collect()[0]
    rs: list[float | None] = []
    for c in range(k):
        denom = (row[f"s{c}"] or 0.0) * (row["sy"] or 0.0)
        rs.append(None if denom == 0.0 or row[f"c{c}"] is None else row[f"c{c}"] / denom)
    return rs


def correlation_table(spark: SparkSession, pca: PcaResult, rs: list[float | None]) -> DataFrame:
    """(component, position, r, rank): rank 1 for the largest |r|, ties to the
    lower component, null r last."""
    rows = [(pca.names[c], c + 1, rs[c]) for c in range(len(pca.names))]
    df = spark.createDataFrame(rows, "component string, position int, r double")
    order = Window.orderBy(F.abs("r").desc_nulls_last(), "position")
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def component_correlation(scores: DataFrame, pca: PcaResult) -> DataFrame:
    """Correlation of every component with lateness, ranked by strength."""
    return correlation_table(scores.sparkSession, pca, correlations(scores, pca))


def loadings_table(spark: SparkSession, pca: PcaResult) -> DataFrame:
    """Long table (component, position, feature, feature_position, loading)."""
    rows = [
        (name, c + 1, f, i, pca.loadings[c][i])
        for c, name in enumerate(pca.names)
        for i, f in enumerate(FEATURES)
    ]
    return spark.createDataFrame(rows, "component string, position int, feature string, feature_position int, loading double")


def top_loadings(loadings: DataFrame, corr: DataFrame, pcs: int = 3, k: int = 10) -> DataFrame:
    """For the ``pcs`` components most correlated with lateness, the ``k``
    features with the largest |loading| (ties to earlier features)."""
    chosen = corr.filter(F.col("rank") <= pcs).select("component")
    w = Window.partitionBy("component").orderBy(F.abs("loading").desc(), "feature_position")
    return (
        loadings.join(chosen, "component", "inner")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("component", "rank", "feature", "loading")
    )


def feature_importance(loadings: DataFrame, corr: DataFrame) -> DataFrame:
    """Per feature, sum over kept components of |loading| x |r| (null r is 0)."""
    imp = (
        loadings.join(corr.select("component", "r"), "component", "inner")
        .groupBy("feature", "feature_position")
        .agg(F.sum(F.abs("loading") * F.coalesce(F.abs("r"), F.lit(0.0))).alias("importance"))
    )
    w = Window.orderBy(F.desc("importance"), "feature_position")
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).select("feature", "importance", "rank")


def loading_profile(loadings: DataFrame, corr: DataFrame, k: int = 14) -> DataFrame:
    """Loadings on the two components most correlated with lateness, for the
    ``k`` features with the largest max |loading| on either."""
    top = {r["rank"]: r["component"] for r in corr.filter(F.col("rank") <= 2).collect()}
    spark = loadings.sparkSession
    if 1 not in top:
        return spark.createDataFrame(
            [], "rank int, feature string, component_a string, loading_a double, component_b string, loading_b double"
        )
    a, b = top[1], top.get(2, top[1])
    la = loadings.filter(F.col("component") == a).select("feature", "feature_position", F.col("loading").alias("loading_a"))
    lb = loadings.filter(F.col("component") == b).select("feature", F.col("loading").alias("loading_b"))
    both = la.join(lb, "feature", "inner").withColumn("m", F.greatest(F.abs("loading_a"), F.abs("loading_b")))
    w = Window.orderBy(F.desc("m"), "feature_position")
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", F.lit(a).alias("component_a"), "loading_a", F.lit(b).alias("component_b"), "loading_b")
    )
