"""How far the distributions of two sets of values lie apart, column by column.

The largest difference between two cumulative shares needs the values in
order. They are counted per distinct value first, then cut into slices at
approximate quantiles: a task adds up one slice of one column, and the totals
of the slices below are added to it. The result is exact, whatever the cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a column.
SLICES = 64


def value_counts(sets: dict[str, DataFrame], names: Sequence[str], decimals: int = 6) -> DataFrame:
    """How often each set has each value of each feature: feature, value, and a column per set.

    The sets have one column, ``values``, an array in the order of ``names``."""
    rows = None
    for name, df in sets.items():
        one = df.select(F.lit(name).alias("set"), F.posexplode("values").alias("position", "value"))
        rows = one if rows is None else rows.unionByName(one)
    value = F.round("value", decimals)
    feature = F.element_at(F.array(*map(F.lit, names)), F.col("position") + 1)
    counts = [F.count_if(F.col("set") == name).alias(name) for name in sets]
    return rows.filter("value is not null").groupBy(feature.alias("feature"), value.alias("value")).agg(*counts)


def drift(counts: DataFrame, one: str, other: str, names: Sequence[str]) -> DataFrame:
    """Per feature and set: number of values and mean, and ``ks_distance``
    between both sets. ``counts`` is a stored result of :func:`value_counts`."""
    cuts = [i / SLICES for i in range(1, SLICES)]
    bounds = F.broadcast(counts.groupBy("feature").agg(F.percentile_approx("value", cuts, 1000).alias("cuts")))
    sliced = counts.join(bounds, "feature").withColumn("slice", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    below = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    slices = sliced.groupBy("feature", "slice").agg(*(F.sum(c).alias(c) for c in (one, other)))
    slices = slices.select(
        "feature",
        "slice",
        *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in (one, other)),
        *(F.sum(c).over(whole).alias(f"{c}_all") for c in (one, other)),
    )
    upto = Window.partitionBy("feature", "slice").orderBy("value")
    share = lambda c: F.try_divide(F.col(f"{c}_below") + F.sum(c).over(upto), F.col(f"{c}_all"))
    gaps = sliced.join(F.broadcast(slices), ["feature", "slice"]).withColumn("gap", F.abs(share(one) - share(other)))
    found = gaps.groupBy("feature").agg(
        *(F.sum(c).alias(f"n_{c}s") for c in (one, other)),
        *(F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(f"{c}_mean") for c in (one, other)),
        F.max("gap").alias("ks_distance"),
    )
    every = counts.sparkSession.createDataFrame([(name,) for name in names], "feature string")
    return every.join(F.broadcast(found), "feature", "left").fillna(0, [f"n_{one}s", f"n_{other}s"])
