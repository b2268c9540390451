"""Split, clip bounds, encoding, imputation and scaling: worked examples and
comparisons with NumPy/pandas on the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shipwise.operators import preprocessing as pp
from shipwise.operators.features import NUMERIC_FEATURES
from shipwise.plans import modelling as md


def test_split_sizes_of_nine_rows(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(9)], "order_id string")
    counts = {r["split"]: r["n"] for r in pp.split_assignment(df).groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 5, "validation": 1, "test": 3}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 5003])
def test_split_is_exact_and_partitioning_free(spark, n):
    df = spark.createDataFrame([(f"order-{i:06d}",) for i in range(n)], "order_id string")
    a = {r["order_id"]: r["split"] for r in pp.split_assignment(df.repartition(3)).collect()}
    b = {r["order_id"]: r["split"] for r in pp.split_assignment(df.repartition(11).orderBy(F.desc("order_id"))).collect()}
    assert a == b
    vals = list(a.values())
    assert vals.count("train") == int(np.floor(0.6 * n + 1e-9))
    assert vals.count("validation") == int(np.floor(0.2 * n + 1e-9))
    assert len(vals) == n


def test_clip_and_iqr_bounds_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "delivery_days double")
    assert pp.middle_bounds(df) == (1.375, 7.375)
    assert pp.iqr_bounds(df) == (0.0, 9.25)


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (20.0,)], "x double")
    got = [r[0] for r in df.select(pp.clip("x", 2.0, 10.0)).collect()]
    assert got == [2.0, 5.0, None, 10.0]


def test_encoding_example(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    vocab = pp.fit_vocabularies(train, ["c"])
    assert vocab == {"c": ["a", "b"]}
    test = spark.createDataFrame([("b",), ("z",), (None,)], "c string")
    assert [r["code"] for r in pp.encode(test, "c", vocab["c"], "code").collect()] == [1, -1, -1]


def test_vocabulary_orders_by_code_point(spark):
    train = spark.createDataFrame([("b",), ("B ",), ("á",), ("a",), ("B",)], "c string")
    assert pp.fit_vocabularies(train, ["c"])["c"] == ["B", "B ", "a", "b", "á"]


def test_scaler_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    means, stds, scales = pp.fit_scaler(df, ["x", "k"])
    assert scales[1] == 1.0 and stds[1] == 0.0
    got = [r[0] for r in df.select(pp.scaled_array(["x", "k"], means, scales)).collect()]
    assert np.allclose(got, [[-1.224744871, 0.0], [0.0, 0.0], [1.224744871, 0.0]])


def test_impute_uses_group_median_and_replaces_infinity(spark):
    df = spark.createDataFrame(
        [("train", 1.0), ("train", 3.0), ("train", None), ("train", float("inf")), ("test", 10.0), ("test", None)],
        "split string, x double",
    )
    med = pp.medians_dict(pp.split_medians(df, ["x"]).collect())
    assert med == {"train": {"x": 3.0}, "test": {"x": 10.0}}
    got = [r["x"] for r in pp.impute(df, ["x"], med).collect()]
    assert got == [1.0, 3.0, 3.0, 3.0, 10.0, 10.0]


def test_prepared_set_against_pandas(spark, sf01):
    split = md.split_features(spark, sf01).toPandas()
    prepared, state, _ = md.prepared_set(spark, sf01)
    train = split[split.split == "train"]
    lo, hi = np.percentile(train.delivery_days, [12.5, 87.5])
    assert state.clip_lower == pytest.approx(max(0.0, lo), abs=1e-12)
    assert state.clip_upper == pytest.approx(hi, abs=1e-12)
    for s, part in split.groupby("split"):
        for f in NUMERIC_FEATURES:
            want = part[f].astype(float).median()
            got = state.split_medians[s][f]
            assert got == pytest.approx(want, abs=1e-12), (s, f)
    rows = prepared.toPandas()
    assert len(rows) == len(split)
    assert rows.order_id.is_unique
    x = np.stack(rows[rows.split == "train"].features.to_numpy())
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)
    sd = x.std(axis=0)
    assert np.all((np.abs(sd - 1.0) < 1e-9) | (sd < 1e-12))
    assert rows.delivery_days.between(state.clip_lower, state.clip_upper).all()


def test_approx_medians_within_rank_tolerance(spark, sf01):
    split = md.split_features(spark, sf01).toPandas()
    approx = md.approx_imputation_medians(spark, sf01).toPandas()
    for r in approx.itertuples():
        vals = np.sort(split[split.split == r.split][r.feature].dropna().astype(float).to_numpy())
        m = len(vals)
        ranks = np.nonzero(vals == r.median)[0]
        target = (m - 1) / 2
        assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * m + 1e-9, (r.split, r.feature)


def test_split_summary_is_consistent(spark, sf01):
    summary = md.split_summary(spark, sf01).toPandas().set_index("split")
    n = summary.n_rows.sum()
    assert summary.loc["train", "n_rows"] == int(np.floor(0.6 * n + 1e-9))
    assert (summary.n_features == 17).all()
    assert (summary.target_min >= summary.clip_lower - 1e-12).all()
    assert (summary.target_max <= summary.clip_upper + 1e-12).all()
    assert pd.notna(summary.target_mean).all()


def test_large_group_path_gives_the_same_medians(spark, sf01, monkeypatch):
    from shipwise.functions import stats

    split = md.split_features(spark, sf01)
    small = pp.medians_dict(pp.split_medians(split, NUMERIC_FEATURES).collect())
    # send every group down the bracketed path used for very large groups
    monkeypatch.setattr(stats, "SMALL_GROUP_ROWS", 0)
    exact = pp.split_medians(split, NUMERIC_FEATURES)
    large = pp.medians_dict(exact.collect())
    for s, per in small.items():
        for f, v in per.items():
            assert large[s][f] == pytest.approx(v, abs=1e-12), (s, f)


def test_a_long_vocabulary_makes_no_long_expression(spark):
    # The JVM only interprets a method longer than 8,000 bytes.
    values = [f"value {i:03d}" for i in range(200)]
    rows = spark.createDataFrame([(v,) for v in [*values, "unseen", None]], "kind string")
    coded = pp.encode(rows, "kind", values, "code")
    assert {r["kind"]: r["code"] for r in coded.collect()} == {**{v: i for i, v in enumerate(values)}, "unseen": -1, None: -1}
    assert "CASE WHEN" not in coded._jdf.queryExecution().optimizedPlan().toString()
