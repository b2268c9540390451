"""Exact percentiles and histograms against NumPy on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from shipwise.functions import stats


@pytest.mark.parametrize("bracketed", [False, True])
def test_exact_percentiles_match_numpy(spark, monkeypatch, bracketed):
    if bracketed:
        monkeypatch.setattr(stats, "SMALL_GROUP_ROWS", 0)
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 5000), ("b", 3), ("c", 1), ("d", 2000)):
        vals = rng.normal(size=n).round(2)  # rounding plants many ties
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.125, 0.25, 0.5, 0.875]
    got = {r["g"]: [r[f"p{j}"] for j in range(4)] for r in stats.exact_percentiles(df, "v", probs, ["g"], accuracy=200).collect()}
    for g in ("a", "b", "c", "d"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [p * 100 for p in probs])
        assert np.allclose(got[g], want, rtol=0, atol=1e-12), (g, got[g], want)
    assert got["e"] == [None] * 4
    whole = stats.exact_percentiles(df, "v", [0.5], accuracy=200).collect()[0]["p0"]
    assert whole == pytest.approx(np.percentile([v for _, v in rows if v is not None], 50), abs=1e-12)


def test_percentile_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = stats.exact_percentiles(df, "v", [0.125, 0.5, 0.875, 0.25, 0.75]).collect()[0]
    assert [r["p0"], r["p1"], r["p2"], r["p3"], r["p4"]] == [1.375, 2.5, 7.375, 1.75, 4.75]


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,), (None,)], "v double")
    h = {r["bin"]: r for r in stats.equal_width_histogram(df, "v", 5, "n").collect()}
    assert [h[i]["n"] for i in range(5)] == [2, 1, 0, 0, 1]
    assert h[4]["upper"] == 10.0
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = {r["bin"]: r["n"] for r in stats.equal_width_histogram(const, "v", 4, "n").collect()}
    assert h == {0: 2, 1: 0, 2: 0, 3: 0}
