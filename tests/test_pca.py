"""Principal components against NumPy's eigen-decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from shipwise.operators import pca as pc
from shipwise.operators.features import FEATURES
from shipwise.plans import lateness as lt


@pytest.fixture(scope="module")
def numpy_pca(spark, sf01):
    rows = lt.scaled_rows(spark, sf01).toPandas()
    x = np.stack(rows.x.to_numpy())
    cov = np.cov(x.T, bias=True)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(-w)
    return rows, x, w[order], v[:, order]


def test_inputs_are_standardised(numpy_pca):
    _, x, _, _ = numpy_pca
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    sd = x.std(axis=0)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd < 1e-12))


def test_ratios_and_loadings_match_numpy(spark, sf01, numpy_pca):
    _, x, w, v = numpy_pca
    model = pc.fit_pca(lt.scaled_rows(spark, sf01))
    k = len(model.names)
    assert k == min(15, len(FEATURES), len(x) - 1)
    assert np.allclose(model.ratios, (w / w.sum())[:k], atol=1e-9)
    for c in range(k):
        load = np.array(model.loadings[c])
        assert abs(abs(load @ v[:, c]) - 1.0) < 1e-6  # same direction up to sign
        assert load[np.argmax(np.abs(load))] > 0
    ev = lt.pca_explained_variance(spark, sf01).toPandas().sort_values("position")
    assert np.allclose(ev.cumulative, np.cumsum(ev.ratio))
    assert (np.diff(ev.ratio) <= 1e-12).all()


def test_scores_and_correlations(spark, sf01, numpy_pca):
    rows, x, _, _ = numpy_pca
    model = pc.fit_pca(lt.scaled_rows(spark, sf01))
    scores = lt.pca_scores(spark, sf01).toPandas().set_index("order_id")
    s = np.stack(scores.loc[rows.order_id].scores.to_numpy())
    assert np.allclose(s, x @ np.array(model.loadings).T, atol=1e-9)
    assert np.allclose(s.mean(axis=0), 0, atol=1e-9)
    corr = lt.pca_component_correlation(spark, sf01).toPandas().set_index("component")
    y = rows.is_late.to_numpy(dtype=float)
    for c, name in enumerate(model.names):
        r = np.corrcoef(s[:, c], y)[0, 1]
        assert corr.loc[name, "r"] == pytest.approx(r, abs=1e-9)
    ranked = corr.sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert (np.diff(np.abs(ranked.r.to_numpy())) <= 1e-12).all()


def test_rankings_follow_loadings(spark, sf01):
    model = pc.fit_pca(lt.scaled_rows(spark, sf01))
    corr = lt.pca_component_correlation(spark, sf01).toPandas().set_index("component")
    load = {n: np.array(model.loadings[i]) for i, n in enumerate(model.names)}
    imp = lt.pca_feature_importance(spark, sf01).toPandas().set_index("feature")
    for j, f in enumerate(FEATURES):
        want = sum(abs(load[n][j]) * abs(corr.loc[n, "r"]) for n in model.names)
        assert imp.loc[f, "importance"] == pytest.approx(want, abs=1e-12)
    top = lt.pca_top_loadings(spark, sf01).toPandas()
    chosen = corr.sort_values("rank").index[:3]
    assert sorted(top.component.unique()) == sorted(chosen)
    for name in chosen:
        part = top[top.component == name].sort_values("rank")
        want = sorted(range(len(FEATURES)), key=lambda j: (-abs(load[name][j]), j))[:10]
        assert list(part.feature) == [FEATURES[j] for j in want]
    prof = lt.pca_loading_profile(spark, sf01).toPandas().sort_values("rank")
    a, b = corr.sort_values("rank").index[:2]
    m = [max(abs(load[a][j]), abs(load[b][j])) for j in range(len(FEATURES))]
    want = sorted(range(len(FEATURES)), key=lambda j: (-m[j], j))[:14]
    assert list(prof.feature) == [FEATURES[j] for j in want]
    assert (prof.component_a == a).all() and (prof.component_b == b).all()
