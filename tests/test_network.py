"""The regression network: gradients, explanations, stopping rule, training
quality, save and load."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipwise.operators import network as nn
from shipwise.operators import regressor as rg
from shipwise.operators.preprocessing import PreparedState
from shipwise.plans import delivery_model as dm


def test_gradient_matches_finite_differences():
    sizes = nn.layer_sizes(5, 4, 2)
    vec = nn.init_params(sizes, 3)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(7, 5)), rng.normal(size=7)
    _, g = nn.mse_gradient(vec, sizes, x, y)
    eps = 1e-6
    for i in rng.choice(len(vec), 25, replace=False):
        up, dn = vec.copy(), vec.copy()
        up[i] += eps
        dn[i] -= eps
        num = (nn.mse_gradient(up, sizes, x, y)[0] - nn.mse_gradient(dn, sizes, x, y)[0]) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-6)


def test_validation_loss_holds_few_activations_at_a_time():
    sizes = nn.layer_sizes(17, 10, 4)
    vec = nn.init_params(sizes, 1)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(40_000, 17)), rng.normal(size=40_000)
    tracemalloc.start()
    found = nn.squared_error(vec, sizes, x, y)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    out, _ = nn.forward(vec, sizes, x)
    assert found == pytest.approx(float(((out - y) ** 2).sum()), rel=1e-9)
    assert most < 2_000_000


def test_input_gradient_matches_finite_differences():
    sizes = nn.layer_sizes(4, 6, 3)
    vec = nn.init_params(sizes, 5)
    x = np.random.default_rng(1).normal(size=(3, 4))
    _, g = nn.input_gradient(vec, sizes, x)
    eps = 1e-6
    for j in range(4):
        up, dn = x.copy(), x.copy()
        up[:, j] += eps
        dn[:, j] -= eps
        num = (nn.forward(vec, sizes, up)[0] - nn.forward(vec, sizes, dn)[0]) / (2 * eps)
        assert np.allclose(g[:, j], num, atol=1e-5)


def _fixed_model() -> rg.NetworkModel:
    # y = 3*relu(x1 - x2) + 2*relu(x1 + x2 - 1) + 5, clip range [4, 12]
    sizes = [2, 2, 1]
    params = [1.0, -1.0, 1.0, 1.0, 0.0, -1.0, 3.0, 2.0, 5.0]
    state = PreparedState(features=["x1", "x2"], clip_lower=4.0, clip_upper=12.0, means=[0.0, 0.0], scales=[1.0, 1.0])
    return rg.NetworkModel(sizes=sizes, params=params, state=state)


def test_fixed_weight_predictions_and_contributions(spark):
    model = _fixed_model()
    df = spark.createDataFrame([([1.0, 0.5],), ([3.0, 1.0],), ([-1.0, 0.5],)], "features array<double>")
    out = df.select(
        rg.predict_column(model).alias("raw"),
        rg.clamp(rg.predict_column(model), model).alias("pred"),
        rg.named_contributions(rg.explain_column(model, "features", k=2), model).alias("top"),
    ).collect()
    assert [r["raw"] for r in out] == [7.5, 17.0, 5.0]
    assert [r["pred"] for r in out] == [7.5, 12.0, 5.0]
    assert [(c["feature"], c["contribution"]) for c in out[0]["top"]] == [("x1", 5.0), ("x2", -0.5)]
    assert [(c["feature"], c["contribution"]) for c in out[1]["top"]] == [("x1", 15.0), ("x2", -1.0)]
    # both units off: equal (zero) contributions, later input first
    assert [c["feature"] for c in out[2]["top"]] == ["x2", "x1"]


def test_top_contributions_tie_goes_to_later_input():
    idx, vals = nn.top_contributions(np.array([[1.0, -2.0, 2.0, 0.5]]), 3)
    assert idx.tolist() == [[2, 1, 0]]
    assert vals.tolist() == [[2.0, -2.0, 1.0]]


def test_stopping_rule():
    losses = [(9, 8), (6, 7), (5, 6), (4, 5)]
    assert rg.stop_after(losses, 3) == 4
    assert rg.stop_after([(9, 8), (6, 7), (5, 4), (4, 5), (3, 4)], 3) is None
    assert rg.stop_after(losses, None) is None


def test_sharded_epoch_equals_sequential_adam_for_one_shard(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(150, 17))
    y = x[:, 0] * 2 + 10 + rng.normal(scale=0.1, size=150)
    rows = [(f"o{i:04d}", "train", x[i].tolist(), float(y[i]), float(y[i])) for i in range(150)]
    rows += [(f"v{i:04d}", "validation", x[i].tolist(), float(y[i]), float(y[i])) for i in range(20)]
    df = spark.createDataFrame(rows, "order_id string, split string, features array<double>, delivery_days double, delivery_days_raw double")
    state = PreparedState(n_rows={"train": 150, "validation": 20})
    model = rg.fit(df.repartition(5), state, hidden_dim=4, num_hidden=2, epochs=2, patience=None, batch_size=32, n_shards=1)
    # the same two epochs, run directly
    sizes = nn.layer_sizes(17, 4, 2)
    vec = nn.init_params(sizes, 42)
    vec[-1] = y.mean()
    m, v, step = np.zeros_like(vec), np.zeros_like(vec), 0
    order_ids = sorted(r[0] for r in rows if r[1] == "train")
    pos = {k: i for i, k in enumerate(r[0] for r in rows if r[1] == "train")}
    xs = np.array([x[pos[k]] for k in order_ids])
    ys = np.array([y[pos[k]] for k in order_ids])
    val_losses = []
    for epoch in (1, 2):
        order = np.random.default_rng([42, epoch, 0]).permutation(150)
        vec, m, v, step, _ = nn.adam_epoch(vec, m, v, step, sizes, xs, ys, order, 1e-3, 32)
        out, _ = nn.forward(vec, sizes, x[:20])
        val_losses.append(float(np.mean((out - y[:20]) ** 2)))
    assert [h["val_loss"] for h in model.history] == pytest.approx(val_losses, rel=1e-9)


def test_shards_trained_side_by_side_match_each_trained_alone():
    rng = np.random.default_rng(2)
    sizes = nn.layer_sizes(5, 4, 2)
    vec = nn.init_params(sizes, 1)
    zero = np.zeros_like(vec)
    shards = [(rng.normal(size=(n, 5)), rng.normal(size=n), rng.permutation(n)) for n in (130, 0, 64, 30, 5000)]
    for shard, found in zip(shards, nn.adam_epochs(vec, zero, zero, 3, sizes, shards, 1e-2, 32)):
        alone = nn.adam_epoch(vec, zero, zero, 3, sizes, *shard, 1e-2, 32)
        assert found[3] == alone[3] == 3 + -(-len(shard[1]) // 32)
        assert np.allclose(np.concatenate(found[:3]), np.concatenate(alone[:3]), rtol=1e-12, atol=1e-15)
        assert found[4] == pytest.approx(alone[4])


def test_tasks_hold_several_shards_but_not_more_than_fit():
    assert [rg.task_count(n, 8) for n in (1, 8, 28, 128, 129, 1_000)] == [1, 8, 8, 8, 16, 64]


def test_more_rows_make_more_shards_not_larger_ones():
    assert [rg.shard_count(n) for n in (1, 400_000, 1_400_000, 8_000_000)] == [8, 8, 28, 160]
    assert rg.shard_count(10**9) == 1_000


def test_every_shard_is_a_task_of_its_own_and_holds_each_row_once(spark):
    rows = [(f"o{i:04d}", ("train", "validation", "test")[i % 3], [float(i)] * 17, float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "order_id string, split string, features array<double>, delivery_days double")
    tasks = rg._shards(df, 8).glom().collect()
    assert [len(t) for t in tasks] == [1] * 8
    assert sorted(y for [(_, x, ys, _, _)] in tasks for y in ys) == list(range(0, 900, 3))
    assert sorted(y for [(_, _, _, x, ys)] in tasks for y in ys) == list(range(1, 900, 3))
    assert all((x[:, 0] == y).all() for [(_, x, y, _, _)] in tasks)


@pytest.fixture(scope="module")
def trained(spark, sf01):
    return dm.trained_model(spark, sf01)


def test_training_beats_promise_and_constant(spark, sf01, trained):
    rows = dm.evaluate_delivery_model(spark, sf01).toPandas()
    prepared, state, _ = dm.prepared_set(spark, sf01)
    train_mean = prepared.filter(F.col("split") == "train").agg(F.avg("delivery_days")).collect()[0][0]
    model_mae = (rows.predicted_days - rows.actual_days).abs().mean()
    promise_mae = (rows.estimated_days - rows.actual_days).abs().mean()
    const_mae = (train_mean - rows.actual_days).abs().mean()
    assert model_mae < promise_mae
    assert model_mae < const_mae
    assert rows.predicted_days.between(state.clip_lower, state.clip_upper).all()
    assert sum(h["is_best"] for h in trained.history) == 1
    m = dm.test_metrics(spark, sf01).collect()[0]
    assert m["mse"] >= m["mae"] ** 2


def test_evaluation_writes_both_errors(spark, sf01, trained, tmp_path):
    rows = dm.evaluate_delivery_model(spark, sf01, str(tmp_path / "out")).toPandas()
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors["n_rows"] == len(rows)
    assert errors["model_mae"] == pytest.approx((rows.predicted_days - rows.actual_days).abs().mean())
    assert errors["promise_mae"] == pytest.approx((rows.estimated_days - rows.actual_days).abs().mean())


def test_jobs_fail_without_a_saved_model(spark, sf01, tmp_path, monkeypatch):
    from shipwise.plans import requests, streams

    monkeypatch.setattr(dm, "run_path", lambda *_: str(tmp_path / "none"))
    for job in (dm.evaluate_delivery_model, requests.score_request_batch, streams.score_request_stream):
        with pytest.raises(FileNotFoundError):
            job(spark, sf01)


def test_lateness_set_has_the_same_inputs(spark, sf01):
    from shipwise.plans import modelling as md

    days = {r["order_id"]: (r["split"], r["features"]) for r in md.prepare_training_set(spark, sf01).collect()}
    late = md.prepare_lateness_set(spark, sf01).collect()
    assert {r["order_id"]: (r["split"], r["features"]) for r in late} == days
    want = {r["order_id"]: int(r["is_late"]) for r in md.build_order_features(spark, sf01).select("order_id", "is_late").collect()}
    assert all(r["is_late"] == want[r["order_id"]] for r in late)


def test_save_then_load_changes_no_prediction(spark, sf01, trained, tmp_path):
    path = str(tmp_path / "model")
    rg.save_model(spark, trained, path)
    loaded = rg.load_model(spark, path)
    prepared, _, _ = dm.prepared_set(spark, sf01)
    a = [r[0] for r in prepared.select(rg.predict_column(trained)).collect()]
    b = [r[0] for r in prepared.select(rg.predict_column(loaded)).collect()]
    assert a == b
    assert loaded.state.vocabularies == trained.state.vocabularies


def test_missing_model_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        rg.load_model(spark, str(tmp_path / "nothing-here"))


def test_open_order_predictions(spark, sf01, trained):
    got = dm.score_open_orders(spark, sf01).toPandas()
    assert got.order_id.is_unique and len(got) > 0
    lo, hi = trained.clip
    assert got.prediction_delivery_days.between(lo, hi).all()
    subset = set(got.order_id[:5])
    from shipwise.operators import features as ft
    from shipwise.sources.tables import Tables

    t = Tables(spark, sf01)
    feats = ft.open_order_features(t.shop_orders, t.order_items, t.customers, t.sellers, t.products, t.category_names)
    few = dm.score_open_orders_with(trained, feats.filter(F.col("order_id").isin(list(subset)))).toPandas()
    merged = few.merge(got, on="order_id", suffixes=("_few", "_all"))
    assert len(merged) == len(subset)
    assert (merged.prediction_delivery_days_few == merged.prediction_delivery_days_all).all()


def test_model_without_vocabularies_is_refused(spark, sf01, trained):
    broken = rg.NetworkModel(sizes=trained.sizes, params=trained.params, state=PreparedState())
    with pytest.raises(ValueError):
        dm.score_open_orders_with(broken, spark.createDataFrame([], "order_id string"))


def test_train_history_variant_keeps_the_split(spark, sf01):
    from shipwise.plans import modelling as md

    a = {r["order_id"]: r["split"] for r in md.prepared_set(spark, sf01)[0].select("order_id", "split").collect()}
    b = {r["order_id"]: r["split"] for r in md.prepared_set(spark, sf01, "train")[0].select("order_id", "split").collect()}
    assert a == b
    errors = {r["seller_history"]: r for r in dm.leakage_free_model_error(spark, sf01).collect()}
    assert set(errors) == {"all", "train"}
    assert errors["all"]["n_test"] == errors["train"]["n_test"]


def test_calibration_bins_cover_the_test_split(spark, sf01, trained):
    bins = dm.model_calibration_by_decile(spark, sf01).toPandas().sort_values("decile")
    rows = dm.evaluate_delivery_model(spark, sf01).toPandas()
    assert bins.n_orders.sum() == len(rows)
    assert bins.decile.between(1, 10).all()
    # bins are ordered by prediction: each bin starts at or above the last one's end
    assert (bins.min_predicted_days.to_numpy()[1:] >= bins.max_predicted_days.to_numpy()[:-1] - 1e-12).all()
    overall = (rows.predicted_days - rows.actual_days).abs().mean()
    assert (bins.mae * bins.n_orders).sum() / bins.n_orders.sum() == pytest.approx(overall, rel=1e-9)
