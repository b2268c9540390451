"""Streaming jobs: several micro-batches, stop and restart, model switching."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shipwise.operators import regressor as rg
from shipwise.plans import delivery_model as dm
from shipwise.plans import operations as ops
from shipwise.plans import requests as rq
from shipwise.plans import streams
from shipwise.sources.tables import Tables
from shipwise.streaming import orders as so
from shipwise.streaming import requests as sr


def _land(table: pa.Table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _requests(sf01) -> pa.Table:
    return pq.read_table(f"{sf01}/score_requests.parquet")


def test_dedupe_survives_restart(spark, sf01, tmp_path):
    t = _requests(sf01)
    n = t.num_rows
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(t.slice(0, n // 2), land, "part-0.parquet")
    sr.run_dedupe(sr.table_stream(spark, land, "score_requests"), out, ck)
    # second delivery: the rest, plus again the last rows of the first part
    _land(pa.concat_tables([t.slice(n // 2 - 5, 5), t.slice(n // 2)]), land, "part-1.parquet")
    sr.run_dedupe(sr.table_stream(spark, land, "score_requests"), out, ck)
    got = spark.read.parquet(out).toPandas()
    want = t.to_pandas().drop_duplicates("request_id")
    assert got.request_id.is_unique
    assert set(got.request_id) == set(want.request_id)


def test_scoring_stream_in_batches_equals_batch(spark, sf01, tmp_path):
    model = dm.trained_model(spark, sf01)
    t = _requests(sf01)
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    bounds = [0, t.num_rows // 3, 2 * t.num_rows // 3, t.num_rows]
    for i in range(3):
        _land(t.slice(bounds[i], bounds[i + 1] - bounds[i]), land, f"part-{i}.parquet")
        # one stop and restart per landed file
        sr.run_scoring(sr.table_stream(spark, land, "score_requests", 1), out, ck, lambda: model)
    streamed = sr.read_output(spark, out, "predictions", sr.PREDICTION_SCHEMA).toPandas()
    batch = rq.score_requests_with(spark, spark.read.parquet(f"{sf01}/score_requests.parquet"), model).toPandas()
    assert streamed.request_id.is_unique
    a = streamed.sort_values("request_id").reset_index(drop=True)
    b = batch.sort_values("request_id").reset_index(drop=True)
    assert a.request_id.tolist() == b.request_id.tolist()
    assert a.prediction_delivery_days.tolist() == b.prediction_delivery_days.tolist()
    assert [list(map(tuple, x)) for x in a.top_contributing_features.map(lambda v: [(d["feature"], d["contribution"]) for d in v])] == [
        list(map(tuple, x)) for x in b.top_contributing_features.map(lambda v: [(d["feature"], d["contribution"]) for d in v])
    ]
    rejects = sr.read_output(spark, out, "rejects", sr.REJECT_SCHEMA).toPandas()
    assert rejects.request_id.is_unique
    lo, hi = model.clip
    assert a.prediction_delivery_days.between(lo, hi).all()


def test_state_report_stream_equals_batch(spark, sf01, tmp_path):
    orders = pq.read_table(f"{sf01}/shop_orders.parquet")  # late rows sit at the end
    land = str(tmp_path / "orders")
    step = orders.num_rows // 4 + 1
    t = Tables(spark, sf01)
    rollups = so.static_rollups(spark, t.order_items, t.order_payments, t.order_reviews, t.customers, str(tmp_path / "r"))
    report, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    for first, last in ((0, 2), (2, 4)):  # a stop and restart half way
        for i in range(first, last):
            _land(orders.slice(i * step, step), land, f"part-{i}.parquet")
        so.run_state_report(sr.table_stream(spark, land, "shop_orders", 1), rollups, report, ck)
    got = so.read_state_report(spark, report).toPandas().set_index("customer_state").sort_index()
    want = ops.state_metrics(spark, sf01).toPandas().set_index("customer_state").sort_index()
    assert list(got.index) == list(want.index)
    pd.testing.assert_frame_equal(got[want.columns], want, check_exact=False, rtol=1e-12)


def test_model_switch(spark, sf01, tmp_path):
    dm.trained_model(spark, sf01)
    other = dm.train(spark, sf01, name="2layer", epochs=1)
    assert other.name == "2layer"
    models = {n: dm.run_path(spark, sf01, n) for n in ("4layer", "default", "2layer")}
    control = str(tmp_path / "control")
    switch = sr.ModelSwitch(spark, models, ("4layer", "default", "2layer"), control)
    assert switch().name == "default"
    sr.request_switch(spark, control, "nonexistent")
    assert switch().name == "default"
    assert switch.errors and "nonexistent" in switch.errors[-1]
    sr.request_switch(spark, control, "2layer")
    assert switch().name == "2layer"
    with pytest.raises(FileNotFoundError):
        sr.ModelSwitch(spark, {"x": str(tmp_path / "none")}, ("x",), control)


def test_hourly_volume_survives_restart(spark, sf01, tmp_path):
    t = _requests(sf01)
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    half = t.num_rows // 2
    _land(t.slice(0, half), land, "part-0.parquet")
    sr.run_hourly_volume(sr.table_stream(spark, land, "score_requests"), out, ck)
    _land(t.slice(half), land, "part-1.parquet")
    sr.run_hourly_volume(sr.table_stream(spark, land, "score_requests"), out, ck)
    got = sr.read_hourly_volume(spark, out).toPandas().set_index("hour").sort_index()
    whole = sr.read_hourly_volume(spark, _one_pass_hourly(spark, sf01, tmp_path)).toPandas().set_index("hour").sort_index()
    pd.testing.assert_frame_equal(got, whole)


def _one_pass_hourly(spark, sf01, tmp_path) -> str:
    out = str(tmp_path / "whole")
    sr.run_hourly_volume(sr.table_stream(spark, sf01, "score_requests"), out, str(tmp_path / "ck-whole"))
    return out


def test_scoring_fails_without_model(spark, sf01, tmp_path):
    with pytest.raises(FileNotFoundError):
        rq.score_request_batch_from(spark, sf01, str(tmp_path / "no-model"))
    assert isinstance(dm.trained_model(spark, sf01), rg.NetworkModel)


def test_a_folder_table_in_many_files_loses_nothing(spark, odd, tmp_path):
    """Files are read in an order that has nothing to do with the requests' times."""
    requests = spark.read.parquet(f"{odd}/score_requests.parquet")
    folder = tmp_path / "tables" / "score_requests.parquet"
    requests.repartition(4, "request_id").write.parquet(str(folder))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):  # stopped and resumed
        sr.run_dedupe(sr.table_stream(spark, str(tmp_path / "tables"), "score_requests", 1), out, ck)
    assert spark.read.parquet(out).count() == requests.select("request_id").distinct().count()
    hours = str(tmp_path / "hours")
    sr.run_hourly_volume(sr.table_stream(spark, str(tmp_path / "tables"), "score_requests", 1), hours, str(tmp_path / "ck-hours"))
    counted = sr.read_hourly_volume(spark, hours).selectExpr("sum(n_requests)").first()[0]
    assert counted == requests.filter("sent_at is not null").select("request_id").distinct().count()


def test_a_running_stream_switches_its_model(spark, sf01, tmp_path):
    dm.trained_model(spark, sf01)
    dm.train(spark, sf01, name="2layer", epochs=1)
    land, out, control = (str(tmp_path / name) for name in ("land", "out", "control"))
    requests = _requests(sf01)
    half = requests.num_rows // 2
    _land(requests.slice(0, half), land, "part-0.parquet")
    _land(requests.slice(half), land, "part-1.parquet")
    os.utime(f"{land}/part-0.parquet", (0, 0))  # read first
    switch = sr.ModelSwitch(spark, {n: dm.run_path(spark, sf01, n) for n in ("default", "2layer")}, ("default",), control)

    def asked_during_the_first_batch() -> rg.NetworkModel:
        model = switch()
        if model.name == "default":
            sr.request_switch(spark, control, "2layer")
        return model

    sr.run_scoring(sr.table_stream(spark, land, "score_requests", 1), out, str(tmp_path / "ck"), asked_during_the_first_batch)
    scored = sr.read_output(spark, out, "predictions", sr.PREDICTION_SCHEMA).toPandas().set_index("request_id").model_name
    first = set(requests.slice(0, half)["request_id"].to_pylist())
    assert set(scored[scored.index.isin(first)]) == {"default"}
    assert set(scored[~scored.index.isin(first)]) == {"2layer"}


def test_jobs_go_on_where_they_stopped(spark, sf001, tmp_path):
    """Called twice with the same folder, the second time after more files have arrived."""
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("order_items", "order_payments", "order_reviews", "customers"):
        shutil.copy(f"{sf001}/{name}.parquet", tables)
    jobs = {
        "request_id": streams.dedupe_request_stream,
        "hour": streams.hourly_request_volume,
        "customer_state": streams.stream_state_metrics,
    }
    for half in (0, 1):
        for name in ("score_requests", "shop_orders"):
            rows = pq.read_table(f"{sf001}/{name}.parquet")
            middle = rows.num_rows // 2
            _land(rows.slice(middle * half, middle if half == 0 else None), str(tables / f"{name}.parquet"), f"part-{half}.parquet")
        got = {key: job(spark, str(tables), str(tmp_path / key)).toPandas() for key, job in jobs.items()}
    for key, job in jobs.items():
        want = job(spark, sf001).toPandas()
        assert got[key][key].is_unique
        a, b = (x.sort_values(key).reset_index(drop=True) for x in (got[key], want))
        pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)
