"""Streaming jobs over the stored tables.

Each job streams a stored table through the same query a live feed would
use, reads all that has arrived, and returns the output table so far. Output
and checkpoint are kept in the folder ``out``: a job that is called again with
the same folder goes on where it stopped and reads only new files. Without
``out`` a job starts afresh in a new folder under the shared work folder.
Pointing the functions in ``shipwise.streaming`` at a landing folder and a
processing-time trigger runs them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.plans.delivery_model import run_path, saved_model
from shipwise.session import fresh_dir
from shipwise.sources.tables import Tables
from shipwise.streaming import orders as so
from shipwise.streaming import requests as sr

MODEL_PREFERENCE = ("4layer", "default", "2layer")


def dedupe_request_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "request_stream")
    sr.run_dedupe(sr.table_stream(spark, tables_dir, "score_requests"), f"{out}/requests", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/requests")


def score_request_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Scores the request feed with the default model saved for these tables;
    fails when there is none."""
    model = saved_model(spark, tables_dir)
    out = out or fresh_dir(spark, "scoring_stream")
    sr.run_scoring(sr.table_stream(spark, tables_dir, "score_requests"), out, f"{out}/_checkpoint", lambda: model)
    return sr.read_output(spark, out, "predictions", sr.PREDICTION_SCHEMA)


def score_stream_model_switch(spark: SparkSession, tables_dir: str, control: str | None = None, out: str | None = None) -> DataFrame:
    """Scores the request feed with the first saved model of the preference
    list; fails when none of them is saved. A model name written to the path
    ``control`` (see ``request_switch``) switches models between micro-batches
    without restarting the stream."""
    models = {name: run_path(spark, tables_dir, name) for name in MODEL_PREFERENCE}
    out = out or fresh_dir(spark, "switching_stream")
    switch = sr.ModelSwitch(spark, models, MODEL_PREFERENCE, control or f"{out}/model_request")
    sr.run_scoring(sr.table_stream(spark, tables_dir, "score_requests"), out, f"{out}/_checkpoint", switch)
    return sr.read_output(spark, out, "predictions", sr.PREDICTION_SCHEMA)


def hourly_request_volume(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "hourly_requests")
    sr.run_hourly_volume(sr.table_stream(spark, tables_dir, "score_requests"), out, f"{out}/_checkpoint")
    return sr.read_hourly_volume(spark, out)


def stream_state_metrics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The customer-state report over all orders read so far. Each call takes
    items, payments, reviews and customers as they are by then."""
    t = Tables(spark, tables_dir)
    out = out or fresh_dir(spark, "state_report_stream")
    rollups = so.static_rollups(spark, t.order_items, t.order_payments, t.order_reviews, t.customers, fresh_dir(spark, "order_rollups"))
    so.run_state_report(
        sr.table_stream(spark, tables_dir, "shop_orders"), rollups, f"{out}/report", f"{out}/_checkpoint"
    )
    return so.read_state_report(spark, f"{out}/report")
