"""Batch jobs over stored scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import regressor as rg
from shipwise.operators import scoring as sc
from shipwise.plans.delivery_model import saved_model
from shipwise.session import fresh_dir
from shipwise.sources.tables import Tables


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.validate_requests(Tables(spark, tables_dir).score_requests)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.reject_reason_counts(sc.validate_requests(Tables(spark, tables_dir).score_requests))


def request_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.request_arrival_lag(Tables(spark, tables_dir).score_requests)


def score_requests_with(
    spark: SparkSession, requests: DataFrame, model: rg.NetworkModel, out_dir: str | None = None
) -> DataFrame:
    """Validates and scores every distinct request; writes predictions and
    rejects (with reasons) under ``out_dir`` and returns the predictions."""
    out = out_dir or fresh_dir(spark, "scored_requests")
    sc.validated_for_scoring(sc.distinct_requests(requests)).write.parquet(f"{out}/validated")
    predictions, rejects = sc.split_scored(spark.read.parquet(f"{out}/validated"), model)
    rejects.write.parquet(f"{out}/rejects")
    predictions.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def score_request_batch_from(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Scores the stored requests with the model saved at ``model_path``;
    fails when there is none."""
    return score_requests_with(spark, Tables(spark, tables_dir).score_requests, rg.load_model(spark, model_path))


def score_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the stored requests with the default model saved for these
    tables; fails when there is none."""
    return score_requests_with(spark, Tables(spark, tables_dir).score_requests, saved_model(spark, tables_dir))
