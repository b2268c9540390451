"""Exactly-once outputs for ``foreachBatch`` sinks, without overwriting.

Each micro-batch writes its outputs into a fresh attempt folder
``<out>/<part>/batch_id=<n>/attempt=<id>`` and then records a commit
``<out>/_commits/<n>`` naming that attempt. A batch replayed after a failure
finds its commit and writes nothing again; an attempt that died before its
commit is simply never read. Readers see committed attempts only, so every
batch counts exactly once and no earlier output is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.plans.store import exists

_COMMIT_SCHEMA = "batch_id bigint, attempt string"


def _commit_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/_commits/{batch_id:020d}"


def is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    return exists(spark, f"{_commit_path(out_dir, batch_id)}/_SUCCESS")


def write_batch(spark: SparkSession, out_dir: str, batch_id: int, parts: dict[str, DataFrame]) -> None:
    """Writes one micro-batch's outputs and commits them, once."""
    if is_committed(spark, out_dir, batch_id):
        return
    attempt = uuid.uuid4().hex
    for part, df in parts.items():
        df.write.parquet(f"{out_dir}/{part}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], _COMMIT_SCHEMA).coalesce(1).write.parquet(_commit_path(out_dir, batch_id))


def commits(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(batch_id, attempt) of every committed micro-batch, in batch order."""
    if not exists(spark, f"{out_dir}/_commits"):
        return []
    rows = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{out_dir}/_commits/*").collect()
    return sorted((r["batch_id"], r["attempt"]) for r in rows)


def read_part(spark: SparkSession, out_dir: str, part: str, schema: str) -> DataFrame:
    """One output over all committed micro-batches, with a ``batch_id``
    column, read as a single scan."""
    done = commits(spark, out_dir)
    if not done:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    paths = [f"{out_dir}/{part}/batch_id={b}/attempt={a}" for b, a in done]
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .withColumn("batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=([0-9]+)", 1).cast("bigint"))
    )


def read_latest(spark: SparkSession, out_dir: str, part: str, schema: str, key: str) -> DataFrame:
    """An output whose micro-batches replace rows by ``key``: the latest row of each key."""
    rows = read_part(spark, out_dir, part, schema)
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row"))
    return latest.select("row.*").drop("batch_id")
