"""Structured Streaming jobs over the scoring-request feed.

A request may be delivered more than once, and late; it counts once, by its
request id. Outputs are written per micro-batch and committed once
(``shipwise.streaming.batches``), so a restart from the checkpoint neither
loses nor repeats results and nothing written earlier is overwritten.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipwise.functions.timing import micros_between
from shipwise.functions.requests import with_validation
from shipwise.operators import regressor as rg
from shipwise.operators import scoring as sc
from shipwise.plans.store import exists, is_folder
from shipwise.sources.tables import SCHEMAS
from shipwise.streaming.batches import is_committed, read_latest, read_part, write_batch

log = logging.getLogger(__name__)


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files.

    ``path`` is either a folder that receives the table's files as they land,
    or a folder holding ``<table>.parquet``, a file or a folder of files,
    among other tables.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    whole = f"{path.rstrip('/')}/{table}.parquet"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, whole):
        return reader.parquet(whole)
    if exists(spark, whole):
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(path)


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(c: str) -> F.Column:
    """A naive timestamp as the zoned type that time windows require, read as
    if it were UTC whatever the session time zone, so hour windows line up
    with the naive hours."""
    return F.timestamp_micros(micros_between(_epoch(), c))


def naive_time(c: F.Column) -> F.Column:
    """Back from :func:`event_time` to the naive timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def dedupe_requests(stream: DataFrame) -> DataFrame:
    """Each request once, whatever the number of deliveries and their order.

    There is no watermark, since one would drop first deliveries that are read
    late. The state therefore keeps every request id; on a long-running feed,
    use the RocksDB state store, which holds it on disk."""
    return stream.dropDuplicates(["request_id"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_dedupe(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends distinct requests to a Parquet table (exactly once via the file
    sink's commit log)."""
    q = (
        dedupe_requests(stream)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    query = q.start()
    if available_now:
        _run(query)
    return query


def _batch_writer(out_dir: str, model_for_batch: Callable[[], rg.NetworkModel]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, out_dir, batch_id):
            return
        validated = sc.validated_for_scoring(batch).persist()
        try:
            if validated.isEmpty():
                return  # e.g. a batch of repeated deliveries only
            model = model_for_batch()
            predictions, rejects = sc.split_scored(validated, model)
            write_batch(spark, out_dir, batch_id, {"predictions": predictions, "rejects": rejects})
        finally:
            validated.unpersist()

    return write


def run_scoring(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    model_for_batch: Callable[[], rg.NetworkModel],
    available_now: bool = True,
) -> StreamingQuery:
    """Scores distinct requests as they arrive: predictions and rejects with
    reasons, each micro-batch with the model ``model_for_batch`` returns."""
    q = (
        dedupe_requests(stream)
        .writeStream.foreachBatch(_batch_writer(out_dir, model_for_batch))
        .option("checkpointLocation", checkpoint)
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    query = q.start()
    if available_now:
        _run(query)
    return query


def read_output(spark: SparkSession, out_dir: str, part: str, schema: str) -> DataFrame:
    """A scoring output table over all committed micro-batches."""
    return read_part(spark, out_dir, part, schema).drop("batch_id")


PREDICTION_SCHEMA = (
    "request_id string, prediction_delivery_days double, "
    "top_contributing_features array<struct<feature:string,contribution:double>>, model_name string"
)
REJECT_SCHEMA = "request_id string, received_at timestamp_ntz, body string, reasons array<string>"


class ModelSwitch:
    """Chooses the model for each micro-batch.

    The first name in ``preference`` with a saved model is used at start.
    Writing a model name into the control table ``request_path`` (one line of
    text) asks for a switch, applied from the next micro-batch on. A name with
    no saved model is logged as an error and leaves the current model in
    place. Each model is loaded once.
    """

    def __init__(self, spark: SparkSession, models: dict[str, str], preference: Sequence[str], request_path: str):
        self.spark = spark
        self.models = models
        self.request_path = request_path
        self._cache: dict[str, rg.NetworkModel] = {}
        self.current = next((n for n in preference if self._available(n)), None)
        if self.current is None:
            raise FileNotFoundError(f"none of the preferred models is saved: {list(preference)}")
        self.errors: list[str] = []

    def _available(self, name: str) -> bool:
        path = self.models.get(name)
        return bool(path) and exists(self.spark, f"{path}/network/_SUCCESS")

    def _requested(self) -> str | None:
        """The most recent switch request, if any."""
        if not exists(self.spark, self.request_path):
            return None
        rows = self.spark.read.schema("at long, name string").parquet(f"{self.request_path}/*").collect()
        return max(rows, key=lambda r: (r["at"], r["name"]))["name"].strip() if rows else None

    def __call__(self) -> rg.NetworkModel:
        wanted = self._requested()
        if wanted and wanted != self.current:
            if self._available(wanted):
                self.current = wanted
            else:
                msg = f"model switch to {wanted!r} refused: no saved model; keeping {self.current!r}"
                self.errors.append(msg)
                log.error(msg)
        if self.current not in self._cache:
            model = rg.load_model(self.spark, self.models[self.current])
            model.name = self.current
            self._cache[self.current] = model
        return self._cache[self.current]


def request_switch(spark: SparkSession, request_path: str, name: str) -> None:
    """Asks a running scoring stream to switch to model ``name``. Each request
    is its own small record under ``request_path``; the latest one counts."""
    at = time.time_ns()
    spark.createDataFrame([(at, name)], "at long, name string").coalesce(1).write.parquet(
        f"{request_path}/{at:020d}-{uuid.uuid4().hex[:8]}"
    )


def hourly_volume(stream: DataFrame) -> DataFrame:
    """Distinct requests per hour of send time, however late they arrive.

    An hour is never closed: client clocks are not reliable enough to tell
    when the last request for it has come. The counts take one row an hour."""
    v = dedupe_requests(stream.filter(F.col("sent_at").isNotNull())).withColumn("_sent", event_time("sent_at"))
    return (
        with_validation(v)
        .groupBy(F.window("_sent", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("valid")).alias("n_valid"),
            F.count_if(sc.late_flag()).alias("n_late"),
        )
        .select(naive_time(F.col("w.start")).alias("hour"), "n_requests", "n_valid", "n_late")
    )


def run_hourly_volume(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes every micro-batch's updated hours; :func:`read_hourly_volume`
    keeps each hour's latest counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.sparkSession, out_dir, batch_id, {"updates": batch})

    q = (
        hourly_volume(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    query = q.start()
    if available_now:
        _run(query)
    return query


def read_hourly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each hour's latest counts over the committed micro-batches."""
    schema = "hour timestamp_ntz, n_requests bigint, n_valid bigint, n_late bigint"
    return read_latest(spark, out_dir, "updates", schema, "hour")
