"""Streaming customer-state report over the order feed.

Orders stream in (late rows included); what their lines, payments and reviews
add up to is written once before the stream starts, as one table with a row
per order, so that every micro-batch looks its orders up in a single join. The
per-state aggregate is additive, so its state is one row per state. Each
micro-batch writes only the states that it changes; the report holds the
latest row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipwise.functions.timing import is_bad_review
from shipwise.operators import facts as fx
from shipwise.operators import reports as rp
from shipwise.streaming.batches import read_latest, write_batch


def static_rollups(
    spark: SparkSession, items: DataFrame, payments: DataFrame, reviews: DataFrame, customers: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Writes one table of all that is known per order and one of the
    customers' states, and returns them read back."""
    per_order = fx.item_rollup(items)
    for other in (fx.payment_rollup(payments), fx.review_rollup(reviews)):
        per_order = per_order.join(other, "order_id", "full_outer")
    out = {}
    for name, df in {"orders": per_order, "customers": customers.select("customer_id", "customer_state")}.items():
        df.write.parquet(f"{out_dir}/{name}")
        out[name] = spark.read.parquet(f"{out_dir}/{name}")
    return out


def streaming_facts(orders: DataFrame, rollups: dict[str, DataFrame]) -> DataFrame:
    """The facts of each streamed delivered order (stream-static joins)."""
    base = fx.with_delivery_timing(
        fx.delivered_orders(orders).select(
            "order_id", "customer_id", "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date"
        )
    )
    return (
        base.join(rollups["orders"], "order_id", "left")
        .join(rollups["customers"], "customer_id", "left")
        .withColumn("bad_review", is_bad_review("review_score"))
    )


def run_state_report(
    orders_stream: DataFrame, rollups: dict[str, DataFrame], report_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the report under ``report_dir`` equal to the state metrics of all
    orders so far; :func:`read_state_report` gives its current rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.sparkSession, report_dir, batch_id, {"report": batch})

    q = (
        rp.state_metrics(streaming_facts(orders_stream, rollups))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    query = q.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


REPORT_SCHEMA = (
    "customer_state string, revenue double, n_orders bigint, late_rate double, mean_review double, "
    "bad_review_rate double"
)


def read_state_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The current state report: each state's latest row."""
    return read_latest(spark, report_dir, "report", REPORT_SCHEMA, "customer_state")
