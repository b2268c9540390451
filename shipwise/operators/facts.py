"""Delivered-order facts: one row per delivered order with timing, lateness and
item, payment and review rollups.

Every rollup is aggregated on ``order_id`` before it is joined, so an order
with many lines, payments or reviews never fans out, and all three rollups
arrive hash-partitioned on the join key: the sort-merge joins that stitch
them to the orders add no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.timing import days_between, is_bad_review, is_late

DELIVERED = "delivered"

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_state",
    "order_purchase_timestamp",
    "delivery_days",
    "estimated_days",
    "delay_days",
    "is_late",
    "revenue",
    "freight",
    "n_items",
    "payment_value",
    "max_installments",
    "n_payments",
    "review_score",
    "bad_review",
]


def delivered_orders(orders: DataFrame, require_approval: bool = False) -> DataFrame:
    """Orders with status exactly 'delivered' and both delivered and promised
    dates present; with ``require_approval`` the approval time too."""
    cond = (
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    if require_approval:
        cond = cond & F.col("order_approved_at").isNotNull()
    return orders.filter(cond)


def with_delivery_timing(orders: DataFrame) -> DataFrame:
    """Adds ``delivery_days``, ``estimated_days`` and ``delay_days``, all
    measured from approval in fractional days, and the ``is_late`` flag."""
    return (
        orders.withColumn("delivery_days", days_between("order_approved_at", "order_delivered_customer_date"))
        .withColumn("estimated_days", days_between("order_approved_at", "order_estimated_delivery_date"))
        .withColumn("delay_days", F.col("delivery_days") - F.col("estimated_days"))
        .withColumn("is_late", is_late("delay_days"))
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order over every line, repeats included: revenue, freight, lines."""
    return items.groupBy("order_id").agg(
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count(F.lit(1)).alias("n_items"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, largest installment count, and the number of
    payments as the largest sequence number (sequences 1 and 3 give 3)."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.max("payment_sequential").alias("n_payments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: the best review score."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def order_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    require_approval: bool = False,
) -> DataFrame:
    """The delivered-order facts table, keyed by ``order_id``.

    Orders without approval stay (timing null, not late) unless
    ``require_approval``; orders without lines, payments or reviews keep null
    rollups; unreviewed orders are not bad reviews.
    """
    base = with_delivery_timing(
        delivered_orders(orders, require_approval).select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    )
    facts = (
        base.join(item_rollup(items), "order_id", "left")
        .join(payment_rollup(payments), "order_id", "left")
        .join(review_rollup(reviews), "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .withColumn("bad_review", is_bad_review("review_score"))
    )
    return facts.select(*FACT_COLUMNS)


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Per order in the payments table, whether or not the order is known."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.max("payment_sequential").alias("n_payments"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("payment_type") == "voucher", F.col("payment_value"))), F.lit(0.0)).alias(
            "voucher_value"
        ),
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order in the reviews table: best score, bad flag, distinct reviews."""
    return (
        reviews.groupBy("order_id")
        .agg(F.max("review_score").alias("review_score"), F.count_distinct("review_id").alias("n_reviews"))
        .withColumn("bad_review", F.col("review_score") <= 2)
        .select("order_id", "review_score", "bad_review", "n_reviews")
    )


# Reference SQL (DuckDB, tables registered as views under their names) for
# the facts table; the report queries below build on it.
ORDER_FACTS_SQL = """
WITH d AS (
  SELECT order_id, customer_id, order_purchase_timestamp,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at)) / 86400e6 AS delivery_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_approved_at)) / 86400e6 AS estimated_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), i AS (
  SELECT order_id, sum(price) AS revenue, sum(freight_value) AS freight, count(*) AS n_items
  FROM order_items GROUP BY order_id
), p AS (
  SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS max_installments,
         max(payment_sequential) AS n_payments
  FROM order_payments GROUP BY order_id
), r AS (
  SELECT order_id, max(review_score) AS review_score FROM order_reviews GROUP BY order_id
)
SELECT d.order_id, d.customer_id, c.customer_state, d.order_purchase_timestamp,
       d.delivery_days, d.estimated_days, d.delivery_days - d.estimated_days AS delay_days,
       coalesce(d.delivery_days - d.estimated_days > 0, false) AS is_late,
       i.revenue, i.freight, i.n_items, p.payment_value, p.max_installments, p.n_payments,
       r.review_score, coalesce(r.review_score <= 2, false) AS bad_review
FROM d
LEFT JOIN i USING (order_id)
LEFT JOIN p USING (order_id)
LEFT JOIN r USING (order_id)
LEFT JOIN customers c ON c.customer_id = d.customer_id
"""

ORDER_PAYMENT_SUMMARY_SQL = """
SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS max_installments,
       max(payment_sequential) AS n_payments, count(*) AS n_rows,
       coalesce(sum(CASE WHEN payment_type = 'voucher' THEN payment_value END), 0.0) AS voucher_value
FROM order_payments GROUP BY order_id
"""

ORDER_REVIEW_SCORES_SQL = """
SELECT order_id, max(review_score) AS review_score, max(review_score) <= 2 AS bad_review,
       count(DISTINCT review_id) AS n_reviews
FROM order_reviews GROUP BY order_id
"""
