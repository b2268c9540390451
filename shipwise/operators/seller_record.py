"""Each seller's delivery record as it stood at a given moment.

Deliveries and questions about them form one timeline per seller; the answer
to a question is a running total over the deliveries before it. A busy
seller's timeline is cut into days: a task adds up one day of one seller, and
the totals of the days before, one row each, are added to it.

Durations are summed in whole microseconds, so results do not depend on the
order of additions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions.timing import micros_between
from shipwise.operators.features import ORDER_FEATURES_SQL

_DAY = 86_400_000_000
_TOTALS = ("n", "micros", "late")


def seller_timeline(features: DataFrame, items: DataFrame) -> DataFrame:
    """Deliveries of each seller, and a question for every order's approval.

    ``features`` is the order feature table. A delivery row has the number of
    the seller's lines in the order, with their delivery time and late lines in
    total. An approval row (with ``order_id``) has minus what its own order
    would wrongly count for, and comes before deliveries of the same moment."""
    approved = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "order_approved_at")
    orders = features.select(
        "order_id", "primary_seller_id", "is_late", approved.alias("approved"), F.round(F.col("delivery_days") * _DAY).cast("bigint").alias("micros")
    )
    lines = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n")).join(orders, "order_id")
    delivered = F.col("approved") + F.col("micros")
    n, none = F.col("n"), F.lit(0).cast("bigint")
    own = F.when(delivered < F.col("approved"), -n).otherwise(none)

    def row(order_id, at, times):
        totals = [times.alias("n"), (times * F.col("micros")).alias("micros"), (times * F.col("is_late")).alias("late")]
        return F.struct(order_id.alias("order_id"), at.alias("at"), *totals)

    question = F.when(F.col("seller_id") == F.col("primary_seller_id"), row(F.col("order_id"), F.col("approved"), own))
    rows = F.array_compact(F.array(row(F.lit(None).cast("string"), delivered, n), question))
    return lines.select("seller_id", F.explode(rows).alias("row")).select("seller_id", "row.*").withColumn("day", F.floor(F.col("at") / _DAY))


def history_at_approval(timeline: DataFrame) -> DataFrame:
    """For every order of a stored timeline, its primary seller's lines in
    other orders delivered before the approval: number, mean delivery days and
    late rate (null if there are none)."""
    deliveries = [F.when(F.col("order_id").isNull(), F.col(c)).otherwise(0) for c in _TOTALS]
    days = timeline.groupBy("seller_id", "day").agg(*(F.sum(d).alias(c) for d, c in zip(deliveries, _TOTALS)))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("seller_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in _TOTALS))
    so_far = Window.partitionBy("seller_id", "day").orderBy("at", F.col("order_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    asked = timeline.select("*", *(F.sum(d).over(so_far).alias(f"{c}_today") for d, c in zip(deliveries, _TOTALS))).filter("order_id is not null")
    found = asked.join(days, ["seller_id", "day"])
    n, micros, late = (F.col(c) + F.col(f"{c}_today") + F.col(f"{c}_before") for c in _TOTALS)
    return found.select(
        "order_id",
        F.col("seller_id").alias("primary_seller_id"),
        n.alias("n_item_rows"),
        F.when(n > 0, micros / n / F.lit(float(_DAY))).alias("seller_mean_delivery_days"),
        F.when(n > 0, late / n).alias("seller_late_rate"),
    )


# Reference SQL (DuckDB).
SELLER_HISTORY_AT_APPROVAL_SQL = f"""
WITH f AS ({ORDER_FEATURES_SQL}),
past AS (
  SELECT i.seller_id, f.order_id, o.order_delivered_customer_date AS delivered, f.delivery_days, f.is_late
  FROM order_items i JOIN f USING (order_id) JOIN shop_orders o USING (order_id)
)
SELECT f.order_id, f.primary_seller_id, count(p.order_id) AS n_item_rows,
       avg(p.delivery_days) AS seller_mean_delivery_days, avg(p.is_late) AS seller_late_rate
FROM f LEFT JOIN past p ON p.seller_id = f.primary_seller_id AND p.order_id <> f.order_id AND p.delivered < f.order_approved_at
GROUP BY f.order_id, f.primary_seller_id
"""
