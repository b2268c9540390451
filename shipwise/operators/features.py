"""Order-level feature table for delivery-time modelling.

One row per delivered, approved order with at least one line. All per-order
line statistics come from a single aggregation on ``order_id`` (sums, distinct
sellers, the primary seller by lowest line number, slack, weight and the
category mode). Seller history and seller location are first combined into one
seller-keyed table so that the per-order rows meet the (possibly very skewed)
primary-seller key in a single join, in which the orders of hot sellers meet
a broadcast copy of their seller rows (``shipwise.functions.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.joins import hot_keys, join_hot_keys_apart
from shipwise.functions.timing import days_between, hours_between, purchase_weekday
from shipwise.operators.facts import delivered_orders
from shipwise.operators.reports import product_category_lookup

UNKNOWN = "unknown"

# The 17 model inputs, in the order the network reads them.
FEATURES = [
    "estimated_days",
    "approval_delay_hours",
    "purchase_weekday",
    "purchase_hour",
    "purchase_month",
    "total_price",
    "total_freight",
    "n_items",
    "n_sellers",
    "shipping_slack_days",
    "total_weight_g",
    "seller_mean_delivery_days",
    "seller_late_rate",
    "same_state",
    "category_encoded",
    "customer_state_code",
    "seller_state_code",
]
NUMERIC_FEATURES = FEATURES[:14]
# Raw categorical columns and the model input each one becomes.
CATEGORICALS = {
    "category_mode": "category_encoded",
    "customer_state": "customer_state_code",
    "primary_seller_state": "seller_state_code",
}

FEATURE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "order_approved_at",
    "delivery_days",
    "is_late",
    "primary_seller_id",
    "estimated_days",
    "approval_delay_hours",
    "purchase_weekday",
    "purchase_hour",
    "purchase_month",
    "total_price",
    "total_freight",
    "n_items",
    "n_sellers",
    "shipping_slack_days",
    "total_weight_g",
    "seller_mean_delivery_days",
    "seller_late_rate",
    "same_state",
    "category_mode",
    "customer_state",
    "primary_seller_state",
]


def modelling_orders(orders: DataFrame) -> DataFrame:
    """Delivered, approved orders with their label and promise in days."""
    return (
        delivered_orders(orders, require_approval=True)
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_approved_at",
            days_between("order_approved_at", "order_delivered_customer_date").alias("delivery_days"),
            days_between("order_approved_at", "order_estimated_delivery_date").alias("estimated_days"),
        )
        .withColumn("is_late", (F.col("delivery_days") > F.col("estimated_days")).cast("int"))
    )


def labelled_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line of a modelling order, carrying the order's label."""
    return items.select("order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value", "shipping_limit_date").join(
        orders.select("order_id", "order_approved_at", "delivery_days", "is_late"), "order_id", "inner"
    )


def seller_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller over lines of delivered, approved orders: mean delivery days,
    late rate and the number of lines. Each order's own label is included."""
    return (
        labelled_items(items, modelling_orders(orders))
        .groupBy("seller_id")
        .agg(
            F.avg("delivery_days").alias("seller_mean_delivery_days"),
            F.avg("is_late").alias("seller_late_rate"),
            F.count(F.lit(1)).alias("n_item_rows"),
        )
    )


def _history_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("seller_id").agg(
        F.avg("delivery_days").alias("seller_mean_delivery_days"),
        F.avg("is_late").alias("seller_late_rate"),
        F.count(F.lit(1)).alias("_seller_lines"),
    )


def order_line_rollup(lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One aggregation per order over its lines, repeats included."""
    lookup = product_category_lookup(products, category_names)
    return (
        lines.join(lookup, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            F.count(F.lit(1)).alias("n_items"),
            # An order's sellers are few, so a per-order set keeps this a
            # single aggregation (one shuffle on order_id) instead of the
            # two-level plan a distinct count needs.
            F.size(F.collect_set("seller_id")).cast("bigint").alias("n_sellers"),
            F.min_by("seller_id", "order_item_id").alias("primary_seller_id"),
            days_between(F.first("order_approved_at"), F.min("shipping_limit_date")).alias("shipping_slack_days"),
            F.coalesce(F.sum("weight_g"), F.lit(0.0)).alias("total_weight_g"),
            F.coalesce(F.mode("category_english", deterministic=True), F.lit(UNKNOWN)).alias("category_mode"),
        )
    )


def _assemble(base: DataFrame, rollup: DataFrame, seller_side: DataFrame, customers: DataFrame) -> DataFrame:
    # One seller may be primary on a large share of orders: its orders meet a
    # broadcast copy of its seller row instead of piling into one task. The
    # seller side (one row per seller) is kept for both uses.
    seller_side = seller_side.persist()
    hot = hot_keys(seller_side, "primary_seller_id", "_seller_lines")
    orders = base.join(rollup, "order_id", "inner")
    return (
        join_hot_keys_apart(orders, seller_side.drop("_seller_lines"), "primary_seller_id", "left", hot)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .withColumn("approval_delay_hours", hours_between("order_purchase_timestamp", "order_approved_at"))
        .withColumn("purchase_weekday", purchase_weekday("order_purchase_timestamp"))
        .withColumn("purchase_hour", F.hour("order_purchase_timestamp"))
        .withColumn("purchase_month", F.month("order_purchase_timestamp"))
        .withColumn(
            "same_state", F.coalesce((F.col("customer_state") == F.col("primary_seller_state")).cast("int"), F.lit(0))
        )
    )


def _seller_side(history_lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller history and seller state in one seller-keyed table."""
    return (
        _history_of(history_lines)
        .join(sellers.select("seller_id", F.col("seller_state").alias("primary_seller_state")), "seller_id", "full")
        .withColumnRenamed("seller_id", "primary_seller_id")
    )


def order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    history_orders: DataFrame | None = None,
) -> DataFrame:
    """The feature table keyed by ``order_id``.

    ``history_orders`` limits which modelling orders feed seller history (for
    example train orders only); by default all of them do.
    """
    base = modelling_orders(orders)
    lines = labelled_items(items, base)
    hist_lines = lines if history_orders is None else lines.join(history_orders.select("order_id"), "order_id", "left_semi")
    rollup = order_line_rollup(lines, products, category_names)
    out = _assemble(base, rollup, _seller_side(hist_lines, sellers), customers)
    return out.select(*FEATURE_COLUMNS)


OPEN_STATUSES = ("shipped", "invoiced", "processing", "approved")


def open_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    statuses: tuple[str, ...] = OPEN_STATUSES,
) -> DataFrame:
    """Inputs for approved orders still in transit: the numeric features as in
    the feature table, with seller history from delivered orders only and the
    promise measured from approval. One row per such order with a line."""
    base = orders.filter(F.col("order_status").isin(list(statuses)) & F.col("order_approved_at").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_approved_at",
        days_between("order_approved_at", "order_estimated_delivery_date").alias("estimated_days"),
    )
    open_lines = items.select(
        "order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value", "shipping_limit_date"
    ).join(base.select("order_id", "order_approved_at"), "order_id", "inner")
    history = labelled_items(items, modelling_orders(orders))
    rollup = order_line_rollup(open_lines, products, category_names)
    return _assemble(base, rollup, _seller_side(history, sellers), customers)


def feature_overview(features: DataFrame) -> DataFrame:
    """Size and overall late rate of the feature table."""
    return features.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("is_late").alias("late_rate"),
        F.avg("delivery_days").alias("mean_delivery_days"),
    )


def late_rate_by_state_pair(features: DataFrame) -> DataFrame:
    """Delivery time and late rate per (customer state, primary seller state)."""
    return (
        features.filter(F.col("customer_state").isNotNull() & F.col("primary_seller_state").isNotNull())
        .groupBy("customer_state", F.col("primary_seller_state").alias("seller_state"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg("is_late").alias("late_rate"),
            F.avg("delivery_days").alias("mean_delivery_days"),
        )
        .withColumn("same_state", (F.col("customer_state") == F.col("seller_state")).cast("int"))
    )


# Reference SQL (DuckDB) for the feature table and the reports built on it.
ORDER_FEATURES_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at)) / 86400e6 AS delivery_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_approved_at)) / 86400e6 AS estimated_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), o2 AS (SELECT *, (delivery_days > estimated_days)::INT AS is_late FROM o),
lines AS (
  SELECT i.*, o2.order_approved_at, o2.delivery_days, o2.is_late,
         CASE WHEN p.product_id IS NULL THEN NULL ELSE coalesce(n.product_category_name_english, 'unknown') END AS cat,
         p.product_weight_g AS weight_g
  FROM order_items i JOIN o2 USING (order_id)
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
), hist AS (
  SELECT seller_id, avg(delivery_days) AS seller_mean_delivery_days, avg(is_late) AS seller_late_rate
  FROM lines GROUP BY seller_id
), modes AS (
  SELECT order_id, cat FROM (
    SELECT order_id, cat, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, cat) AS rn
    FROM lines WHERE cat IS NOT NULL GROUP BY order_id, cat) WHERE rn = 1
), roll AS (
  SELECT order_id, sum(price) AS total_price, sum(freight_value) AS total_freight, count(*) AS n_items,
         count(DISTINCT seller_id) AS n_sellers, arg_min(seller_id, order_item_id) AS primary_seller_id,
         (epoch_us(min(shipping_limit_date)) - epoch_us(any_value(order_approved_at))) / 86400e6 AS shipping_slack_days,
         coalesce(sum(weight_g), 0.0) AS total_weight_g
  FROM lines GROUP BY order_id
)
SELECT o2.order_id, o2.customer_id, o2.order_purchase_timestamp, o2.order_approved_at, o2.delivery_days, o2.is_late,
       r.primary_seller_id, o2.estimated_days,
       (epoch_us(o2.order_approved_at) - epoch_us(o2.order_purchase_timestamp)) / 3600e6 AS approval_delay_hours,
       (isodow(o2.order_purchase_timestamp) - 1)::INT AS purchase_weekday,
       hour(o2.order_purchase_timestamp)::INT AS purchase_hour, month(o2.order_purchase_timestamp)::INT AS purchase_month,
       r.total_price, r.total_freight, r.n_items, r.n_sellers, r.shipping_slack_days, r.total_weight_g,
       h.seller_mean_delivery_days, h.seller_late_rate,
       coalesce((c.customer_state = s.seller_state)::INT, 0) AS same_state,
       coalesce(m.cat, 'unknown') AS category_mode, c.customer_state, s.seller_state AS primary_seller_state
FROM o2 JOIN roll r USING (order_id)
LEFT JOIN modes m USING (order_id)
LEFT JOIN hist h ON h.seller_id = r.primary_seller_id
LEFT JOIN customers c ON c.customer_id = o2.customer_id
LEFT JOIN sellers s ON s.seller_id = r.primary_seller_id
"""

SELLER_DELIVERY_HISTORY_SQL = """
WITH o AS (
  SELECT order_id,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at)) / 86400e6 AS delivery_days,
         (order_delivered_customer_date > order_estimated_delivery_date)::INT AS is_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT seller_id, avg(delivery_days) AS seller_mean_delivery_days, avg(is_late) AS seller_late_rate,
       count(*) AS n_item_rows
FROM order_items JOIN o USING (order_id) GROUP BY seller_id
"""

FEATURE_OVERVIEW_SQL = f"""WITH f AS ({ORDER_FEATURES_SQL})
SELECT count(*) AS n_orders, avg(is_late) AS late_rate, avg(delivery_days) AS mean_delivery_days FROM f"""

LATE_RATE_BY_STATE_PAIR_SQL = f"""WITH f AS ({ORDER_FEATURES_SQL})
SELECT customer_state, primary_seller_state AS seller_state, count(*) AS n_orders, avg(is_late) AS late_rate,
       avg(delivery_days) AS mean_delivery_days, (customer_state = primary_seller_state)::INT AS same_state
FROM f WHERE customer_state IS NOT NULL AND primary_seller_state IS NOT NULL
GROUP BY customer_state, primary_seller_state"""
