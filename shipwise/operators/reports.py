"""Operations report: margins, seller, category and state segments, review
distributions and the focus rankings that say where to act first.

Segment tables are grouped aggregates over the facts table. Item-grain
segments (sellers, categories) first attach each order's facts to its lines
with one join on ``order_id``; the per-segment aggregates then run as partial
plus final aggregation, so a seller holding a third of all lines still sends
only one pre-aggregated row per task through the shuffle. Distinct order
counts are planned by Spark as a (segment, order) aggregation first, which is
skew-free for the same reason. Totals used as denominators are one-row
aggregates, the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions.joins import hot_keys, join_hot_keys_apart
from shipwise.functions.stats import equal_width_histogram, exact_percentiles, one_row_totals
from shipwise.functions.timing import month_label
from shipwise.operators.facts import ORDER_FACTS_SQL

# Weights of the focus score: revenue share, review shortfall, late rate.
CATEGORY_FOCUS_WEIGHTS = (0.4, 0.35, 0.25)
STATE_FOCUS_WEIGHTS = (0.4, 0.3, 0.3)


def _rate(flag: str) -> Column:
    return F.avg(F.col(flag).cast("int"))


def _pct_of_total(df: DataFrame, count_col: str) -> DataFrame:
    total = one_row_totals(df, F.sum(count_col).alias("_total"))
    return df.crossJoin(total).withColumn("pct", 100.0 * F.col(count_col) / F.col("_total")).drop("_total")


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit runs as a distributed top-k; the rank window then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- item grain


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products whose category has an English name, matched exactly."""
    return products.select("product_id", "product_category_name").join(
        category_names.select("product_category_name", F.col("product_category_name_english").alias("category")),
        "product_category_name",
        "inner",
    ).select("product_id", "category")


def product_category_lookup(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Every product with its English category, 'unknown' when missing or
    untranslated, and its weight as stored."""
    names = category_names.select("product_category_name", "product_category_name_english")
    return products.join(names, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit("unknown")).alias("category_english"),
        F.col("product_weight_g").alias("weight_g"),
    )


def item_facts(items: DataFrame, facts: DataFrame, hot: list | None = None) -> DataFrame:
    """Every line of an order in the facts, carrying that order's facts.

    ``hot`` lists orders holding a large share of all lines (for example many
    copies of one line, see :func:`hot_orders`); their lines meet a broadcast
    of their facts rows instead of piling into one shuffle task."""
    lines = items.select("order_id", "seller_id", "product_id", "price")
    return join_hot_keys_apart(lines, facts, "order_id", "inner", list(hot or []))


def hot_orders(facts: DataFrame) -> list:
    """Orders whose line count makes them hot (see ``shipwise.functions.joins``)."""
    return hot_keys(facts.select("order_id", "n_items"), "order_id", "n_items")


def seller_metrics(items: DataFrame, facts: DataFrame, hot: list | None = None) -> DataFrame:
    """Per seller over its lines: distinct orders, whole-order revenue credited
    once per line, and line-weighted late rate, review and delay."""
    return (
        item_facts(items, facts, hot)
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            _rate("is_late").alias("late_rate"),
            F.avg("review_score").alias("mean_review"),
            F.avg("delay_days").alias("mean_delay_days"),
        )
    )


def category_metrics(
    items: DataFrame, facts: DataFrame, products: DataFrame, category_names: DataFrame, hot: list | None = None
) -> DataFrame:
    """Per English category over lines: whole-order revenue credited per line,
    distinct orders, and line-weighted lateness and reviews."""
    return (
        item_facts(items, facts, hot)
        .join(product_categories(products, category_names), "product_id", "inner")
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.count_distinct("order_id").alias("n_orders"),
            _rate("is_late").alias("late_rate"),
            F.avg("review_score").alias("mean_review"),
            _rate("bad_review").alias("bad_review_rate"),
        )
    )


def revenue_by_category(
    items: DataFrame, facts: DataFrame, products: DataFrame, category_names: DataFrame, hot: list | None = None
) -> DataFrame:
    """Item revenue per English category, each line price counted once."""
    return (
        item_facts(items, facts, hot)
        .join(product_categories(products, category_names), "product_id", "inner")
        .groupBy("category")
        .agg(
            F.sum("price").alias("item_revenue"),
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


def revenue_by_state(items: DataFrame, facts: DataFrame, hot: list | None = None) -> DataFrame:
    """Item revenue per customer state, each line price counted once."""
    return (
        item_facts(items, facts, hot)
        .filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.sum("price").alias("item_revenue"), F.count_distinct("order_id").alias("n_orders"))
    )


# --------------------------------------------------------------- order grain


def state_metrics(facts: DataFrame) -> DataFrame:
    """Per customer state as stored, at order grain."""
    return (
        facts.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).alias("n_orders"),
            _rate("is_late").alias("late_rate"),
            F.avg("review_score").alias("mean_review"),
            _rate("bad_review").alias("bad_review_rate"),
        )
    )


def margin_summary(facts: DataFrame) -> DataFrame:
    """One row of margin pressure over delivered orders."""
    return facts.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_payment"),
        F.try_divide(100.0 * F.coalesce(F.sum("freight"), F.lit(0.0)), F.sum("payment_value")).alias("freight_pct"),
        F.avg("payment_value").alias("mean_payment"),
        F.avg("max_installments").alias("mean_installments"),
    )


def installment_distribution(payments: DataFrame, k: int = 12) -> DataFrame:
    """Orders per largest installment count, over every payment row; the ``k``
    smallest counts, ascending."""
    per_order = payments.groupBy("order_id").agg(F.max("payment_installments").alias("max_installments"))
    return (
        per_order.groupBy("max_installments")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy("max_installments")
        .limit(k)
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Rows and percentage per score over all raw review rows."""
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("n_reviews"))
    return _pct_of_total(counts, "n_reviews")


def bad_review_rate(facts: DataFrame) -> DataFrame:
    """Percentage of delivered orders whose best review is bad."""
    return facts.agg(
        F.count(F.lit(1)).alias("n_orders"),
        (100.0 * _rate("bad_review")).alias("bad_review_pct"),
    )


def review_by_lateness(facts: DataFrame) -> DataFrame:
    """Mean review of late and of on-time delivered orders."""
    return facts.groupBy("is_late").agg(F.count(F.lit(1)).alias("n_orders"), F.avg("review_score").alias("mean_review"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status, exactly as stored, with their share."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    return _pct_of_total(counts, "n_orders")


def orders_over_time(orders: DataFrame, unit: str = "month") -> DataFrame:
    """Orders and delivered orders per purchase period ('year', 'quarter',
    'month', 'week' or 'day'), all statuses; ``period`` is the period start."""
    return (
        orders.withColumn("period", F.date_trunc(unit, "order_purchase_timestamp").cast("timestamp_ntz"))
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("order_status") == "delivered").alias("n_delivered"),
        )
    )


def orders_per_month(orders: DataFrame) -> DataFrame:
    """Orders and delivered orders per purchase month ('YYYY-MM'), all statuses."""
    return orders_over_time(orders, "month").select(
        month_label("period").alias("month"), "n_orders", "n_delivered"
    )


def on_time_share(facts: DataFrame) -> DataFrame:
    """Delivered orders on time and late, with their share."""
    counts = facts.groupBy("is_late").agg(F.count(F.lit(1)).alias("n_orders"))
    return _pct_of_total(counts, "n_orders")


def delay_histogram(facts: DataFrame, bins: int = 50) -> DataFrame:
    """Delivered orders in equal-width bins of delay against the promise."""
    return equal_width_histogram(facts, "delay_days", bins, "n_orders")


def review_by_delay_bucket(facts: DataFrame, early_edge: float = -7.0, late_edge: float = 0.0) -> DataFrame:
    """Mean review and bad-review rate for well-early, near-promise and late
    deliveries."""
    d = F.col("delay_days")
    bucket = F.when(d < early_edge, "early").when(d <= late_edge, "on_time").otherwise("late")
    return (
        facts.filter(d.isNotNull())
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg("review_score").alias("mean_review"),
            _rate("bad_review").alias("bad_review_rate"),
        )
    )


def promise_error_by_state(facts: DataFrame) -> DataFrame:
    """Distance between promised and actual delivery per customer state."""
    return (
        facts.filter(F.col("delay_days").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg(F.abs("delay_days")).alias("promise_mae_days"),
            F.avg("delay_days").alias("mean_delay_days"),
            _rate("is_late").alias("late_rate"),
        )
    )


def monthly_delivery_trend(facts: DataFrame) -> DataFrame:
    """Service quality per purchase month."""
    return (
        facts.withColumn("month", month_label("order_purchase_timestamp"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            _rate("is_late").alias("late_rate"),
            F.avg("review_score").alias("mean_review"),
            _rate("bad_review").alias("bad_review_rate"),
            F.sum("revenue").alias("revenue"),
        )
    )


# ------------------------------------------------------------ seller summaries


def seller_concentration(sellers: DataFrame, k: int = 10) -> DataFrame:
    """Seller count, summed order counts and the top ``k`` sellers' share."""
    top = sellers.orderBy(F.desc("n_orders"), "seller_id").limit(k).agg(F.sum("n_orders").alias("_top"))
    totals = sellers.agg(F.count(F.lit(1)).alias("n_sellers"), F.sum("n_orders").alias("total_orders"))
    return totals.crossJoin(F.broadcast(top)).select(
        "n_sellers",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.try_divide(100.0 * F.col("_top"), F.col("total_orders")).alias("top10_pct"),
    )


def seller_risk_counts(sellers: DataFrame, late_threshold: float = 0.15, review_threshold: float = 4.0) -> DataFrame:
    """Sellers late too often and sellers reviewed too low, as counts and shares."""
    return sellers.agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.count_if(F.col("late_rate") > late_threshold).alias("n_late"),
        F.count_if(F.col("mean_review") < review_threshold).alias("n_low_review"),
    ).select(
        "n_sellers",
        "n_late",
        F.try_divide(100.0 * F.col("n_late"), F.col("n_sellers")).alias("pct_late"),
        "n_low_review",
        F.try_divide(100.0 * F.col("n_low_review"), F.col("n_sellers")).alias("pct_low_review"),
    )


SELLER_MEASURES = ("n_orders", "late_rate", "mean_review")


def _seller_long(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in SELLER_MEASURES])
        ).alias("x")
    ).select("x.measure", "x.v")


def describe(df: DataFrame, cols: list[str], decimals: int | None = 3) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each
    column (nulls skipped, every row weighted equally): one row per statistic,
    one column per input column, rounded to ``decimals``."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in cols])).alias("x")
    ).select("x.measure", "x.v")
    basic = long.groupBy("measure").agg(
        F.count("v").cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_percentiles(long, "v", [0.25, 0.5, 0.75], ["measure"]).select(
        "measure", F.col("p0").alias("25%"), F.col("p1").alias("50%"), F.col("p2").alias("75%")
    )
    stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    wide = basic.join(quart, "measure", "left")
    value = F.col("c.value") if decimals is None else F.round("c.value", decimals)
    cells = wide.select(
        "measure",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(f"`{s}`").alias("value")) for s in stats])).alias(
            "c"
        ),
    ).select("measure", "c.statistic", value.alias("value"))
    return (
        cells.groupBy("statistic")
        .pivot("measure", list(cols))
        .agg(F.first("value"))
        .select("statistic", *[F.col(m).cast("double").alias(m) for m in cols])
    )


def seller_stats_summary(sellers: DataFrame) -> DataFrame:
    """Descriptive statistics of the seller measures, each seller weighted
    equally, rounded to 3 decimals."""
    return describe(sellers, list(SELLER_MEASURES))


def approx_seller_quartiles(sellers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the seller measures from a mergeable sketch."""
    return (
        _seller_long(sellers)
        .groupBy("measure")
        .agg(F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select("measure", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))
    )


def orders_per_seller_histogram(sellers: DataFrame, bins: int = 50) -> DataFrame:
    """Sellers in equal-width bins of their delivered-order count."""
    return equal_width_histogram(sellers, "n_orders", bins, "n_sellers")


def seller_scorecard(
    sellers_metrics: DataFrame, sellers: DataFrame, late_threshold: float = 0.15, review_threshold: float = 4.0
) -> DataFrame:
    """One row per seller: location, volume share, lateness, reviews, risk flags."""
    total = one_row_totals(sellers_metrics, F.sum("n_orders").alias("_total"))
    return (
        sellers_metrics.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .crossJoin(total)
        .select(
            "seller_id",
            "seller_state",
            "n_orders",
            F.try_divide(100.0 * F.col("n_orders"), F.col("_total")).alias("order_share_pct"),
            "late_rate",
            "mean_review",
            (F.col("late_rate") > late_threshold).alias("late_risk"),
            F.coalesce(F.col("mean_review") < review_threshold, F.lit(False)).alias("review_risk"),
        )
    )


# ---------------------------------------------------------------- rankings


def worst_categories(categories: DataFrame, min_orders: int = 100, k: int = 10) -> DataFrame:
    """Categories with the highest bad-review rate among those with support."""
    order = [F.desc("bad_review_rate"), F.asc("category")]
    return _ranked(min_support(categories, min_orders), order, k).select(
        "rank", "category", "n_orders", "bad_review_rate", "mean_review", "late_rate"
    )


def share_of_max(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out`` = col / (largest col over all rows); the one-row maximum is
    the only thing broadcast."""
    top = one_row_totals(df, F.max(col).alias("_max"))
    return df.crossJoin(top).withColumn(out, F.try_divide(F.col(col), F.col("_max"))).drop("_max")


def min_support(df: DataFrame, n: int, col: str = "n_orders") -> DataFrame:
    """Segments with at least ``n`` orders."""
    return df.filter(F.col(col) >= n)


def focus_score(df: DataFrame, weights: tuple[float, float, float]) -> DataFrame:
    """Weighted score of revenue share (against the largest revenue over all
    rows), review shortfall and late rate."""
    w_rev, w_review, w_late = weights
    score = (
        F.lit(w_rev) * F.col("_revenue_share")
        + F.lit(w_review) * (1 - F.col("mean_review") / 5.0)
        + F.lit(w_late) * F.col("late_rate")
    )
    return share_of_max(df, "revenue", "_revenue_share").withColumn("focus_score", score).drop("_revenue_share")


def category_focus(categories: DataFrame, min_orders: int = 200, k: int = 15) -> DataFrame:
    """Categories that need attention first."""
    scored = focus_score(categories, CATEGORY_FOCUS_WEIGHTS)
    kept = min_support(scored, min_orders).filter(F.col("focus_score").isNotNull())
    return _ranked(kept, [F.desc("focus_score"), F.asc("category")], k).select(
        "rank", "category", "focus_score", "revenue", "n_orders", "mean_review", "late_rate", "bad_review_rate"
    )


def state_focus(states: DataFrame, k: int = 10) -> DataFrame:
    """Customer states that need attention first; no support filter."""
    scored = focus_score(states, STATE_FOCUS_WEIGHTS).filter(F.col("focus_score").isNotNull())
    return _ranked(scored, [F.desc("focus_score"), F.asc("customer_state")], k).select(
        "rank", "customer_state", "focus_score", "revenue", "n_orders", "mean_review", "late_rate", "bad_review_rate"
    )


def focus_chart(focus: DataFrame, k: int = 8) -> DataFrame:
    """Chart series for the first ``k`` focus categories."""
    return focus.filter(F.col("rank") <= k).select(
        "rank",
        "category",
        (F.col("revenue") / 1_000_000.0).alias("revenue_millions"),
        (100.0 * F.col("bad_review_rate")).alias("bad_review_pct"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what each report returns; the test suite compares them.

_WITH_FACTS = f"WITH facts AS ({ORDER_FACTS_SQL})"
_ITEM_FACTS = "item_facts AS (SELECT i.order_id, i.seller_id, i.product_id, i.price, f.* EXCLUDE (order_id) FROM order_items i JOIN facts f USING (order_id))"
_CATS = (
    "cats AS (SELECT p.product_id, n.product_category_name_english AS category FROM products p "
    "JOIN category_names n ON n.product_category_name = p.product_category_name)"
)
_SELLERS = (
    "sellers_m AS (SELECT seller_id, count(DISTINCT order_id) AS n_orders, coalesce(sum(revenue), 0.0) AS total_revenue, "
    "avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review, avg(delay_days) AS mean_delay_days "
    "FROM item_facts GROUP BY seller_id)"
)
_CATEGORIES = (
    "cat_m AS (SELECT category, coalesce(sum(revenue), 0.0) AS revenue, count(DISTINCT order_id) AS n_orders, "
    "avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review, avg(bad_review::INT) AS bad_review_rate "
    "FROM item_facts JOIN cats USING (product_id) GROUP BY category)"
)
_STATES = (
    "state_m AS (SELECT customer_state, coalesce(sum(revenue), 0.0) AS revenue, count(*) AS n_orders, "
    "avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review, avg(bad_review::INT) AS bad_review_rate "
    "FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state)"
)

STATE_METRICS_SQL = f"{_WITH_FACTS}, {_STATES} SELECT * FROM state_m"

SELLER_METRICS_SQL = f"{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS} SELECT * FROM sellers_m"

CATEGORY_METRICS_SQL = f"{_WITH_FACTS}, {_ITEM_FACTS}, {_CATS}, {_CATEGORIES} SELECT * FROM cat_m"

PRODUCT_CATEGORY_LOOKUP_SQL = """
SELECT p.product_id, coalesce(n.product_category_name_english, 'unknown') AS category_english,
       p.product_weight_g AS weight_g
FROM products p LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
"""

REVENUE_BY_CATEGORY_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_CATS}
SELECT category, sum(price) AS item_revenue, count(*) AS n_items, count(DISTINCT order_id) AS n_orders
FROM item_facts JOIN cats USING (product_id) GROUP BY category"""

REVENUE_BY_STATE_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}
SELECT customer_state, sum(price) AS item_revenue, count(DISTINCT order_id) AS n_orders
FROM item_facts WHERE customer_state IS NOT NULL GROUP BY customer_state"""

MARGIN_SUMMARY_SQL = f"""{_WITH_FACTS}
SELECT coalesce(sum(revenue), 0.0) AS total_revenue, coalesce(sum(payment_value), 0.0) AS total_payment,
       100.0 * coalesce(sum(freight), 0.0) / nullif(sum(payment_value), 0) AS freight_pct,
       avg(payment_value) AS mean_payment, avg(max_installments) AS mean_installments
FROM facts"""

INSTALLMENT_DISTRIBUTION_SQL = """
SELECT max_installments, count(*) AS n_orders
FROM (SELECT order_id, max(payment_installments) AS max_installments FROM order_payments GROUP BY order_id)
GROUP BY max_installments ORDER BY max_installments LIMIT 12"""

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS n_reviews, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM order_reviews GROUP BY review_score"""

BAD_REVIEW_RATE_SQL = f"""{_WITH_FACTS}
SELECT count(*) AS n_orders, 100.0 * avg(bad_review::INT) AS bad_review_pct FROM facts"""

REVIEW_BY_LATENESS_SQL = f"""{_WITH_FACTS}
SELECT is_late, count(*) AS n_orders, avg(review_score) AS mean_review FROM facts GROUP BY is_late"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS n_orders, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM shop_orders GROUP BY order_status"""

ORDERS_PER_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS n_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS n_delivered
FROM shop_orders GROUP BY month"""

ON_TIME_SHARE_SQL = f"""{_WITH_FACTS}
SELECT is_late, count(*) AS n_orders, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM facts GROUP BY is_late"""

_HISTOGRAM_SQL = """
, vals AS (SELECT {col}::DOUBLE AS v FROM {src} WHERE {col} IS NOT NULL)
, b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM vals)
, bins AS (SELECT i::INT AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper, lo, hi, w
           FROM range(50) t(i), b)
SELECT bin, lower, upper,
       (SELECT count(*) FROM vals
         WHERE (w = 0 AND bin = 0)
            OR (w > 0 AND ((v >= lower AND v < upper) OR (bin = 49 AND v = hi)))) AS {count_name}
FROM bins"""

DELAY_HISTOGRAM_SQL = _WITH_FACTS + _HISTOGRAM_SQL.format(col="delay_days", src="facts", count_name="n_orders")

ORDERS_PER_SELLER_HISTOGRAM_SQL = (
    f"{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS}"
    + _HISTOGRAM_SQL.format(col="n_orders", src="sellers_m", count_name="n_sellers")
)

REVIEW_BY_DELAY_BUCKET_SQL = f"""{_WITH_FACTS}
SELECT CASE WHEN delay_days < -7 THEN 'early' WHEN delay_days <= 0 THEN 'on_time' ELSE 'late' END AS bucket,
       count(*) AS n_orders, avg(review_score) AS mean_review, avg(bad_review::INT) AS bad_review_rate
FROM facts WHERE delay_days IS NOT NULL GROUP BY bucket"""

PROMISE_ERROR_BY_STATE_SQL = f"""{_WITH_FACTS}
SELECT customer_state, count(*) AS n_orders, avg(abs(delay_days)) AS promise_mae_days,
       avg(delay_days) AS mean_delay_days, avg(is_late::INT) AS late_rate
FROM facts WHERE delay_days IS NOT NULL AND customer_state IS NOT NULL GROUP BY customer_state"""

MONTHLY_DELIVERY_TREND_SQL = f"""{_WITH_FACTS}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS n_orders,
       avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review,
       avg(bad_review::INT) AS bad_review_rate, sum(revenue) AS revenue
FROM facts GROUP BY month"""

SELLER_CONCENTRATION_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS}
SELECT count(*) AS n_sellers, coalesce(sum(n_orders), 0)::BIGINT AS total_orders,
       100.0 * (SELECT sum(n_orders) FROM (SELECT n_orders FROM sellers_m ORDER BY n_orders DESC LIMIT 10))
             / sum(n_orders) AS top10_pct
FROM sellers_m"""

SELLER_RISK_COUNTS_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS}
SELECT count(*) AS n_sellers, count(*) FILTER (WHERE late_rate > 0.15) AS n_late,
       100.0 * count(*) FILTER (WHERE late_rate > 0.15) / count(*) AS pct_late,
       count(*) FILTER (WHERE mean_review < 4) AS n_low_review,
       100.0 * count(*) FILTER (WHERE mean_review < 4) / count(*) AS pct_low_review
FROM sellers_m"""

SELLER_STATS_SUMMARY_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS},
long AS (UNPIVOT (SELECT n_orders::DOUBLE AS n_orders, late_rate, mean_review FROM sellers_m)
         ON n_orders, late_rate, mean_review INTO NAME measure VALUE v),
s AS (SELECT measure, count(v)::DOUBLE AS "count", avg(v) AS "mean", stddev_samp(v) AS "std", min(v) AS "min",
             quantile_cont(v, 0.25) AS "25%", quantile_cont(v, 0.5) AS "50%", quantile_cont(v, 0.75) AS "75%",
             max(v) AS "max" FROM long GROUP BY measure),
cells AS (UNPIVOT s ON "count", "mean", "std", "min", "25%", "50%", "75%", "max" INTO NAME statistic VALUE value)
SELECT statistic,
       round(max(value) FILTER (WHERE measure = 'n_orders'), 3) AS n_orders,
       round(max(value) FILTER (WHERE measure = 'late_rate'), 3) AS late_rate,
       round(max(value) FILTER (WHERE measure = 'mean_review'), 3) AS mean_review
FROM cells GROUP BY statistic"""

SELLER_SCORECARD_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_SELLERS}
SELECT m.seller_id, s.seller_state, m.n_orders, 100.0 * m.n_orders / sum(m.n_orders) OVER () AS order_share_pct,
       m.late_rate, m.mean_review, m.late_rate > 0.15 AS late_risk, coalesce(m.mean_review < 4, false) AS review_risk
FROM sellers_m m LEFT JOIN sellers s USING (seller_id)"""

WORST_CATEGORIES_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_CATS}, {_CATEGORIES}
SELECT row_number() OVER (ORDER BY bad_review_rate DESC, category)::INT AS rank, category, n_orders,
       bad_review_rate, mean_review, late_rate
FROM cat_m WHERE n_orders >= 100 ORDER BY rank LIMIT 10"""

CATEGORY_FOCUS_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_CATS}, {_CATEGORIES},
scored AS (SELECT *, 0.4 * revenue / (SELECT max(revenue) FROM cat_m) + 0.35 * (1 - mean_review / 5.0)
                     + 0.25 * late_rate AS focus_score FROM cat_m)
SELECT row_number() OVER (ORDER BY focus_score DESC, category)::INT AS rank, category, focus_score, revenue,
       n_orders, mean_review, late_rate, bad_review_rate
FROM scored WHERE n_orders >= 200 AND focus_score IS NOT NULL ORDER BY rank LIMIT 15"""

STATE_FOCUS_SQL = f"""{_WITH_FACTS}, {_STATES},
scored AS (SELECT *, 0.4 * revenue / (SELECT max(revenue) FROM state_m) + 0.3 * (1 - mean_review / 5.0)
                     + 0.3 * late_rate AS focus_score FROM state_m)
SELECT row_number() OVER (ORDER BY focus_score DESC, customer_state)::INT AS rank, customer_state, focus_score,
       revenue, n_orders, mean_review, late_rate, bad_review_rate
FROM scored WHERE focus_score IS NOT NULL ORDER BY rank LIMIT 10"""

FOCUS_CHART_SQL = f"""WITH focus AS ({CATEGORY_FOCUS_SQL})
SELECT rank, category, revenue / 1000000.0 AS revenue_millions, 100.0 * bad_review_rate AS bad_review_pct
FROM focus WHERE rank <= 8"""


# ------------------------------------------------------- further reports


def seller_lateness_trend(items: DataFrame, facts: DataFrame, hot: list | None = None) -> DataFrame:
    """Per seller and purchase month: delivered orders and line-weighted late
    rate, to spot sellers whose lateness is rising."""
    return (
        item_facts(items, facts, hot)
        .withColumn("month", month_label("order_purchase_timestamp"))
        .groupBy("seller_id", "month")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count(F.lit(1)).alias("n_item_rows"),
            _rate("is_late").alias("late_rate"),
        )
    )


def freight_share_by_state(facts: DataFrame) -> DataFrame:
    """Freight against item revenue per customer state."""
    return (
        facts.filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"),
        )
        .withColumn("freight_pct", F.try_divide(100.0 * F.col("freight"), F.col("revenue")))
    )


def repeat_buyer_reviews(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews of delivered orders: buyers who ordered several times against
    buyers who ordered once. Orders that were never delivered make a buyer a
    repeat buyer too."""
    buyers = customers.select("customer_id", "customer_unique_id").join(facts, "customer_id", "left")
    per_buyer = buyers.groupBy("customer_unique_id").agg(
        (F.min("customer_id") < F.max("customer_id")).alias("repeat"),  # each order has its own customer_id
        F.count("order_id").alias("orders"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.sum(F.col("bad_review").cast("int")).alias("bad"),
    )
    return (
        per_buyer.filter("orders > 0")
        .withColumn("buyer_type", F.when(F.col("repeat"), "repeat").otherwise("first_time"))
        .groupBy("buyer_type")
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            F.sum("orders").alias("n_orders"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_review"),
            F.try_divide(F.sum("bad"), F.sum("orders")).alias("bad_review_rate"),
        )
    )


def category_delay_profile(
    items: DataFrame, facts: DataFrame, products: DataFrame, category_names: DataFrame, hot: list | None = None
) -> DataFrame:
    """Per English category, over its distinct delivered orders with a known
    delay: mean and exact quartiles of delay against the promise."""
    orders = (
        item_facts(items, facts, hot)
        .filter(F.col("delay_days").isNotNull())
        .join(product_categories(products, category_names), "product_id", "inner")
        .select("category", "order_id", "delay_days")
        .distinct()
    )
    basic = orders.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("delay_days").alias("mean_delay_days")
    )
    quart = exact_percentiles(orders, "delay_days", [0.25, 0.5, 0.75], ["category"]).select(
        "category", F.col("p0").alias("q1_delay_days"), F.col("p1").alias("median_delay_days"), F.col("p2").alias("q3_delay_days")
    )
    return basic.join(quart, "category", "inner")


SELLER_LATENESS_TREND_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS n_orders,
       count(*) AS n_item_rows, avg(is_late::INT) AS late_rate
FROM item_facts GROUP BY seller_id, month"""

FREIGHT_SHARE_BY_STATE_SQL = f"""{_WITH_FACTS}
SELECT customer_state, count(*) AS n_orders, coalesce(sum(revenue), 0.0) AS revenue,
       coalesce(sum(freight), 0.0) AS freight,
       100.0 * coalesce(sum(freight), 0.0) / nullif(coalesce(sum(revenue), 0.0), 0) AS freight_pct
FROM facts WHERE customer_state IS NOT NULL GROUP BY customer_state"""

REPEAT_BUYER_REVIEWS_SQL = f"""{_WITH_FACTS},
per_buyer AS (
  SELECT c.customer_unique_id, count(DISTINCT c.customer_id) AS placed, count(f.order_id) AS orders, sum(f.review_score) AS score_sum, count(f.review_score) AS scored,
         sum(f.bad_review::INT) AS bad
  FROM customers c LEFT JOIN facts f ON f.customer_id = c.customer_id
  GROUP BY c.customer_unique_id HAVING count(f.order_id) > 0)
SELECT CASE WHEN placed > 1 THEN 'repeat' ELSE 'first_time' END AS buyer_type, count(*) AS n_buyers,
       sum(orders) AS n_orders, sum(score_sum) / nullif(sum(scored), 0) AS mean_review,
       sum(bad) / sum(orders) AS bad_review_rate
FROM per_buyer GROUP BY buyer_type"""

CATEGORY_DELAY_PROFILE_SQL = f"""{_WITH_FACTS}, {_ITEM_FACTS}, {_CATS},
o AS (SELECT DISTINCT category, order_id, delay_days FROM item_facts JOIN cats USING (product_id)
      WHERE delay_days IS NOT NULL)
SELECT category, count(*) AS n_orders, avg(delay_days) AS mean_delay_days,
       quantile_cont(delay_days, 0.25) AS q1_delay_days, quantile_cont(delay_days, 0.5) AS median_delay_days,
       quantile_cont(delay_days, 0.75) AS q3_delay_days
FROM o GROUP BY category"""
