"""Operations jobs: the delivered-order facts and every report built on them.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import facts as fx
from shipwise.operators import reports as rp
from shipwise.plans.store import stored_table, write_tables
from shipwise.session import fresh_dir
from shipwise.sources.tables import Tables


FACT_INPUTS = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers")


def order_facts_of(t: Tables) -> DataFrame:
    return fx.order_facts(t.shop_orders, t.order_items, t.order_payments, t.order_reviews, t.customers)


def stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts table, written once per input and shared by every report."""
    return stored_table(
        spark, "order_facts", tables_dir, FACT_INPUTS, lambda: order_facts_of(Tables(spark, tables_dir))
    )


def _item_grain(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame, list]:
    """Tables, stored facts and the hot orders (read off the facts' line counts)."""
    facts = stored_facts(spark, tables_dir)
    return Tables(spark, tables_dir), facts, rp.hot_orders(facts)


def seller_metrics_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.seller_metrics(t.order_items, facts, hot)


def category_metrics_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.category_metrics(t.order_items, facts, t.products, t.category_names, hot)


def build_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the delivered-order facts table (once per input) and returns it."""
    return stored_facts(spark, tables_dir)


def order_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.order_payment_summary(Tables(spark, tables_dir).order_payments)


def order_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.order_review_scores(Tables(spark, tables_dir).order_reviews)


def product_category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rp.product_category_lookup(t.products, t.category_names)


def state_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.state_metrics(stored_facts(spark, tables_dir))


def seller_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_metrics_of(spark, tables_dir)


def category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_metrics_of(spark, tables_dir)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.revenue_by_category(t.order_items, facts, t.products, t.category_names, hot)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.revenue_by_state(t.order_items, facts, hot)


def margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.margin_summary(stored_facts(spark, tables_dir))


def installment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.installment_distribution(Tables(spark, tables_dir).order_payments)


def review_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.review_score_distribution(Tables(spark, tables_dir).order_reviews)


def bad_review_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.bad_review_rate(stored_facts(spark, tables_dir))


def review_by_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.review_by_lateness(stored_facts(spark, tables_dir))


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.order_status_counts(Tables(spark, tables_dir).shop_orders)


def orders_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.orders_per_month(Tables(spark, tables_dir).shop_orders)


def on_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.on_time_share(stored_facts(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.delay_histogram(stored_facts(spark, tables_dir))


def review_by_delay_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.review_by_delay_bucket(stored_facts(spark, tables_dir))


def promise_error_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.promise_error_by_state(stored_facts(spark, tables_dir))


def monthly_delivery_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_delivery_trend(stored_facts(spark, tables_dir))


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_concentration(seller_metrics_of(spark, tables_dir))


def seller_risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_risk_counts(seller_metrics_of(spark, tables_dir))


def seller_stats_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_stats_summary(seller_metrics_of(spark, tables_dir))


def approx_seller_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_seller_quartiles(seller_metrics_of(spark, tables_dir))


def orders_per_seller_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.orders_per_seller_histogram(seller_metrics_of(spark, tables_dir))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.seller_scorecard(seller_metrics_of(spark, tables_dir), Tables(spark, tables_dir).sellers)


def worst_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.worst_categories(category_metrics_of(spark, tables_dir))


def category_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.category_focus(category_metrics_of(spark, tables_dir))


def state_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.state_focus(rp.state_metrics(stored_facts(spark, tables_dir)))


def focus_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.focus_chart(rp.category_focus(category_metrics_of(spark, tables_dir)))


def operations_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole operations report, written as one Parquet table per section.

    The facts are written once and every section reads them back, so the
    order-level joins run a single time. Returns one row per written table
    with its row count.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "operations_report")
    stored_facts(spark, tables_dir).write.parquet(f"{out}/order_facts")
    facts = spark.read.parquet(f"{out}/order_facts")
    hot = rp.hot_orders(facts)
    base = write_tables(
        spark,
        {
            "seller_metrics": rp.seller_metrics(t.order_items, facts, hot),
            "category_metrics": rp.category_metrics(t.order_items, facts, t.products, t.category_names, hot),
        },
        out,
    )
    sellers = spark.read.parquet(f"{out}/seller_metrics")
    categories = spark.read.parquet(f"{out}/category_metrics")
    states = rp.state_metrics(facts)
    focus = rp.category_focus(categories)
    sections = {
        "state_metrics": states,
        "margin_summary": rp.margin_summary(facts),
        "installment_distribution": rp.installment_distribution(t.order_payments),
        "seller_concentration": rp.seller_concentration(sellers),
        "seller_risk_counts": rp.seller_risk_counts(sellers),
        "seller_stats_summary": lambda: rp.seller_stats_summary(sellers),
        "orders_per_seller_histogram": rp.orders_per_seller_histogram(sellers),
        "review_score_distribution": rp.review_score_distribution(t.order_reviews),
        "bad_review_rate": rp.bad_review_rate(facts),
        "review_by_lateness": rp.review_by_lateness(facts),
        "worst_categories": rp.worst_categories(categories),
        "category_focus": focus,
        "focus_chart": rp.focus_chart(focus),
        "state_focus": rp.state_focus(states),
        "order_status_counts": rp.order_status_counts(t.shop_orders),
        "delay_histogram": rp.delay_histogram(facts),
        "revenue_by_category": rp.revenue_by_category(t.order_items, facts, t.products, t.category_names, hot),
        "revenue_by_state": rp.revenue_by_state(t.order_items, facts, hot),
        "orders_per_month": rp.orders_per_month(t.shop_orders),
        "on_time_share": rp.on_time_share(facts),
        "review_by_delay_bucket": rp.review_by_delay_bucket(facts),
        "seller_scorecard": rp.seller_scorecard(sellers, t.sellers),
        "promise_error_by_state": rp.promise_error_by_state(facts),
        "monthly_delivery_trend": rp.monthly_delivery_trend(facts),
        "freight_share_by_state": rp.freight_share_by_state(facts),
        "seller_lateness_trend": rp.seller_lateness_trend(t.order_items, facts, hot),
        "category_delay_profile": lambda: rp.category_delay_profile(
            t.order_items, facts, t.products, t.category_names, hot
        ),
        "repeat_buyer_reviews": rp.repeat_buyer_reviews(facts, t.customers),
    }
    written = write_tables(spark, sections, out)
    facts_row = spark.createDataFrame(
        [("order_facts", facts.count(), f"{out}/order_facts")], "report string, n_rows bigint, path string"
    )
    return facts_row.unionByName(base).unionByName(written)


def load_source_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes typed copies of the nine raw tables (and their quarantines)
    and returns one summary row per table."""
    from shipwise.sources.loader import load_source_tables as load

    return load(spark, tables_dir, out_dir or fresh_dir(spark, "typed_tables"))


def seller_lateness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.seller_lateness_trend(t.order_items, facts, hot)


def freight_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.freight_share_by_state(stored_facts(spark, tables_dir))


def repeat_buyer_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.repeat_buyer_reviews(stored_facts(spark, tables_dir), Tables(spark, tables_dir).customers)


def category_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, facts, hot = _item_grain(spark, tables_dir)
    return rp.category_delay_profile(t.order_items, facts, t.products, t.category_names, hot)
