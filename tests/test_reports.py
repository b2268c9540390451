"""Report queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shipwise.operators import facts as fx
from shipwise.operators import reports as rp
from shipwise.plans import operations as ops

from .conftest import duck_for
from .frames import assert_same

CASES = [
    ("build_order_facts", ops.build_order_facts, fx.ORDER_FACTS_SQL, ["order_id"]),
    ("order_payment_summary", ops.order_payment_summary, fx.ORDER_PAYMENT_SUMMARY_SQL, ["order_id"]),
    ("order_review_scores", ops.order_review_scores, fx.ORDER_REVIEW_SCORES_SQL, ["order_id"]),
    ("product_category_lookup", ops.product_category_lookup, rp.PRODUCT_CATEGORY_LOOKUP_SQL, ["product_id"]),
    ("state_metrics", ops.state_metrics, rp.STATE_METRICS_SQL, ["customer_state"]),
    ("seller_metrics", ops.seller_metrics, rp.SELLER_METRICS_SQL, ["seller_id"]),
    ("category_metrics", ops.category_metrics, rp.CATEGORY_METRICS_SQL, ["category"]),
    ("revenue_by_category", ops.revenue_by_category, rp.REVENUE_BY_CATEGORY_SQL, ["category"]),
    ("revenue_by_state", ops.revenue_by_state, rp.REVENUE_BY_STATE_SQL, ["customer_state"]),
    ("margin_summary", ops.margin_summary, rp.MARGIN_SUMMARY_SQL, None),
    ("installment_distribution", ops.installment_distribution, rp.INSTALLMENT_DISTRIBUTION_SQL, ["max_installments"]),
    ("review_score_distribution", ops.review_score_distribution, rp.REVIEW_SCORE_DISTRIBUTION_SQL, ["review_score"]),
    ("bad_review_rate", ops.bad_review_rate, rp.BAD_REVIEW_RATE_SQL, None),
    ("review_by_lateness", ops.review_by_lateness, rp.REVIEW_BY_LATENESS_SQL, ["is_late"]),
    ("order_status_counts", ops.order_status_counts, rp.ORDER_STATUS_COUNTS_SQL, ["order_status"]),
    ("orders_per_month", ops.orders_per_month, rp.ORDERS_PER_MONTH_SQL, ["month"]),
    ("on_time_share", ops.on_time_share, rp.ON_TIME_SHARE_SQL, ["is_late"]),
    ("delay_histogram", ops.delay_histogram, rp.DELAY_HISTOGRAM_SQL, ["bin"]),
    ("review_by_delay_bucket", ops.review_by_delay_bucket, rp.REVIEW_BY_DELAY_BUCKET_SQL, ["bucket"]),
    ("promise_error_by_state", ops.promise_error_by_state, rp.PROMISE_ERROR_BY_STATE_SQL, ["customer_state"]),
    ("monthly_delivery_trend", ops.monthly_delivery_trend, rp.MONTHLY_DELIVERY_TREND_SQL, ["month"]),
    ("seller_concentration", ops.seller_concentration, rp.SELLER_CONCENTRATION_SQL, None),
    ("seller_risk_counts", ops.seller_risk_counts, rp.SELLER_RISK_COUNTS_SQL, None),
    ("seller_stats_summary", ops.seller_stats_summary, rp.SELLER_STATS_SUMMARY_SQL, ["statistic"]),
    ("orders_per_seller_histogram", ops.orders_per_seller_histogram, rp.ORDERS_PER_SELLER_HISTOGRAM_SQL, ["bin"]),
    ("seller_scorecard", ops.seller_scorecard, rp.SELLER_SCORECARD_SQL, ["seller_id"]),
    ("worst_categories", ops.worst_categories, rp.WORST_CATEGORIES_SQL, ["rank"]),
    ("category_focus", ops.category_focus, rp.CATEGORY_FOCUS_SQL, ["rank"]),
    ("state_focus", ops.state_focus, rp.STATE_FOCUS_SQL, ["rank"]),
    ("focus_chart", ops.focus_chart, rp.FOCUS_CHART_SQL, ["rank"]),
    ("seller_lateness_trend", ops.seller_lateness_trend, rp.SELLER_LATENESS_TREND_SQL, ["seller_id", "month"]),
    ("freight_share_by_state", ops.freight_share_by_state, rp.FREIGHT_SHARE_BY_STATE_SQL, ["customer_state"]),
    ("repeat_buyer_reviews", ops.repeat_buyer_reviews, rp.REPEAT_BUYER_REVIEWS_SQL, ["buyer_type"]),
    ("category_delay_profile", ops.category_delay_profile, rp.CATEGORY_DELAY_PROFILE_SQL, ["category"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, job, sql, key, folder):
    from .conftest import data_root

    tables = f"{data_root()}/{folder}"
    assert_same(job(spark, tables), duck_for(tables).sql(sql).df(), key, tol=1e-9)


def test_hot_orders_join_gives_the_same_rows(spark, sf01, monkeypatch):
    from shipwise.functions import joins

    def rows(df):
        # sums may add in another order, so compare to 9 decimals
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    want = rows(ops.seller_metrics(spark, sf01))
    # count the largest orders as hot at this size
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 200)
    df = ops.seller_metrics(spark, sf01)
    assert "Union" in df._jdf.queryExecution().optimizedPlan().toString()
    assert rows(df) == want
