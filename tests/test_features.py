"""Feature-table queries against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from shipwise.operators import features as ft
from shipwise.plans import modelling as md

from .conftest import data_root, duck_for
from .frames import assert_same

CASES = [
    ("build_order_features", md.build_order_features, ft.ORDER_FEATURES_SQL, ["order_id"]),
    ("seller_delivery_history", md.seller_delivery_history, ft.SELLER_DELIVERY_HISTORY_SQL, ["seller_id"]),
    ("feature_overview", md.feature_overview, ft.FEATURE_OVERVIEW_SQL, None),
    ("late_rate_by_state_pair", md.late_rate_by_state_pair, ft.LATE_RATE_BY_STATE_PAIR_SQL, ["customer_state", "seller_state"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_feature_query_matches_sql(spark, name, job, sql, key, folder):
    tables = f"{data_root()}/{folder}"
    assert_same(job(spark, tables), duck_for(tables).sql(sql).df(), key, tol=1e-9)


def test_feature_rows_are_one_per_order(spark, odd):
    f = md.build_order_features(spark, odd)
    assert f.count() == f.select("order_id").distinct().count()


def test_hot_seller_join_gives_the_same_rows(spark, sf01, monkeypatch):
    from shipwise.functions import joins
    from shipwise.sources.tables import Tables

    plain = md.order_features_of(Tables(spark, sf01))
    want = sorted(map(tuple, plain.collect()))
    # make the busiest sellers count as hot at this size
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 20)

    split = md.order_features_of(Tables(spark, sf01))
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, split.collect())) == want
