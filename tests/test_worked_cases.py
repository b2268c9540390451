"""Worked cases on tiny tables built here (every id and value is made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from shipwise.operators import reports as rp
from shipwise.plans import modelling as md
from shipwise.plans import operations as ops
from shipwise.sources.tables import SCHEMAS, Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def write_tables(spark, folder: str, rows: dict) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def order(oid, cust, approved="2018-01-01 12:00:00", delivered="2018-01-11 00:00:00", status="delivered"):
    return (
        oid, cust, status, ts("2018-01-01 09:30:00"), ts(approved) if approved else None, None,
        ts(delivered) if delivered else None, ts("2018-01-10 00:00:00"),
    )


def item(oid, n, seller, product, price, freight=1.0):
    return (oid, n, product, seller, ts("2018-01-05 00:00:00"), price, freight)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    rows = {
        "shop_orders": [
            order("o1", "c1"),                                   # late by one day
            order("o2", "c2", delivered="2018-01-10 00:00:00"),  # exactly at the promise
            order("o3", "c3", delivered="2018-01-10 00:00:01"),  # one second late
            order("o4", "c4", approved=None),                    # never approved
            order("o5", "c5"),                                   # no items
            order("o6", "c6", status="shipped", delivered=None),
        ],
        "order_items": [
            item("o1", 1, "s2", "p_toys", 100.0),
            item("o1", 2, "s1", "p_audio", 50.0),
            item("o2", 1, "s1", "p_nocat", 10.0),
            item("o3", 1, "s3", "p_untranslated", 20.0),
            item("o4", 1, "s1", "p_audio", 30.0),
        ],
        "order_payments": [("o1", 1, "credit_card", 3, 100.0), ("o1", 3, "voucher", 1, 52.0)],
        "order_reviews": [("r1", "o1", 1, None, None, "", None), ("r2", "o1", 4, None, None, None, None)],
        "customers": [("c1", "u1", "00001", "x", "AA"), ("c2", "u2", "00002", "y", None), ("c3", "u3", "00003", "z", "BB")],
        "sellers": [("s1", "1", "a", "AA"), ("s2", "2", "b", "AA"), ("s3", "3", "c", None)],
        "products": [
            ("p_toys", "brinquedos", 1, 1, 1, None, 1.0, 1.0, 1.0),
            ("p_audio", "audio_pt", 1, 1, 1, None, 1.0, 1.0, 1.0),
            ("p_nocat", None, None, None, None, 500.0, 1.0, 1.0, 1.0),
            ("p_untranslated", "sem_traducao", 1, 1, 1, 200.0, 1.0, 1.0, 1.0),
        ],
        "category_names": [("brinquedos", "toys"), ("audio_pt", "audio")],
    }
    return write_tables(spark, folder, rows)


def test_facts(spark, tiny):
    f = {r["order_id"]: r for r in ops.build_order_facts(spark, tiny).collect()}
    assert set(f) == {"o1", "o2", "o3", "o4", "o5"}
    assert f["o1"]["delivery_days"] == 9.5 and f["o1"]["estimated_days"] == 8.5 and f["o1"]["is_late"]
    assert not f["o2"]["is_late"] and f["o3"]["is_late"]
    assert f["o4"]["delivery_days"] is None and f["o4"]["is_late"] is False
    assert f["o5"]["revenue"] is None and f["o5"]["n_items"] is None
    assert f["o1"]["review_score"] == 4 and f["o1"]["bad_review"] is False
    assert f["o2"]["review_score"] is None and f["o2"]["bad_review"] is False
    assert f["o1"]["n_payments"] == 3 and f["o1"]["payment_value"] == 152.0


def test_features(spark, tiny):
    f = {r["order_id"]: r for r in md.order_features_of(Tables(spark, tiny)).collect()}
    assert set(f) == {"o1", "o2", "o3"}  # o4 unapproved, o5 without items
    o1 = f["o1"]
    assert o1["primary_seller_id"] == "s2" and o1["category_mode"] == "audio"  # tie goes to the smaller name
    assert o1["n_sellers"] == 2 and o1["total_price"] == 150.0
    assert o1["approval_delay_hours"] == 2.5 and o1["purchase_weekday"] == 0 and o1["is_late"] == 1
    assert o1["total_weight_g"] == 0.0  # every weight missing
    assert o1["same_state"] == 1
    assert f["o2"]["category_mode"] == "unknown" and f["o2"]["same_state"] == 0  # customer state missing
    assert f["o3"]["category_mode"] == "unknown" and f["o3"]["same_state"] == 0  # seller state missing
    assert f["o2"]["total_weight_g"] == 500.0


def test_category_report_credits_whole_order_per_line(spark, tiny):
    cats = {r["category"]: r for r in ops.category_metrics(spark, tiny).collect()}
    assert set(cats) == {"toys", "audio"}  # uncategorised and untranslated items drop out
    assert cats["toys"]["revenue"] == 150.0
    assert cats["audio"]["revenue"] == 180.0  # o1's 150 plus o4's 30
    sellers = {r["seller_id"]: r for r in ops.seller_metrics(spark, tiny).collect()}
    assert sellers["s2"]["total_revenue"] == 150.0 and sellers["s1"]["n_orders"] == 3


def test_state_focus_has_no_support_filter(spark, tiny):
    focus = ops.state_focus(spark, tiny).collect()
    assert {r["customer_state"] for r in focus} <= {"AA", "BB"}
    assert [r["rank"] for r in focus] == list(range(1, len(focus) + 1))


def test_orders_over_time_by_week(spark, sf01):
    import pandas as pd

    from shipwise.operators import reports as rp

    raw = pd.read_parquet(f"{sf01}/shop_orders.parquet")
    want = raw.groupby(raw.order_purchase_timestamp.dt.to_period("W-SUN").dt.start_time).size()
    got = rp.orders_over_time(Tables(spark, sf01).shop_orders, "week").toPandas().set_index("period").n_orders
    assert got.sort_index().tolist() == want.sort_index().tolist()
    assert list(pd.to_datetime(got.sort_index().index)) == list(want.sort_index().index)


def test_an_undelivered_order_makes_a_repeat_buyer(spark):
    facts = spark.createDataFrame(
        [("o1", "c1", 5, False), ("o3", "c3", 1, True)], "order_id string, customer_id string, review_score int, bad_review boolean"
    )
    customers = spark.createDataFrame(
        [("c1", "ann"), ("c2", "ann"), ("c3", "bo"), ("c4", "cy")], "customer_id string, customer_unique_id string"
    )
    found = {r["buyer_type"]: tuple(r)[1:] for r in rp.repeat_buyer_reviews(facts, customers).collect()}
    assert found == {"repeat": (1, 1, 5.0, 0.0), "first_time": (1, 1, 1.0, 1.0)}
