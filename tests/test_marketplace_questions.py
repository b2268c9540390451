"""Seller records, distances, table links and complaints against reference SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipwise.operators import complaints, distances, drift, seller_record, table_links
from shipwise.plans import distances as distance_jobs
from shipwise.plans import modelling, quality
from shipwise.sources.tables import GEOLOCATION, SCHEMAS

from .conftest import data_root, duck_for
from .frames import assert_same

CASES = [
    (modelling.seller_history_at_approval, seller_record.SELLER_HISTORY_AT_APPROVAL_SQL, ["order_id"]),
    (distance_jobs.slow_routes, distances.SLOW_ROUTES_SQL, ["customer_state", "seller_state"]),
    (quality.audit_table_links, table_links.TABLE_LINKS_SQL, ["child", "parent"]),
]


def duck(tables: str):
    con = duck_for(tables)
    con.execute(f"CREATE VIEW geolocation AS SELECT * FROM read_parquet('{tables}/geolocation.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, folder):
    tables = f"{data_root()}/{folder}"
    assert_same(job(spark, tables), duck(tables).sql(sql).df(), key, tol=1e-6)


def test_distances_match_sql_and_laws(spark, odd):
    found = distance_jobs.build_order_distances(spark, odd)
    # The reference formula is only exact to some metres for near places.
    assert_same(found, duck(odd).sql(distances.ORDER_DISTANCES_SQL).df(), ["order_id"], tol=1e-3)
    written = distance_jobs.distance_tables(spark, odd)
    rejected, places = (spark.read.parquet(f"{written}/{name}") for name in ("rejected_points", "locations"))
    points = spark.read.parquet(f"{odd}/geolocation.parquet").select("geolocation_id").distinct().count()
    assert 0 < rejected.count() < points
    assert places.count() == places.select("zip_prefix").distinct().count()


def test_distance_by_hand(spark):
    point = lambda i, prefix, lat, lng: (f"g{i}", prefix, lat, lng, None, None)
    rows = [point(1, "a", 0.0, 0.0), point(1, "a", 0.0, 0.0), point(2, "a", 2.0, 0.0), point(3, "a", 1.0, 90.0)]
    rows += [point(4, "b", 1.0, 180.0), point(5, "c", 91.0, 0.0), point(6, "c", math.nan, 0.0), point(7, "c", None, 0.0), point(8, None, 1.0, 1.0)]
    points = distances.survey_points(spark.createDataFrame(rows, GEOLOCATION))
    places = distances.prefix_locations(points)
    assert {tuple(r) for r in places.collect()} == {("a", 1.0, 0.0), ("b", 1.0, 180.0)}
    features = spark.createDataFrame([("o1", "x", "s"), ("o2", "y", "s"), ("o3", "z", "s"), ("o4", "gone", "s")], "order_id string, customer_id string, primary_seller_id string")
    customers = spark.createDataFrame([("x", "b"), ("y", "a"), ("z", "c")], "customer_id string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s", "a")], "seller_id string, seller_zip_code_prefix string")
    found = {r[0]: r[1] for r in distances.order_distances(features, customers, sellers, places).collect()}
    # Over the pole: 178 degrees of a great circle.
    assert found["o1"] == pytest.approx(math.radians(178) * 6371)
    assert (found["o2"], found["o3"], found["o4"]) == (0.0, None, None)


def test_later_deliveries_change_no_earlier_record(spark, tmp_path):
    """Made-up orders of one seller: approval and delivery by day of January."""

    def records(orders: dict) -> dict:
        day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
        rows = [(name, "s", int(late), day(a), float(d - a)) for name, (a, d, late, _) in orders.items()]
        features = spark.createDataFrame(rows, "order_id string, primary_seller_id string, is_late int, order_approved_at timestamp_ntz, delivery_days double")
        lines = spark.createDataFrame([(name, "s") for name, o in orders.items() for _ in range(o[3])], "order_id string, seller_id string")
        return {r[0]: r[2:] for r in seller_record.history_at_approval(seller_record.seller_timeline(features, lines)).collect()}

    orders = {"first": (0, 4, True, 2), "next": (3, 5, False, 1), "at delivery": (4, 9, False, 1), "after": (6, 8, True, 1), "early": (7, 6.5, False, 3)}
    found = records(orders)
    assert found["first"] == found["next"] == found["at delivery"] == (0, None, None)
    assert found["after"] == (3, pytest.approx((4 + 4 + 2) / 3), pytest.approx(2 / 3))
    # Delivered before its approval, but never counted for itself.
    assert found["early"] == (3, pytest.approx(10 / 3), pytest.approx(2 / 3))
    orders["after"] = (6, 30, False, 1)
    changed = records(orders)
    assert {k: v for k, v in changed.items() if k != "after"} == {k: v for k, v in found.items() if k != "after"}


def test_complaint_terms_by_hand(spark, odd):
    # Made-up reviews.
    review = lambda i, score, title, message: (f"r{i}", "o", score, title, message, None, None)
    rows = [review(1, 1, "Late!", "late  LATE, broken2bits"), review(1, 1, "Late!", "late  LATE, broken2bits"), review(2, 5, None, "très bien"), review(3, 4, "late", ""), review(4, 2, "", " 12 "), review(5, 3, "été", None)]
    found = {r[0]: r[1:] for r in complaints.complaint_terms(spark.createDataFrame(rows, SCHEMAS["order_reviews"])).collect()}
    assert found == {"late": (1, 1, 3.0), "broken": (1, 0, None), "bits": (1, 0, None), "très": (0, 1, 0.0), "bien": (0, 1, 0.0), "été": (0, 1, 0.0)}

    terms, totals = {True: Counter(), False: Counter()}, Counter()
    reviews = {(r["review_id"], r["order_id"]): r for r in spark.read.parquet(f"{odd}/order_reviews.parquet").collect()}
    for row in reviews.values():
        text = (row["review_comment_title"] or "") + "\n" + (row["review_comment_message"] or "")
        kinds = "".join("L" if unicodedata.category(c)[0] == "L" else "M" if unicodedata.category(c)[0] == "M" else " " for c in text)
        words = {text[m.start() : m.end()].lower() for m in re.finditer("L[LM]*", kinds)}
        terms[row["review_score"] <= 2].update(words)
        totals[row["review_score"] <= 2] += bool(words)
    for row in quality.complaint_terms(spark, odd).collect():
        assert (row["n_bad"], row["n_other"]) == (terms[True][row["term"]], terms[False][row["term"]])
        if row["n_other"]:
            assert row["lift"] == pytest.approx(row["n_bad"] / totals[True] / (row["n_other"] / totals[False]))


def test_drift_matches_sorted_values(spark, monkeypatch):
    import random

    monkeypatch.setattr(drift, "SLICES", 5)
    rng = random.Random(4)
    orders = [[rng.gauss(0, 1), float(rng.randrange(4)), None, 1.0] for _ in range(300)]
    requests = [[rng.gauss(0.4, 1), float(rng.randrange(3)), 2.0, None] for _ in range(170)]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "values array<double>")
    names = ["a", "b", "c", "d"]
    counts = drift.value_counts({"order": frame(orders), "request": frame(requests)}, names)
    found = {r["feature"]: r for r in drift.drift(counts, "order", "request", names).collect()}
    for i, name in enumerate(names):
        one, other = ([round(r[i], 6) for r in rows if r[i] is not None] for rows in (orders, requests))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        gap = max(abs(share(one, x) - share(other, x)) for x in one + other) if one and other else None
        mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
        assert found[name].asDict() == {
            "feature": name, "n_orders": len(one), "n_requests": len(other), "order_mean": mean(one), "request_mean": mean(other), "ks_distance": gap and pytest.approx(gap)
        }


def test_orphans_are_set_aside(spark, odd, tmp_path):
    counts = {(r["child"], r["parent"]): r["orphan_rows"] for r in quality.audit_table_links(spark, odd, str(tmp_path / "orphans")).collect()}
    for (child, parent), n in counts.items():
        rows = spark.read.parquet(f"{tmp_path}/orphans/{child}-{parent}")
        assert rows.count() == n == rows.filter(F.col("missing_in") == parent).count()
    assert sum(counts.values()) > 0
