"""Request validation and request summaries against a plain-Python reading
of the same rules."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pytest

from shipwise.functions.requests import RULES, with_validation
from shipwise.operators.features import FEATURES
from shipwise.plans import requests as rq
from shipwise.plans import streams as st

from .conftest import data_root

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def python_reasons(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return ["body"]
    if not isinstance(obj, dict):
        return ["body"]
    out = []
    for f in FEATURES:
        v = obj.get(f)
        x = None
        if isinstance(v, bool) or v is None:
            x = None
        elif isinstance(v, (int, float)):
            x = float(v)
        elif isinstance(v, str) and NUM.match(v):
            x = float(v)
        lo, hi, whole = RULES[f]
        ok = x is not None and math.isfinite(x)
        ok = ok and (lo is None or x >= lo) and (hi is None or x <= hi) and (not whole or x == math.floor(x))
        if not ok:
            out.append(f)
    return out


def _good() -> dict:
    return {
        "estimated_days": 19.75, "approval_delay_hours": 0.4, "purchase_weekday": 5, "purchase_hour": 21,
        "purchase_month": 11, "total_price": 83.2, "total_freight": 12.9, "n_items": 3, "n_sellers": 2,
        "shipping_slack_days": 6.5, "total_weight_g": 740.0, "seller_mean_delivery_days": 9.1,
        "seller_late_rate": 0.03, "same_state": 0, "category_encoded": 17, "customer_state_code": 4,
        "seller_state_code": 21,
    }


def _variant(**changes) -> str:
    d = _good()
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Request bodies made up for this test, one rule-breaking variant each.
HAND_MADE = [
    json.dumps(_good()),
    _variant(purchase_weekday=7),
    _variant(n_items=0),
    _variant(total_price=KeyError),
    _variant(purchase_hour=13.5),
    _variant(purchase_hour=13.0),
    _variant(seller_late_rate=1.5, same_state=2),
    _variant(total_weight_g="n/a"),
    _variant(total_weight_g="1200.5"),
    _variant(category_encoded=True),
    _variant(estimated_days=None),
    _variant(client_note="x" * 5000),
    json.dumps(_good()).replace('"purchase_hour"', '"Purchase_Hour"'),
    json.dumps(_good()).replace("19.75", "NaN", 1),
    json.dumps(_good()).replace("83.2", "Infinity"),
    json.dumps(_good())[:40],
    "[1, 2]",
    "{}",
    "null",
    json.dumps(_good()) + "]",
    json.dumps(_good()) + "] xyz",
    json.dumps(_good()) + "],[" + json.dumps(_good()),
    json.dumps(_good()) + "}",
    json.dumps(_good()) + ', "more": {}',
    json.dumps(_good()) + "}, {",
    _variant(n_items=1e30),
    _variant(n_items=1.5e9 + 0.5),
]


def test_hand_made_bodies(spark):
    rows = [(f"r{i}", b) for i, b in enumerate(HAND_MADE)]
    df = spark.createDataFrame(rows, "request_id string, body string").selectExpr(
        "request_id", "cast(null as timestamp_ntz) as sent_at", "cast(null as timestamp_ntz) as received_at", "body"
    )
    from shipwise.operators.scoring import validate_requests

    got = {r["request_id"]: (r["valid"], list(r["reasons"])) for r in validate_requests(df).collect()}
    for rid, body in rows:
        want = python_reasons(body)
        assert got[rid] == (not want, want), (body[:80], got[rid], want)
    assert got["r0"] == (True, [])
    assert got["r1"][1] == ["purchase_weekday"]
    assert got["r15"][1] == ["body"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python(spark, folder):
    tables = f"{data_root()}/{folder}"
    raw = pd.read_parquet(f"{tables}/score_requests.parquet").drop_duplicates("request_id")
    got = rq.validate_score_requests(spark, tables).toPandas().set_index("request_id")
    assert len(got) == len(raw)
    for r in raw.itertuples():
        want = python_reasons(r.body)
        assert list(got.loc[r.request_id, "reasons"]) == want
        assert bool(got.loc[r.request_id, "valid"]) == (not want)


def test_reject_reason_counts(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/score_requests.parquet").drop_duplicates("request_id")
    reasons = raw.body.map(python_reasons)
    want = {}
    for rs in reasons:
        for r in rs:
            want[r] = want.get(r, 0) + 1
    want["any"] = int((reasons.map(len) > 0).sum())
    got = {r["reason"]: r["n_requests"] for r in rq.reject_reason_counts(spark, sf01).collect()}
    assert got == want


def test_hourly_request_volume(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/score_requests.parquet").drop_duplicates("request_id")
    raw = raw[raw.sent_at.notna()].copy()
    raw["hour"] = raw.sent_at.dt.floor("h")
    raw["valid"] = raw.body.map(lambda b: not python_reasons(b))
    raw["late"] = (raw.received_at - raw.sent_at) > pd.Timedelta(hours=1)
    want = raw.groupby("hour").agg(n_requests=("request_id", "size"), n_valid=("valid", "sum"), n_late=("late", "sum"))
    got = st.hourly_request_volume(spark, sf01).toPandas().set_index("hour").sort_index()
    assert len(got) == len(want)
    assert (got[["n_requests", "n_valid", "n_late"]].to_numpy() == want.sort_index().to_numpy()).all()


def test_hourly_volume_ignores_session_time_zone(spark, sf01):
    utc = st.hourly_request_volume(spark, sf01).toPandas().sort_values("hour").reset_index(drop=True)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = st.hourly_request_volume(spark, sf01).toPandas().sort_values("hour").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc.equals(other)


def test_only_a_single_json_object_is_a_body(spark):
    good = json.dumps(_good())
    # Made-up corrupt bodies: text behind the object, two objects, single quotes, a number with a line end.
    bodies = [good, f" {good}\n", f"{good} xyz", f"{good}{good}", f"{good},{good}", good.replace('"', "'"), _variant(n_items="3\n")]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r["valid"] for r in with_validation(rows).orderBy("i").collect()] == [True, True, False, False, False, False, False]
