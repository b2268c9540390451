"""Durations and text dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipwise.functions.timing import days_between, parse_review_date


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on the second day does not exist in New York.
        times = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-09 02:30:00' AS a, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS b")
        assert times.select(days_between("a", "b")).first()[0] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["2024-01-02 03:04:05\n", "2024-01-02 03:04:60", "02/01/2024 03:04", ""])
def test_other_forms_are_no_dates(spark, text):
    assert spark.range(1).select(parse_review_date(F.lit(text))).first()[0] is None
