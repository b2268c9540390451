"""Typed-table loader: summary against reference SQL, and hand-made rows."""

from __future__ import annotations

import pytest

from shipwise.functions.timing import parse_review_date
from shipwise.plans.operations import load_source_tables
from shipwise.sources.loader import LOAD_SUMMARY_SQL

from .conftest import data_root, duck_for
from .frames import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_summary_matches_sql(spark, folder):
    tables = f"{data_root()}/{folder}"
    assert_same(load_source_tables(spark, tables), duck_for(tables).sql(LOAD_SUMMARY_SQL).df(), ["table"])


def test_review_date_parsing(spark):
    rows = [("2024-01-02 03:04:05",), ("",), (None,), ("02/01/2024 03:04",), ("2024-02-30 00:00:00",), (" 2024-01-02 03:04:05",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_review_date("t")).collect()]
    assert str(got[0]) == "2024-01-02 03:04:05"
    assert got[1:] == [None] * 5


def test_csv_export_read_by_header_name(spark, tmp_path):
    # a made-up export: columns out of order, an extra column, a quoted
    # multi-line comment with doubled quotes, an empty date and a bad score
    text = (
        'review_comment_message,order_id,extra,review_id,review_score,review_creation_date,review_answer_timestamp\n'
        '"line one\nline ""two""",o1,x,r1,5,2018-01-02 10:00:00,\n'
        ',o2,y,r2,9,02/01/2018 10:00,2018-01-03 00:00:00\n'
    )
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "order_reviews.csv").write_text(text)
    from shipwise.sources.loader import load_table
    from shipwise.sources.tables import read_table

    df = read_table(spark, str(folder), "order_reviews", fmt="csv")
    rows = {r["review_id"]: r for r in df.collect()}
    assert rows["r1"]["review_comment_message"] == 'line one\nline "two"'
    assert rows["r1"]["review_score"] == 5 and rows["r1"]["review_comment_title"] is None
    out = str(tmp_path / "typed")
    summary = load_table(spark, str(folder), "order_reviews", out, fmt="csv")
    assert summary == ("order_reviews", 2, 1, 1, 1)
    typed = spark.read.parquet(f"{out}/order_reviews.parquet").collect()
    assert [r["review_id"] for r in typed] == ["r1"]
    assert str(typed[0]["review_creation_date"]) == "2018-01-02 10:00:00"
