"""Joins with a hot key: one key holding a third of the rows, built here."""

from __future__ import annotations

import pytest

from shipwise.functions import joins


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 100)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    big_rows = [("hot", i) for i in range(1000)]  # a third of all rows
    big_rows += [(f"k{i % 400}", i) for i in range(1990)]
    big_rows += [("no-partner", 1), (None, 2)] * 5
    big = spark.createDataFrame(big_rows, "key string, v int").repartition(7)
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(400)], "key string, label string")
    sizes = big.groupBy("key").count()
    hot = joins.hot_keys(sizes.filter("key is not null"), "key", "count")
    assert hot == ["hot"]
    plain = sorted(map(tuple, big.join(small, "key", how).collect()), key=str)
    split = sorted(map(tuple, joins.join_hot_keys_apart(big, small, "key", how, hot).collect()), key=str)
    assert split == plain
