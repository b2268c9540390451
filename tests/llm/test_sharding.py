"""Balanced shards on small made-up tables: even sizes, whole groups, gapless slots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shipwise.llm.queries import document_shards
from shipwise.llm.sharding import balance_shards


def check_even(rows: list, shards: int) -> None:
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(shards))
    sizes = [len(slots[k]) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("hot", [0, 40, 200])
def test_groups_stay_together(spark, hot):
    """``hot`` rows share one link, which may need several shards; all others come in groups of up to five."""
    rows = [(i, i // (1 + i % 5) if i % 7 else None, 0) for i in range(400)] + [(1000 + i, -1, 0) for i in range(hot)]
    found = balance_shards(spark.createDataFrame(rows, "doc_id bigint, key bigint, slot int"), ["key"], 5).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    check_even(found, 5)
    where = defaultdict(Counter)
    for row in found:
        if row["key"] is not None:
            where[row["key"]][row["shard"]] += 1
    # A group leaves its shard only where the room ends.
    parted = [key for key, shards in where.items() if len(shards) > 1 and key != -1]
    assert len(parted) <= 4
    fewest = -(-hot // ((400 + hot) // 5))
    assert len(where[-1]) <= fewest + 1


def test_two_kinds_of_links_meet_in_one_shard(spark):
    """Six documents each: the first four are linked by one column, the last four by the other.

    Label propagation can end with a group in two stable halves; in random shards no group would be whole."""
    rows = [(100 * c + i, f"{c}" if i < 4 else None, f"{c}" if i > 1 else None) for c in range(60) for i in range(6)]
    rows += [(10_000 + i, None, None) for i in range(90)]
    found = balance_shards(spark.createDataFrame(rows, "doc_id bigint, one string, other string"), ["one", "other"], 3).collect()
    check_even(found, 3)
    shards = defaultdict(set)
    for row in found:
        shards[row["doc_id"] // 100].add(row["shard"])
    assert sum(len(shards[c]) == 1 for c in range(60)) >= 30


def test_odd_rows(spark):
    schema = "doc_id bigint, key string, shard string"
    same = [(1, "a", None)] * 5 + [(None, "a", "x")] * 3 + [(None, None, None)] * 4 + [(2, "", None)]
    found = balance_shards(spark.createDataFrame(same, schema), ["key"], 4)
    assert found.columns == ["doc_id", "key", "shard", "slot"]
    assert Counter((r["doc_id"], r["key"]) for r in found.collect()) == Counter(r[:2] for r in same)
    check_even(found.collect(), 4)
    assert balance_shards(spark.createDataFrame([], schema), ["key"], 4).count() == 0
    assert balance_shards(spark.createDataFrame(same[:1], schema), ["key"], 4).count() == 1


def test_every_document_has_a_place(spark, sf001):
    found = document_shards(spark, sf001).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(text) + 1 for i, text in texts.items()}
    check_even(found, 8)
    shards = defaultdict(set)
    for row in found:
        shards[texts[row["doc_id"]]].add(row["shard"])
    assert all(len(s) == 1 for s in shards.values())
