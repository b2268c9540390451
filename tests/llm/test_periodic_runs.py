"""Periodic runs against a comparison of every word with every earlier one, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shipwise.llm.periodic_runs import collapse_runs, find_runs, run_report


def runs_by_comparison(words: list, shortest: int) -> list[tuple[int, int, int]]:
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - first + period >= max(shortest, 2 * period):
                smallest.setdefault((first - period, at - first + period), period)
            at += at == first
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """A few different words, most texts with a repeated end."""
    different, n = rng.choice([1, 2, 3, 5, 30]), rng.randint(0, 130)
    words = [rng.randrange(different) for _ in range(n)]
    if n and rng.random() < 0.6:
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(2, 11)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
    return words


@pytest.mark.parametrize("shortest", [1, 4, 12, 21])
def test_runs_match_full_comparison(shortest):
    rng = random.Random(shortest)
    for _ in range(500):
        words = made_up_words(rng)
        assert [tuple(run) for run in find_runs(np.array(words, np.int64), shortest)] == runs_by_comparison(words, shortest), words


def test_report_and_odd_rows(spark):
    rng = random.Random(3)
    texts = [" \n".join(f"Wé{w}" for w in made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "a " * 11, "a " * 12, "A a " * 6, "a " * 12, "x y " * 30_000 + "x z " * 10, "a b " * 12]
    rows = [(i, text, "extra") for i, text in enumerate([*texts, texts[0]])] + [(None, "b " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = [(0, 60_001, 2), (60_000, 20, 2)] if len(words) > 9999 else runs_by_comparison(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        row = found[doc_id]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), start, length, period)
        assert row["exponent_milli"] == (1000 * length // period if runs else None)
        assert (row["runs_sha256"], row["collapsed_sha256"]) == (hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_empty_table_keeps_other_columns(spark):
    docs = spark.createDataFrame([], "text string, source string, runs int")
    assert collapse_runs(docs).columns == ["source", "runs", "collapsed"]
    assert collapse_runs(docs).count() == 0
