"""Exact and near duplicates, repeated passages and benchmark text against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from shipwise.llm.decontamination import contamination_report, drop_contaminated
from shipwise.llm.digest_index import deduplicate, open_index
from shipwise.llm.near_duplicates import _differ_little, components, drop_near_duplicates, near_duplicates, parities
from shipwise.llm.repeated_spans import remove_repeated_spans, sentences
from shipwise.session import fresh_dir

SCHEMA = "doc_id bigint, text string, kept string"


def made_up_texts() -> list[tuple]:
    """Invented texts with copies, near copies and odd rows; the extra column's name clashes with a result's."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    originals = [[word() for _ in range(rng.randint(3, 120))] for _ in range(25)]
    texts = [" ".join(w) for w in originals]
    for words in originals:
        for changes in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "A b", "a B", "x " * 3000, None]
    return [(i, t, "extra") for i, t in enumerate(texts)]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_texts()
    sets = {i: shingle_set(t, 4) for i, t, _ in rows}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets
    }


def test_only_sets_that_differ_too_much_are_spared(spark):
    rng = np.random.default_rng(6)
    rows, similar = [], []
    for common, alone in ((0, 1), (1, 0), (300, 2), (320, 40), (319, 40), (300, 50), (8000, 1000), (10, 4000)):
        both, *alones = (rng.integers(0, 2**63, n, np.uint64) for n in (common, alone, alone))
        pair = [np.concatenate([both, other]) for other in alones]
        rows.append(tuple({"size": len(x), "parities": parities(x).tolist()} for x in pair))
        similar.append(100 * common >= 80 * (common + 2 * alone))
    sides = "struct<size: bigint, parities: array<bigint>>"
    found = spark.createDataFrame(rows, f"one {sides}, other {sides}").select(_differ_little("one", "other", 80)).collect()
    assert all(kept for (kept,), alike in zip(found, similar) if alike)
    # Sets of ordinary size at a similarity of 0.75 are told from those at 0.8.
    assert not found[5][0]


def test_near_duplicates_of_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x"), (1, "a b", "x"), (2, "A B", "y")], SCHEMA)
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in drop_near_duplicates(rows).collect()) == [(0, "x"), (0, "x"), (1, "x")]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_exact_duplicates_and_a_second_batch(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (5, "a", "x"), (3, "A", "x"), (4, None, "x"), (2, "", "x")], SCHEMA)
    index = open_index(spark, fresh_dir(spark, "test-index"), buckets=4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in deduplicate(rows, index, buckets=4).collect()}
    assert found == {1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (4, 2, True), 2: (4, 2, False)}
    later = spark.createDataFrame([(9, "a", "x"), (8, "b", "x")], SCHEMA)
    for _ in range(2):  # running a batch again changes nothing
        again = {r["doc_id"]: (r["keep_id"], r["kept"], r["text_sha256"]) for r in deduplicate(later, index, buckets=4).collect()}
        assert again == {9: (5, False, hashlib.sha256(b"a").hexdigest()), 8: (8, True, hashlib.sha256(b"b").hexdigest())}
    assert spark.table(index).count() == 4


def brute_hits(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        item_words = split(item_text)
        n = min(10, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices("ab Cd é0 x,y".split() + [f"w{i}" for i in range(40)], k=n))
    items = [(i, text(rng.choice([14, 30]))) for i in range(12)] + [(12, "Two words"), (13, ""), (14, None), (15, "q q q q q q q q q q q q"), (16, "q " * 11)]
    docs = [(i, text(20) + " " + items[i % 12][1][: 20 * (i % 7)] + " " + text(9), "x") for i in range(40)]
    docs += [(40, None, "x"), (41, "", "x"), (42, "two, WORDS!", "x"), (43, "q " * 50, "x"), (44, "short", "x"), (45, items[3][1] + " " + items[3][1], "x")]
    frames = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    want = {i: brute_hits(t, items) for i, t, _ in docs}
    digest = lambda found: hashlib.sha256(",".join(found).encode()).hexdigest()
    assert {r["doc_id"]: tuple(r)[1:] for r in contamination_report(*frames).collect()} == {
        i: (n, hit, len(found), digest(found), hit > 0) for i, (n, hit, found) in want.items()
    }
    assert {r["doc_id"] for r in drop_contaminated(*frames).collect()} == {i for i in want if not want[i][1]}


def test_no_benchmark_items(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x")], SCHEMA), spark.createDataFrame([], "item_id bigint, text string")
    assert [r["contaminated"] for r in contamination_report(docs, items).collect()] == [False]


def test_repeated_passage_stays_once(spark):
    passage = " ".join(f"Sentence number {i} of an invented passage that repeats." for i in range(7))
    shouted = " ".join(f"w{i}!!" for i in range(50))
    rows = [(2, f"Own words here. {passage} The end of two.", "x"), (1, f"{passage}\nOne.", "x"), (3, None, "x"), (4, "", "x")]
    rows += [(5, f"{shouted} five", "x"), (6, f"six {shouted}", "x"), (7, passage.upper() + "\n" + passage, "x")]
    found = {r["doc_id"]: r for r in remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["text"] == rows[1][1] and found[3]["text"] is None and found[4]["text"] == ""
    assert found[2]["text"] == "Own words here. The end of two." and found[2]["n_removed"] == 7
    assert found[5]["text"] == rows[4][1] and found[6]["text"].split()[0] == "six" and len(found[6]["text"].split()) <= 2
    assert found[7]["text"] == ""


def brute_repeats(docs):
    """The sentences of each document that lie in a later occurrence of a run, by trying every run."""
    places = {}
    for i, text in docs:
        words = [tuple(s.lower().split()) for s in sentences(text or "")]
        enough = lambda a, b: b - a >= 3 and sum(map(len, words[a:b])) >= 12
        for a, b in itertools.combinations(range(len(words) + 1), 2):
            shortest = enough(a, b) and not (enough(a, b - 1) and enough(a + 1, b))
            if shortest or (b - a < 3 and sum(map(len, words[a:b])) >= 40):
                places.setdefault(tuple(words[a:b]), []).append((i, a, b))
    gone = {i: set() for i, _ in docs}
    for found in places.values():
        for i, a, b in sorted(found)[1:]:
            gone[i] |= set(range(a, b))
    return gone


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("ab Cd é0 x,y zz".split(), k=rng.choice([1, 3, 5, 8, 45]))) + rng.choice([". ", "! ", "\n"]) for _ in range(12)]
    docs = [(i, "".join(rng.choices(pool, k=rng.choice([2, 5, 12])))) for i in range(90)] + [(90, None), (91, ""), (92, "...")]
    want = brute_repeats(docs)
    assert 100 < sum(map(len, want.values())) < sum(len(sentences(t or "")) for _, t in docs)
    for r in remove_repeated_spans(spark.createDataFrame(docs, "doc_id bigint, text string")).collect():
        whole, gone = dict(docs)[r["doc_id"]], want[r["doc_id"]]
        assert r["n_removed"] == len(gone)
        assert r["text"] == ("".join(s for i, s in enumerate(sentences(whole)) if i not in gone).rstrip("\n") if gone else whole)


@pytest.mark.parametrize("text", ["", "a", "a. b", "\n\na.b! ?\n c..  ", "..."])
def test_sentences_join_to_the_text(text):
    assert "".join(sentences(text)) == text
