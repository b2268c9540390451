"""Language identification, perplexity and packing on small made-up rows."""

from __future__ import annotations

import math
import os
import subprocess
import sys
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from shipwise.llm.language_id import identify_languages, learn_languages
from shipwise.llm.licenses import Scanner
from shipwise.llm.ngram_model import END, learn_ngrams, score_texts
from shipwise.llm.packing import Capacity, WordEncoder, cut_documents, pack, plan_sequences, read_tokenizer
from shipwise.llm.queries import document_languages
from shipwise.llm.work import stored

SCHEMA = "doc_id bigint, text string, lang string, score string"
LABELLED = [(i, text, lang, "x") for i, (lang, text) in enumerate([("en", "the thing that thinks with them"), ("de", "die schöne Straße durch den Wald")] * 8)]


def test_languages(spark):
    rows = [*LABELLED, (90, None, "en", "x"), (91, "12 + 3!", None, "x"), (92, "", "de", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang, _ in LABELLED)
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und"] * 3


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    assert [(r["lang_pred"], r["score"]) for r in identify_languages(docs, learn_languages(docs)).collect()] == [("und", 0.0)]


def test_code_lengths_are_probabilities(spark):
    table = learn_languages(spark.createDataFrame(LABELLED, SCHEMA)).table
    assert np.allclose(np.exp2(-table.reshape(-1, 256, 2).astype(float)).sum(axis=1), 1, atol=1e-4)


def test_held_out_accuracy(spark, sf01):
    from shipwise.llm.queries import table

    found = document_languages(spark, sf01).filter("held_out").join(table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    right = found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.98


def test_perplexity_sums_to_one_and_counts(spark):
    train = spark.createDataFrame([(1, "A b a c", "", ""), (2, "a b", "", ""), (3, None, "", ""), (4, "b b b a d", "", "")], SCHEMA)
    model = learn_ngrams(train, parts=3)
    assert (model.tokens, model.words) == (15, 5)
    # After any word, the chances of all words, the end and one unknown word make 1.
    vocabulary = ["a", "b", "c", "d", "unknown"]
    texts = [(i, f"{first} {w}", "", "") for i, (first, w) in enumerate((f, w) for f in ("a", "b", "d") for w in vocabulary)]
    texts += [(100 + i, f, "", "") for i, f in enumerate(("a", "b", "d"))]
    scores = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(texts, SCHEMA), model).collect()}
    from shipwise.llm.ngram_model import END
    import xxhash

    token = lambda w: END if w is None else xxhash.xxh3_64_intdigest(w.encode())
    for first in ("a", "b", "d"):
        chances = [10 ** model.score(np.array([token(first), token(w)], np.uint64))[2][0] for w in [*vocabulary, None]]
        assert math.isclose(sum(chances), 1, rel_tol=1e-9)
    assert scores[0]["n_tokens"] == 3 and scores[4]["n_known"] == 2 and scores[0]["train_tokens"] == 15
    want = math.log10(5 / 21) * 2 + math.log10(5 / 21)  # "a a": a and the end each occur 4 times
    assert math.isclose(scores[0]["base_score"], want)


def test_perplexity_uses_two_words_of_context(spark):
    import xxhash

    train = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(["x a b", "y a c", "x a b", "y a c", "", "a", "z z z a"])], SCHEMA)
    model = learn_ngrams(train, parts=3)
    chance = lambda *words: 10 ** model.score(np.array([END if w is None else xxhash.xxh3_64_intdigest(w.encode()) for w in words], np.uint64))[2][-1]
    assert chance("x", "a", "b") > 2 * chance("y", "a", "b") and chance("y", "a", "c") > 2 * chance("x", "a", "c")
    for context in (("x", "a"), ("z", "z"), (None, "x"), ("a", None), ("c", "x"), ("unknown", "a"), ("a", "unknown")):
        assert math.isclose(sum(chance(*context, w) for w in ("a", "b", "c", "x", "y", "z", "new", None)), 1, rel_tol=1e-6)
    # "x a" occurs twice, before "b" each time; "a" comes before "b", "c" and the end, the last after two different words.
    d3, d2 = model.triple_discounts, model.pair_discounts
    lower = chance("unknown", "a", "b")
    assert math.isclose(chance("x", "a", "b"), (2 - d3[1]) / 2 + d3[1] / 2 * lower, rel_tol=1e-6)
    single = (1 - d2[0]) / 4
    assert single < lower < single + (2 * d2[0] + d2[1]) / 4


def _shuffle_files(spark, most: int = 0) -> int:
    """Shuffle files on this machine's disk. Spark removes them in the background: waits up to 10 s until there are at most so many."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    for _ in range(20):
        found = disk.getAllFiles().mkString("\n").count("/shuffle_")
        if found <= most:
            break
        time.sleep(0.5)
    return found


def test_counting_leaves_no_shuffle_files(spark):
    docs = spark.createDataFrame([(i, f"the cat sat on mat {i}") for i in range(50)], "doc_id bigint, text string")
    before = _shuffle_files(spark)
    learn_ngrams(docs)
    assert _shuffle_files(spark, before) <= before
    assert len(stored(docs.groupBy("text").count(), "counts").collect()) == 50
    assert _shuffle_files(spark, before) <= before


def test_empty_training_text(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    found = score_texts(spark.createDataFrame([(1, "a", "", "")], SCHEMA), learn_ngrams(nothing)).collect()
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in found] == [(2, 0, 0.0)]


def tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("text", ["It's a  test, don't.\t \n x", "é²., ⅧxⅧ. «a» 1,5.", " ", "a\x1cb !\x1c", "<|endoftext|> a", "a <|endoftext|> b", "a.  <|endoftext|>. b", "Über straße, los."])
def test_word_encoding_is_the_tokenizers(text):
    encoder = WordEncoder(tokenizer())
    want = Tokenizer.from_str(tokenizer()).encode(text, add_special_tokens=False).ids
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_models_open_without_the_package(spark, tmp_path):
    """As on executors that have only the libraries."""
    docs = spark.createDataFrame(LABELLED, SCHEMA)
    scanner = Scanner([("MIT", "Permission is hereby granted, free of charge, to any person", "Permission")], {}, 1)
    calls = {
        "encode": (WordEncoder(tokenizer()), "some text"),
        "predict": (learn_languages(docs), "the thing"),
        "score": (learn_ngrams(docs, parts=2), np.array([END, END], np.uint64)),
        "best": (scanner, "Permission is hereby granted"),
    }
    (tmp_path / "models").write_bytes(cloudpickle.dumps(calls))
    code = "import pickle, sys; calls = pickle.load(open(sys.argv[1], 'rb')); [getattr(m, n)(x) for n, (m, x) in calls.items()]; assert 'shipwise' not in sys.modules; print(len(calls))"
    done = subprocess.run([sys.executable, "-I", "-c", code, str(tmp_path / "models")], capture_output=True, text=True, cwd=tmp_path)
    assert done.stdout.strip() == "4", done.stderr


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([(i, "word " * (7 * i), "", "") for i in range(40)] + [(90, None, "", "")], SCHEMA)
    pieces = stored(cut_documents(docs, tokenizer(), 2, 64, keep_ids=True), "test-pieces")
    bins, by_doc = defaultdict(list), defaultdict(list)
    for r in pack(pieces, Capacity(tokens=64)).collect():
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["id"]].append((r["piece"], r["start"], r["ids"]))
    for held in bins.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, [*held[1:], (sum(held[-1]), 0)])) and held[0][0] == 0 and sum(held[-1]) <= 64
    encoder = WordEncoder(tokenizer())
    for row in docs.collect():
        ids = [i for _, _, part in sorted(by_doc[row["doc_id"]]) for i in part]
        assert ids == [*np.frombuffer(encoder.encode(row["text"] or ""), "<u4").tolist(), 2]
    total = sum(n for held in bins.values() for _, n in held)
    assert len(bins) <= -(-total // 64) + 1


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_every_capacity_holds(rule):
    capacity = Capacity(tokens=100, pieces=4, attention=5000, rule=rule, weights=(1.0, 0.5, 0.5))
    counts = {70: 5, 40: 9, 33: 8, 10: 50, 1: 30}
    held = defaultdict(list)
    for length, first, last, sequence, offset in plan_sequences(counts, capacity):
        for i in range(last - first + 1):
            held[sequence + i].append((offset, length))
    assert sum(map(len, held.values())) == sum(counts.values())
    for pieces in held.values():
        assert len(pieces) <= 4 and sum(n for _, n in pieces) <= 100 and sum(n * n for _, n in pieces) <= 5000
        assert sorted(o for o, _ in pieces) == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
