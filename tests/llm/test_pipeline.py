"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

from corpus_pipeline import in_a_language, without_copies
from shipwise.llm.decontamination import drop_contaminated

SCHEMA = "doc_id bigint, text string, lang string"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 + 3!", None), (3, None, None), (4, "", None), (5, "été", None)], SCHEMA)
    assert sorted(r["doc_id"] for r in in_a_language(spark, docs, "").collect()) == [1, 5]


def test_rows_go_by_their_own_text(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(None, passage), (None, "clean a"), (7, f"so {passage}"), (7, "clean b"), (8, "clean c"), (9, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    assert {r["text"] for r in drop_contaminated(docs, items).collect()} == {"clean a", "clean b", "clean c", None}

    copies = spark.createDataFrame([(1, "same", None), (2, "same", None), (1, "other", None), (None, "same", None), (None, "third", None)], SCHEMA)
    found = {(r["doc_id"], r["text"]) for r in without_copies(spark, copies, "").collect()}
    assert found == {(2, "same"), (1, "other"), (None, "third")}
