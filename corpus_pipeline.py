"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its own
decisions take effect: what it returns is all that the next stage sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.decontamination import drop_contaminated
from shipwise.llm.digest_index import deduplicate, open_index, text_digest
from shipwise.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from shipwise.llm.near_duplicates import drop_near_duplicates
from shipwise.llm.queries import sequences_of, table
from shipwise.llm.work import small_side, stored
from shipwise.session import fresh_dir


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a determinable language: null, empty and
    letterless texts. The model is learned from the labelled documents; if
    there are none, no language can be told, and all texts with letters stay."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = identify_languages(whole, learn_languages(docs))
    return found.filter((found["lang_pred"] != UNDETERMINED) | F.col("document.text").rlike(r"\p{L}")).select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each distinct text. Rows that
    repeat both id and text stay or go together."""
    index = open_index(spark, fresh_dir(spark, "llm/digest-index"), docs.schema["doc_id"].dataType)
    dropped = deduplicate(docs, index).filter("not kept").selectExpr("doc_id as dropped_id", "unhex(text_sha256) as dropped_text")
    dropped = stored(dropped, "copies")
    # Other texts may have the same id.
    same = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_digest(docs["text"]) == dropped["dropped_text"])
    return docs.join(small_side(dropped), same, "left_anti")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences, one row per piece."""
    return sequences_of(docs)


STAGES = [
    ("language", in_a_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
