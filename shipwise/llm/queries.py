"""Corpus jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.decontamination import contamination_report
from shipwise.llm.digest_index import deduplicate, open_index
from shipwise.llm.language_id import held_out, identify_languages, learn_languages
from shipwise.llm.main_text import extract_main_text
from shipwise.llm.near_duplicates import near_duplicates
from shipwise.llm.ngram_model import learn_ngrams, score_texts
from shipwise.llm.packing import Capacity, cut_documents, pack, read_tokenizer
from shipwise.llm.repeated_spans import remove_repeated_spans
from shipwise.llm.sharding import balance_shards
from shipwise.llm.source_audit import audit_sources
from shipwise.llm.work import stored
from shipwise.session import fresh_dir

SEQUENCE_TOKENS = 1024
#: Tokens are the only bound; pieces and attention cost count alike in the choice of a sequence.
SEQUENCE = Capacity(tokens=SEQUENCE_TOKENS, weights=(1.0, 1.0, 1.0))
#: The token that closes each document in a training sequence.
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 8


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, to become corpus documents."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, so that test answers stay out of training."""
    return contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occurred before, such as boilerplate and quotes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, against a new digest index."""
    docs = table(spark, tables_dir, "documents")
    index = open_index(spark, fresh_dir(spark, "llm/digest-index"), docs.schema["doc_id"].dataType)
    return deduplicate(docs, index)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes in as few training sequences as possible."""
    return sequences_of(table(spark, tables_dir, "documents"), tokenizer_dir)


def sequences_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences; the tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = stored(cut_documents(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS), "pieces")
    return pack(pieces, SEQUENCE).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    model = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=80)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 7, 2))
    return score_texts(docs.select("doc_id", "held_out", "text"), learn_ngrams(docs.filter("not held_out")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of equally many documents, copies of a text side by side.

    ``law`` names what is even among the shards: their rows. Shards of this
    kind are made anew when their number changes, so ``grown_shard`` is null."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("bigint") + 1
    docs = table(spark, tables_dir, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = balance_shards(stored(docs, "document-sizes"), ["text_key"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the words that set each one apart."""
    return audit_sources(table(spark, tables_dir, "documents"))
