"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text.
A new batch is shuffled once on its digests and merged with the index by a
sort-merge anti-join; only texts the index has not seen are appended. The
index itself is never shuffled.

All steps are DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shipwise.llm.work import stored

#: Buckets of a new index. Fixed for its life, so chosen for the size it will reach.
BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def open_index(spark: SparkSession, path: str, id_type: DataType | str = "bigint", buckets: int = BUCKETS) -> str:
    """Name of the table over the digest index in folder ``path``.

    An existing index is opened with the ``buckets`` it was made with; an
    empty or missing folder becomes a new one."""
    name = f"digest_index_{uuid.uuid4().hex}"
    kind = id_type if isinstance(id_type, str) else id_type.simpleString()
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id {kind}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, doc_id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """One row per document with the document that stays for its text, after
    adding the batch's new texts to the index.

    Texts are equal if identical; null counts as empty. Among equal texts of a
    batch the largest id stays, unless the index already holds the text: then
    the document that brought it stays. ``group_size`` counts the rows of the
    batch with that text. Rows that repeat both id and text stay or go
    together; a text whose rows all lack an id is kept. Running a batch again
    changes nothing.
    """
    spark = docs.sparkSession
    batch = docs.select(F.col(doc_id), text_digest(F.col(text)).alias("digest"))
    groups = stored(
        batch.groupBy("digest").agg(F.max(doc_id).alias("last_id"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    unseen = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    unseen.select("digest", F.col("last_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)

    # Stored first, so that the join below can split a text that fills a third of the batch.
    verdicts = stored(
        groups.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "digest-verdicts"
    )
    return batch.join(verdicts, "digest").select(
        doc_id,
        "keep_id",
        "group_size",
        F.coalesce(F.col(doc_id) == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
