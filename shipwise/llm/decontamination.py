"""Benchmark passages inside training documents, found by winnowing.

Every window of ``WINDOW`` consecutive words is represented by its
fingerprint, the smallest hash among the word k-grams inside it. Two equal
windows have equal fingerprints, so a document window can only occur in a
benchmark item if its fingerprint is among the item's. This test against a
short list discards nearly all windows; the ones left are extended to the
whole window and compared in full. No shared span of ``WINDOW`` words or more
can be missed.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.digest_index import text_digest
from shipwise.llm.work import small_side, stored

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """The hash of each word of a text, in order; A-Z count as a-z."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def _windows(hashed: DataFrame, length: int) -> DataFrame:
    """Every window of ``length`` words: start, length, fingerprint, and the
    hash of the whole window. ``hashed`` has id, words and n_words."""
    gram = (length + 1) // 2
    # Shorter texts give no start. A filter would be pushed below the hashing and repeat it.
    starts = F.when(F.col("n_words") >= length, F.sequence(F.lit(0), F.col("n_words") - length))
    rows = hashed.select("id", "words", F.explode(starts).alias("start"))
    word = [F.get("words", F.col("start") + i) for i in range(length)]
    grams = [F.xxhash64(*word[i : i + gram]) for i in range(length - gram + 1)]
    return rows.select(
        "id",
        "start",
        F.lit(length).alias("length"),
        (F.least(*grams) if len(grams) > 1 else grams[0]).alias("fingerprint"),
        F.xxhash64(F.lit(length), *word).alias("window"),
    )


def _hashed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = df.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    return rows.withColumn("n_words", F.size("words"))


def _covered(spans: Column) -> Column:
    """Words covered by a sorted array of (start, length) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(state["upto"], span["start"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(end, state["upto"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda state: state["n"])


def find_benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Documents that hold benchmark passages: ``doc_id``, ``n_hit`` (words
    inside a passage) and ``items`` (sorted ids, as strings, of the items).

    An item is looked for by its windows of ``window`` words; an item with
    fewer words is one window. Null or wordless texts match nothing, an item
    without id is ignored, and documents that share an id are taken together.
    """
    hashed_items = _hashed(items.filter(F.col(item_id).isNotNull()), item_id, item_text).filter("n_words > 0")
    # At most `window` different lengths; nearly always just the full one.
    own_length = F.least(F.col("n_words"), F.lit(window))
    lengths = [r[0] for r in hashed_items.select(own_length).distinct().collect()]
    if not lengths:
        return docs.select(
            F.col(doc_id), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")
        ).limit(0)

    item_windows = [_windows(hashed_items.filter(own_length == n), n) for n in lengths]
    known = item_windows[0]
    for more in item_windows[1:]:
        known = known.unionByName(more)
    known = stored(
        known.groupBy("fingerprint", "window").agg(F.collect_set(F.col("id").cast("string")).alias("items")),
        "benchmark-windows",
    )
    fingerprints = small_side(known.select("fingerprint").distinct())
    whole = small_side(known.select("window", "items"))

    hashed_docs = _hashed(docs, doc_id, doc_text)
    found = None
    for n in lengths:
        hits = _windows(hashed_docs, n).join(fingerprints, "fingerprint", "left_semi").join(whole, "window")
        found = hits if found is None else found.unionByName(hits)
    return (
        found.groupBy("id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.flatten(F.collect_set("items")).alias("items"),
        )
        .select(
            F.col("id").alias(doc_id),
            _covered(F.col("spans")).alias("n_hit"),
            F.sort_array(F.array_distinct("items")).alias("items"),
        )
    )


def contamination_report(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and
    a digest of the items they come from."""
    hits = find_benchmark_hits(docs, items, doc_id, text).select(F.col(doc_id).alias("hit_id"), "n_hit", "items")
    # The words need no hashing here, only counting.
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")
    found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        docs.select(doc_id, F.size(words).cast("long").alias("n_words"))
        .join(hits, F.col(doc_id).eqNullSafe(F.col("hit_id")), "left")
        .select(
            doc_id,
            "n_words",
            n_hit.alias("n_hit"),
            F.size(found).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Each is judged by its own text, also where ids are missing or repeated."""
    texts = docs.select(text_digest(F.col(text)).alias("digest"), F.col(text).alias("text"))
    hits = stored(find_benchmark_hits(texts, items, "digest", "text").select(F.col("digest").alias("hit")), "contaminated")
    return docs.join(small_side(hits), text_digest(docs[text]) == hits["hit"], "left_anti")
