"""Near-duplicate groups by MinHash with tensored banding.

Banding with a table for each key would need fresh hash functions for every
table. Here two small collections of ``HALVES`` half keys are made instead,
``ROWS`` minhashes each, and every half of the first collection is combined
with every half of the second: ``HALVES`` squared tables from
2 * ``ROWS`` * ``HALVES`` hash functions. Documents meet in a table if both
halves agree.

Texts with equal shingle sets are taken as one from the start. Then documents
that share a half are compared with one hub of that half, which joins a large
group of near copies in about as many comparisons as it has members. Halves
whose documents are all in one component by then are settled. The tables are
formed from the others, and every pair that meets in a table but is in
different components is compared, so no candidate link between components is
left out. Only pairs that cannot be similar enough are spared, by two exact
bounds: a shingle that no other unsettled document has is common to no pair,
and the parities of two sets, folded into a few bits, differ in no more places
than the sets do. A link counts only if the full shingle sets confirm it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.work import small_side, stored

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: A pair at similarity s is missed with a chance of about 2 * (1 - s**ROWS)**HALVES: 7 in 10,000 at 0.8, 2 in 100,000 at 0.85.
HALVES, ROWS = 20, 5
#: Rounds of comparisons with hubs before all remaining pairs are compared.
HUB_ROUNDS = 2
#: Two bits of every minhash make a sketch. Sets at similarity 0.8 differ in 15 of 100 of these
#: bit pairs; four deviations more rule a pair out before its sets are fetched.
SKETCH_DIFFERENCE = 0.251
#: Bits that tell for a part of all possible shingles whether a set has an odd number of them.
PARITY_BITS = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    Words are separated by ASCII white space, A-Z count as a-z. A text with
    fewer words has one shingle, one without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mixed(runs * _MIX + hashes[i : i + len(runs)])
    return np.unique(runs)


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both collections of half keys of a shingle set, one after the other, and its sketch."""
    n = 2 * HALVES * ROWS
    factors = np.random.default_rng(7).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(n, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 256):  # bounds the memory that a very long text takes
        least = np.minimum(least, (found[i : i + 256, None] * factors).min(axis=0))
    least = _mixed(least)
    halves = np.arange(2 * HALVES, dtype=np.uint64)
    for row in least.reshape(-1, ROWS).T:
        halves = _mixed(halves * _MIX + row)
    planes = np.packbits([(least >> np.uint64(bit) & np.uint64(1)).astype(np.uint8) for bit in (0, 1)], axis=1)
    return halves, np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).ravel().view(np.uint64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys, sketches = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                halves, sketch = signature(found) if len(found) else (None, None)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(halves if halves is None else halves.view(np.int64))
                sketches.append(sketch if sketch is None else sketch.view(np.int64))
            longs = pa.list_(pa.int64())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, longs), pa.array(sketches, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "halves", "sketch"])

    return run


def parities(found: np.ndarray) -> np.ndarray:
    """Which of ``PARITY_BITS`` parts hold an odd number of the shingles. A
    shingle that only one of two sets has changes one bit, so the sets differ
    in at least as many shingles as their parities do in bits."""
    odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            found = [shingles(text.as_py(), size) for text in batch.column(1)]
            columns = [pa.array([x.view(np.int64) for x in found], longs), pa.array([parities(x) for x in found], longs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "shingles", "parities"])

    return run


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node it can reach: id, component.

    Alternates two steps until nothing changes: all larger neighbours of a
    node are tied to its smallest neighbour, then all smaller ones. The edges
    end as one star per component, after a number of steps that grows with the
    logarithm of its size."""
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(edges.filter("a <> b").select(*pair).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(tied.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.toDF("id", "component").unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("component")))


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets can be similar enough: columns with size, sketch and
    reach, the number of shingles that a set can have in common with another."""
    of = lambda side, name: F.col(f"{side}.{name}")
    hashes = 2 * HALVES * ROWS
    words = -(-hashes // 64)
    differs = lambda i: F.get(of(one, "sketch"), F.lit(i)).bitwiseXOR(F.get(of(other, "sketch"), F.lit(i)))
    apart = sum((F.bit_count(differs(i).bitwiseOR(differs(i + words))) for i in range(words)), F.lit(0))
    common = F.least(of(one, "reach"), of(other, "reach"))
    return (100 * common >= percent * (of(one, "size") + of(other, "size") - common)) & (apart <= int(SKETCH_DIFFERENCE * hashes))


def _differ_little(one: str, other: str, percent: int) -> Column:
    """Whether the parities of two sets allow them to be similar enough."""
    differs = lambda i: F.get(f"{one}.parities", F.lit(i)).bitwiseXOR(F.get(f"{other}.parities", F.lit(i)))
    apart = sum((F.bit_count(differs(i)) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{one}.size") + F.col(f"{other}.size"))


def _within_reach(halves: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``halves`` with the parities and the reach of each document: its shingles that another of them has too.

    Documents with too many shingles of their own to be linked are left out."""
    ids = small_side(stored(halves.select("doc.id").distinct(), "unsettled"))
    holders = sets.join(ids, "id", "left_semi").select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = holders.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).filter("n = 1").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    known = sets.join(ids, "id", "left_semi").select("id", "parities").join(own, "id", "left")
    found = halves.join(known, halves["doc.id"] == known["id"])
    reach = F.col("doc.size") - F.coalesce("own", F.lit(0))
    found = found.select("half", "place", F.col("doc").withField("reach", reach).withField("parities", F.col("parities")).alias("doc"))
    return found.filter(100 * F.col("doc.reach") >= percent * F.col("doc.size"))


def _first_table(one: str, other: str) -> Column:
    """Whether two documents that meet in the table of ``place_one`` and ``place_other`` meet in none before it."""
    agree = F.zip_with(one, other, lambda a, b: a == b)
    first = F.array_position(agree, F.lit(True)) == F.col("place_one") + 1
    return first & (F.array_position(F.slice(agree, HALVES + 1, HALVES), F.lit(True)) == F.col("place_other") - HALVES + 1)


def _pair(one: str, other: str) -> list[Column]:
    return [F.col(f"{one}.id").alias("a"), F.col(f"{other}.id").alias("b")]


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    As long as the pairs can be broadcast, they travel to the sets and not the
    sets to them. Whole sets are never broadcast: the driver would have to
    hold them."""
    pairs = small_side(stored(pairs.distinct(), "candidate-pairs"))
    partners = sets.join(small_side(pairs.select(F.col("b").alias("id")).distinct()), "id", "left_semi")
    partners = partners.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a").join(partners, "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _unsettled(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key has documents of several components."""
    several = rows.groupBy(key).agg(F.min("doc.component").alias("low"), F.max("doc.component").alias("high")).filter("low <> high")
    return rows.join(several.select(key), key, "left_semi")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """One row per document with its near-duplicate component.

    Documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; the tables are laid
    out for 80 and more. ``component_id`` is the smallest id reachable by
    links; that document is ``kept``. Null and wordless texts are linked with
    nothing. A document without id is not compared and is kept. Rows that
    share an id are each looked up by their own text.
    """
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = found.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, n_shingles bigint, digest binary, halves array<bigint>, sketch array<bigint>"
    signed = stored(found.mapInArrow(_signatures(size), fields), "signatures")
    # Equal sets are one from here on, so a large group of copies is one row.
    distinct = signed.filter("id is not null and digest is not null").groupBy("digest")
    first = [F.first(c).alias(c) for c in ("halves", "sketch", "n_shingles")]
    distinct = stored(distinct.agg(F.min("id").alias("id"), *first), "distinct-sets")

    halves = distinct.select("id", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    halves = halves.join(shared, "half", "left_semi")
    doc = F.struct("id", F.col("id").alias("component"), F.col("n_shingles").alias("size"), F.col("n_shingles").alias("reach"), "sketch").alias("doc")
    halves = stored(halves.join(distinct.select("id", doc), "id").select("half", "place", "doc"), "shared-halves")
    meeting = stored(halves.select("doc.id").distinct(), "meeting")
    sets = found.join(small_side(meeting), "id", "left_semi").mapInArrow(_sets(size), f"id {id_type}, shingles array<bigint>, parities array<bigint>")
    sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")

    links = None
    for turn in range(HUB_ROUNDS):
        order = F.col("doc.id") if turn == 0 else F.struct(F.xxhash64("doc.id", F.lit(turn)), "doc.id")
        hubs = halves.groupBy("half").agg(F.min_by("doc", order).alias("hub"))
        pairs = halves.join(hubs, "half").filter(F.col("doc.component") != F.col("hub.component"))
        new = _linked(pairs.filter(_may_link("doc", "hub", percent)).select(*_pair("doc", "hub")), sets, percent)
        links = stored(new if links is None else links.unionByName(new), "links")
        named = components(links).withColumnRenamed("component", "named")
        halves = halves.join(named, halves["doc.id"] == named["id"], "left")
        halves = halves.withColumn("doc", F.col("doc").withField("component", F.coalesce("named", "doc.component")))
        halves = stored(_unsettled(halves.select("half", "place", "doc"), "half"), "shared-halves")

    halves = stored(_within_reach(halves, sets, percent), "shared-halves")
    one = halves.filter(F.col("place") < HALVES).select(F.col("doc.id").alias("id"), F.col("half").alias("one"), F.col("place").alias("place_one"), "doc")
    other = halves.filter(F.col("place") >= HALVES).select(F.col("doc.id").alias("id"), F.col("half").alias("other"), F.col("place").alias("place_other"))
    # Half of each half key is enough to see in which tables a pair meets.
    marks = distinct.select("id", F.transform("halves", lambda half: F.shiftright(half, 32).cast("int")).alias("marks"))
    entries = one.join(other, "id").join(marks.dropDuplicates(["id"]), "id")
    entries = entries.select(F.xxhash64("one", "other").alias("key"), "place_one", "place_other", "marks", "doc")
    entries = stored(_unsettled(entries, "key"), "table-entries")
    # A table may hold one large component and a few other documents: only those are compared with all.
    sizes = entries.groupBy("key", F.col("doc.component").alias("component")).agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    entries = stored(entries.join(main, "key").withColumn("in_main", F.col("doc.component") == F.col("main")), "table-entries")
    others = entries.filter("not in_main").select("key", F.col("doc").alias("with"), F.col("marks").alias("with_marks"))
    pairs = entries.join(others, "key").filter(
        (F.col("in_main") | (F.col("doc.id") > F.col("with.id")))
        & (F.col("doc.component") != F.col("with.component"))
        & _may_link("doc", "with", percent)
        & _differ_little("doc", "with", percent)
        & _first_table("marks", "with_marks")
    )
    links = stored(links.unionByName(_linked(pairs.select(*_pair("doc", "with")), sets, percent)), "links")

    # Stored, so that the join below can split the digest of a large group of copies.
    grouped = distinct.select("digest", "id").join(components(links), "id", "left")
    grouped = stored(grouped.select("digest", F.coalesce("component", "id").alias("component")), "set-components")
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "digest").join(grouped, "digest", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    dropped = near_duplicates(docs, doc_id, text, **settings).filter("not kept").select(F.col(doc_id).alias("dropped_id"))
    dropped = stored(dropped, "near-duplicates")
    return docs.join(small_side(dropped), F.col(doc_id) == F.col("dropped_id"), "left_anti")
