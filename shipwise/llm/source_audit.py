"""How far the vocabularies of a language's sources differ, and by which words.

Word counts are built as an inverted index in one pass over the texts. Each
task counts words in memory; when its memory is full, it spills what it has as
runs sorted by word, one for each hash shard. The runs of a shard are then
merged by a heap, which brings all counts of a word together without a table
of all words.

Two sources are compared over every word of their language, in whole numbers:
a word's share p in one source against its share q in the other adds
(p - q)**2 / q. Most words are missing from most sources. A pair therefore
starts with what it would have if no word occurred in both, which follows from
how many words each source has of each count; the words that do occur in both
are streamed once and correct it.
"""

from __future__ import annotations

import heapq
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipwise.llm.work import small_side, stored

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A word counts if so many texts of its language have it.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Words of a source that are reported.
TOP_TERMS = 200
#: Words that a task holds before it spills, about 50 bytes each.
BLOCK_WORDS = 3_000_000
#: Pairs of sources compared at once.
BATCH_PAIRS = 2_000_000

#: Letters of words are all but ASCII characters that are not letters; A-Z count as a-z.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
_POSTING = pa.struct([("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_RUN = pa.schema([("key", pa.binary()), ("postings", pa.list_(_POSTING))])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in some column."""
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


class Block:
    """The words read since the last spill."""

    def __init__(self):
        self.words: list[pa.Array] = []
        self.lengths: list[int] = []
        self.groups: list[tuple[str, str]] = []
        self.size = 0

    def add(self, text: str, lang: str, source: str) -> None:
        self.words.append(pa.array(text.encode("utf-8").translate(_LETTERS).split(), pa.binary()))
        self.lengths.append(len(self.words[-1]))
        self.groups.append((lang, source))
        self.size += self.lengths[-1]

    def runs(self, shards: int) -> pa.RecordBatch:
        """All postings, as one run for each shard, sorted by term and language."""
        words = pa.concat_arrays(self.words).dictionary_encode()
        terms, n = words.dictionary.to_pylist(), len(words.dictionary)
        groups = sorted(set(self.groups))
        number = {group: i for i, group in enumerate(groups)}
        group = np.array([number[g] for g in self.groups])
        # How often each text has each of its terms, then the same for each group of texts.
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        found, times = np.unique(text * n + words.indices.to_numpy(), return_counts=True)
        found, at = np.unique(group[found // n] * n + found % n, return_inverse=True)
        times, docs = np.bincount(at, times).astype(np.int64), np.bincount(at)

        group, term = found // n, found % n
        langs = sorted({lang for lang, _ in groups})
        lang = np.array([langs.index(lang) for lang, _ in groups])[group]
        place = np.empty(n, np.int64)
        place[pc.sort_indices(words.dictionary).to_numpy()] = np.arange(n)
        shard = np.fromiter(map(zlib.crc32, terms), np.int64, n)[term] % shards
        order = np.lexsort((lang, place[term], shard))
        group, term, lang, shard = group[order], term[order], lang[order], shard[order]
        sources = pa.array([source for _, source in groups]).take(pa.array(group))
        postings = pa.StructArray.from_arrays([sources, pa.array(times[order]), pa.array(docs[order])], fields=list(_POSTING))
        keys = _starts(term, lang)
        lists = pa.ListArray.from_arrays(pa.array([*keys, len(term)], pa.int32()), postings, type=_RUN.field("postings").type)
        ending = [b"\0" + lang.encode("utf-8") for lang in langs]
        whole = pa.RecordBatch.from_arrays([pa.array([terms[t] + ending[k] for t, k in zip(term[keys], lang[keys])], pa.binary()), lists], schema=_RUN)
        cuts, packed = [*_starts(shard[keys]), len(keys)], []
        for start, end in zip(cuts, cuts[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _RUN, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(whole.slice(start, end - start))
            packed.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(shard[keys][cuts[:-1]], pa.int32()), pa.array(packed, pa.binary())], ["shard", "run"])


def _index(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            for row in zip(*batch.columns):
                block.add(*(value.as_py() for value in row))
                if block.size >= BLOCK_WORDS:
                    yield block.runs(shards)
                    block = Block()
        if block.size:
            yield block.runs(shards)

    return run


def _merge(least: int):
    """Merges the runs of a shard and returns the terms that enough texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [part for batch in batches for blob in batch.column(0) for part in pa.ipc.open_stream(blob.as_py())]
        if not runs:
            return
        # Each key with its row among all rows of the runs.
        rows = np.cumsum([0, *(part.num_rows for part in runs)])
        keys, row = zip(*heapq.merge(*(zip(part.column(0).to_pylist(), range(first, first + part.num_rows)) for part, first in zip(runs, rows))))
        keys = pa.array(keys, pa.binary())
        new = np.concatenate([[True], pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)])
        postings = pa.concat_arrays([part.column(1) for part in runs])
        offsets, row = postings.offsets.to_numpy(), np.array(row)
        start, times = offsets[row], offsets[row + 1] - offsets[row]
        at = np.arange(times.sum()) + np.repeat(start - np.cumsum(times) + times, times)
        flat = postings.values
        sources = flat.field("source").dictionary_encode()
        n = len(sources.dictionary)
        found, at_found = np.unique(np.repeat(np.cumsum(new) - 1, times) * n + sources.indices.to_numpy()[at], return_inverse=True)
        counts = np.bincount(at_found, flat.field("n").to_numpy()[at]).astype(np.int64)
        docs = np.bincount(np.repeat(np.cumsum(new) - 1, times), flat.field("docs").to_numpy()[at])
        kept = (docs >= least)[found // n]
        found, counts = found[kept], counts[kept]
        if not len(found):
            return
        starts = _starts(found // n)
        terms, langs = zip(*(key.decode("utf-8").split("\0", 1) for key in keys.take(pa.array(np.flatnonzero(new)[found[starts] // n])).to_pylist()))
        bounds = pa.array([*starts, len(found)], pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, values) for values in (sources.dictionary.take(pa.array(found % n)), pa.array(counts))]
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()), *lists], ["lang", "term", "sources", "counts"])

    return run


def term_frequencies(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = LEAST_DOCUMENTS) -> DataFrame:
    """How often each term of a language occurs in each of its sources: lang,
    term, and two lists, ``sources`` and ``counts``.

    Terms are runs of letters. Only terms in at least ``least`` texts of their
    language are returned. Null texts, languages and sources count as empty."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, lang, source)))
    runs = rows.mapInArrow(_index(shards), "shard int, run binary").repartitionById(shards, F.col("shard"))
    return runs.select("run").mapInArrow(_merge(least), "lang string, term string, sources array<string>, counts array<bigint>")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _summed(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The sum of the values of each key, however large."""
    keys, at = np.unique(keys, return_inverse=True)
    high, low = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    np.add.at(high, at, values >> 32)
    np.add.at(low, at, values & 0xFFFFFFFF)
    return zip(keys.tolist(), ((int(a) << 32) + int(b) for a, b in zip(high, low)))


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms with the shares p of their sources, and z, what each source gives an absent term: what pairs that both have the term lack."""
    for batch in batches:
        postings = batch.column(1)
        counts = np.diff(postings.offsets.to_numpy())
        flat = postings.flatten()
        names = flat.field("source").dictionary_encode()
        langs = batch.column(0).dictionary_encode()
        source = names.indices.to_numpy().astype(np.int64)
        lang = np.repeat(langs.indices.to_numpy().astype(np.int64), counts)
        p, z = flat.field("p").to_numpy(), flat.field("z").to_numpy()
        n = len(names.dictionary)
        partners, first = np.repeat(counts, counts), np.repeat(np.cumsum(counts) - counts, counts)
        parts = np.cumsum(partners) // BATCH_PAIRS
        totals = Counter()
        for start, end in zip(*(np.searchsorted(parts, np.unique(parts), side) for side in ("left", "right"))):
            times = partners[start:end]
            a = np.repeat(np.arange(start, end), times)
            b = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[start:end], times)
            a, b = a[a != b], b[a != b]
            value = _distance(p[a], p[b]) - _distance(p[a], z[b]) - _distance(z[a], p[b]) + _distance(z[a], z[b])
            for key, total in _summed((lang[a] * n + source[a]) * n + source[b], value):
                totals[key] += total
        keys = np.array(list(totals), np.int64)
        columns = [langs.dictionary.take(pa.array(keys // n // n)), names.dictionary.take(pa.array(keys // n % n)), names.dictionary.take(pa.array(keys % n))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(map(Decimal, totals.values()), pa.decimal128(38, 0))], ["lang", "source", "other", "value"])


def _share(count: Column, total: str, terms: str) -> Column:
    """The share of a term with ``count`` occurrences, with one added to every count, in whole parts of SCALE, and at least one."""
    whole = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", whole, (F.col(total) + F.col(terms)).cast("decimal(20,0)")) + 1


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}").cast("decimal(38,0)")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Each source of each language against the others, and its telling terms.

    Rows with part ``pair`` have another source of the language as ``item`` and
    the distance from it as ``value``. Rows with part ``term`` have the ``top``
    terms that are more frequent in the source than in the whole language.
    ``rank`` orders each part by value, then item. Null texts, languages and
    sources count as empty; a source without terms is compared too. A language
    without terms that ``least`` texts have gives distances of 0.
    """
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source")))).distinct()
    found = stored(term_frequencies(docs, text, lang, source, least), "term-frequencies")
    flat = found.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("at"), F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("everywhere"))
    flat = flat.select("lang", "term", F.col("at.sources").alias("source"), F.col("at.counts").alias("n"), "everywhere")

    counts = stored(flat.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms_of_n")), "count-histogram")
    words = counts.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms_of_n")).alias("total"))
    langs = found.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).join(words.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    totals = groups.join(words, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    absent = F.when(F.col("terms") > 0, _share(F.lit(0).cast("bigint"), "total", "terms"))
    totals = small_side(stored(totals.withColumn("z", absent), "source-totals"))

    # From the counts of each source alone, as if no term occurred in both sources of a pair.
    other = totals.select("lang", F.col("source").alias("other"), F.col("z").alias("other_z"))
    pairs = totals.join(other, "lang").filter("source <> other")
    start = pairs.select("lang", "source", "other", F.coalesce(F.col("terms") * _apart("z", "other_z"), F.lit(0)).cast("decimal(38,0)").alias("value"))
    known = counts.join(totals, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms")).join(other, "lang").filter("source <> other")
    more = lambda distance: F.sum(F.col("terms_of_n") * distance).cast("decimal(38,0)").alias("value")
    one = known.groupBy("lang", "source", "other").agg(more(_apart("p", "other_z") - _apart("z", "other_z")))
    # The same source seen from the other.
    two = known.groupBy("lang", F.col("other").alias("source"), F.col("source").alias("other")).agg(more(_apart("other_z", "p") - _apart("other_z", "z")))

    # What the terms that occur in both change.
    shares = flat.join(totals, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))
    postings = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "z")).alias("postings")).select("lang", "postings")
    both = postings.mapInArrow(_corrections, "lang string, source string, other string, value decimal(38,0)")
    values = start.unionByName(one).unionByName(two).unionByName(both).groupBy("lang", "source", "other").agg(F.sum("value").cast("bigint").alias("value"))

    telling = shares.withColumn("q", _share(F.col("everywhere"), "lang_total", "terms")).filter("p > q")
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").cast("bigint").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    telling = telling.withColumn("rank", place).filter(F.col("rank") <= top)
    ranked = values.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value").withColumn("rank", place)
    return ranked.unionByName(telling)
