"""Removal of passages that repeat across or within documents.

Every run of ``RUN`` consecutive sentences (more, if they are very short) is hashed and the hashes are joined
over all documents. The first occurrence of a run stays; every sentence that
lies in a later occurrence is removed. Since runs overlap, a repeated passage
is covered from its first sentence to its last.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.work import replacing, stored

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = 3
#: Short runs are too common to be a passage, so they are drawn out to LEAST_WORDS; a run of fewer sentences counts if it has LONG_WORDS.
LEAST_WORDS, LONG_WORDS = 12, 40
#: Repeated runs that may be broadcast to the texts they are cut from, about 20 bytes each.
MAX_BROADCAST_SPANS = 500_000

_BASE = 0x9E3779B97F4A7C15
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+[^\S\n]*\n*|\n+|$)")


def sentences(text: str) -> list[str]:
    """A text cut behind each full stop, exclamation or question mark and line end; joined, they are the text."""
    return [s for s in _SENTENCE.findall(text) if s]


def runs(parts: list[str]) -> list[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of every run to compare. Case and white space don't count.

    From each sentence on, and up to each sentence, the shortest run with RUN
    sentences and LEAST_WORDS words; and whatever is shorter but has LONG_WORDS."""
    words = [s.lower().split() for s in parts]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(w).encode("utf-8", "surrogatepass")) for w in words], np.uint64)
    n, upto = len(parts), np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    places = np.arange(n + 1)
    ends = np.maximum(places + RUN, np.searchsorted(upto, upto + LEAST_WORDS))
    starts = np.minimum(places - RUN, np.searchsorted(upto, upto - LEAST_WORDS, side="right") - 1)
    pairs = [(places, ends), (starts, places)]
    for size in range(1, min(RUN, n + 1)):
        long = np.flatnonzero(upto[size:] - upto[:-size] >= LONG_WORDS)
        pairs.append((long, long + size))
    first, end = (np.concatenate(x) for x in zip(*pairs))
    first, end = np.unique(np.stack([first, end])[:, (first >= 0) & (end <= n)], axis=1)
    # Sums of hashes times powers of an odd number: the difference of two, shifted to the run's start, is the run's hash.
    powers, inverse = (np.cumprod(np.array([1, *[base] * n], np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    keys = (sums[end] - sums[first]) * inverse[first]
    return list(zip(first.tolist(), (end - first).tolist(), keys.view(np.int64).tolist()))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source, spans = [], []
        for row, text in enumerate(batch.column(1)):
            found = runs(sentences(text.as_py() or ""))
            source += [row] * len(found)
            spans += found
        first, size, key = zip(*spans) if spans else ((), (), ())
        columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(first, pa.int32()), pa.array(size, pa.int32()), pa.array(key, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "first", "size", "span"])


def _cleaned(names: list[str], at: int):
    """Column ``at`` has the repeated spans, the last one the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, repeated in zip(batch.column(at + 1), batch.column(at).to_pylist()):
                parts = sentences(text.as_py() or "")
                gone = {i for span in repeated or () for i in range(span["first"], span["first"] + span["size"])}
                texts.append("".join(s for i, s in enumerate(parts) if i not in gone).rstrip("\n") if gone else text.as_py())
                total.append(len(parts))
                removed.append(len(gone))
            columns = [pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *columns], names)

    return run


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and how many
    sentences each text had (``n_sentences``) and lost (``n_removed``).

    The first occurrence is the one in the document with the smallest id, and
    there the earliest. A text without repeated passage is returned as it is,
    null too. Rows without id keep their text whole and are compared with
    nothing; rows that share an id count as one document.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    spans = (
        docs.filter(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("id"), F.col(text).cast("string"))
        .mapInArrow(_hashed, f"id {id_type}, first int, size int, span bigint")
    )
    spans = stored(spans, "sentence-runs")
    # One row per task and span is shuffled here, however often a passage repeats.
    place = F.struct("id", "first")
    again = spans.groupBy("span").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("span", "kept")
    # Stored, so that the join can split the rows of a very frequent span.
    again = stored(again, "repeated-runs")
    later = spans.join(again, "span").filter(place != F.col("kept"))
    later = stored(later.groupBy("id").agg(F.collect_set(F.struct("first", "size")).alias("repeated")), "repeated-spans")

    rows, others, schema = replacing(docs, text, f"`{text}` string, n_sentences bigint, n_removed bigint")
    n_spans = later.agg(F.coalesce(F.sum(F.size("repeated")), F.lit(0))).first()[0]
    later = F.broadcast(later) if n_spans <= MAX_BROADCAST_SPANS else later
    joined = rows.join(later, rows[doc_id] == later["id"], "left").select(*[rows[c] for c in others], "repeated", rows[text])
    return joined.mapInArrow(_cleaned(schema.names, len(others)), schema)
