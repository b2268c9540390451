"""Stretches of words that repeat themselves with a fixed period.

Broken crawls and looping generators leave text such as "buy now buy now buy
now". A run is a longest stretch of words in which each word equals the one
``period`` words before it, for the smallest such period, with at least two
periods and at least ``SHORTEST`` words.

The search follows diagonals: a lag at which text meets its own earlier words.
For each block of words its earlier occurrences add to the match length of
their lags, so only lags that match are ever held. A diagonal ends where a
block no longer matches; its length is then completed word by word, and it is
a run if it is long enough.

A lag of d words needs d matching words in a row. Blocks therefore grow with
the lag: blocks of h words serve lags from 2h to 4h, and a text of n words has
at most 2n meetings of that size, however often its words repeat.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.work import replacing

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of the shortest run.
SHORTEST = 12
#: Short texts are searched together, up to about so many words.
CHUNK_WORDS = 200_000


def _places_by_name(keys: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The places whose key occurs more than once: their keys' numbers in one
    array of length ``n`` (-1 elsewhere), and number * n + place in order."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, bool)
    again = ~new | ~np.concatenate([new[1:], [True]]) if len(keys) else new
    number, places = np.cumsum(new)[again] - 1, places[again]
    names = np.full(n, -1, np.int64 if n > 2**31 - 2 else np.int32)
    names[places] = number
    return names, number * n + places


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks made of a ``left`` block of ``size`` words and the ``right`` block after it, if both occur elsewhere too."""
    n = len(left)
    places = np.flatnonzero((left[: max(0, n - size)] >= 0) & (right[size:] >= 0))
    return _places_by_name(left[places].astype(np.int64) * n + right[places + size], places, n)


def _diagonals(by_name: np.ndarray, n: int, size: int, nearest: int, farthest: int) -> tuple[np.ndarray, ...]:
    """First word, end and lag of every row of blocks that occurred ``nearest`` to ``farthest`` - 1 words earlier."""
    now = by_name[by_name % n % size == 0]
    start = now // n * n
    low = np.searchsorted(by_name, np.maximum(start, now - farthest + 1))
    high = np.searchsorted(by_name, np.maximum(start, now - nearest + 1))
    times = np.maximum(high - low, 0)
    earlier = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
    now = np.repeat(now, times)
    lag, block = now - by_name[earlier], now % n // size
    order = np.lexsort((block, lag))
    lag, block = lag[order], block[order]
    # A lag that matched at the block before grows; any other starts anew.
    new = np.ones(len(lag) + 1, bool)
    new[1:-1] = (lag[1:] != lag[:-1]) | (block[1:] != block[:-1] + 1)
    return block[new[:-1]] * size, (block[new[1:]] + 1) * size, lag[new[:-1]]


def _equal(names: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (names[one] >= 0) & (names[one] == names[other])


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows of (start, length, period), by start and period, for an array of word numbers."""
    n = len(words)
    size = (-(-shortest // 2) + 1) // 2  # every run has half of ``shortest`` matching words, and so one whole block
    single, _ = _places_by_name(words, np.arange(n), n)
    names, by_name = single, None
    for length in range(1, size):
        names, by_name = _joined(names, single, length)
    if by_name is None:
        names, by_name = _places_by_name(words, np.arange(n), n)
    # A diagonal may go on by less than a block on either side: by half a block, a quarter and so on, then by single words.
    steps, found, nearest = [(1, single)] * (size - 1), [np.empty((0, 3), np.int64)], 1
    while len(by_name):
        start, end, lag = _diagonals(by_name, n, size, nearest, 4 * size)
        for step, known in reversed(steps):
            after = np.minimum(end, n - 1)
            end = end + step * ((end < n) & _equal(known, after, after - lag))
            before = start - step
            start = start - step * ((before >= lag) & _equal(known, np.maximum(before, lag), np.maximum(before - lag, 0)))
        matched = end - start
        long = (matched >= lag) & (matched + lag >= shortest)
        found.append(np.stack([start - lag, matched + lag, lag], axis=1)[long])
        steps.append((size, names))
        nearest = 4 * size
        names, by_name = _joined(names, names, size)
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period match over the same words.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words stand in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _searched(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs and its words without repetitions."""
    lengths = np.array([len(words) for words in texts])
    starts = np.cumsum(lengths) - lengths
    hashes = np.fromiter((h for words in texts for h in map(xxhash.xxh3_64_intdigest, words)), np.uint64, lengths.sum())
    distinct, names = np.unique(hashes, return_inverse=True)
    # Words of different texts never match.
    runs = find_runs(names + np.repeat(np.arange(len(texts)), lengths) * len(distinct), shortest)
    repeated = _repeated(runs, len(names))
    cuts = np.searchsorted(runs[:, 0], [*starts, len(names)])
    for words, start, a, b in zip(texts, starts, cuts, cuts[1:]):
        if b > a:
            words = [words[i] for i in np.flatnonzero(~repeated[start : start + len(words)])]
        yield runs[a:b] - [start, 0, 0], b" ".join(words)


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text.as_py() or "").encode("utf-8").split())
        size += len(chunk[-1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    ``runs`` lists start (counted in words from 0), length and period of every
    run, by start and period. ``collapsed`` is the text's words joined by one
    space, without those that only repeat: all words that any run contains
    after its first period. Words are separated by ASCII white space and
    compared as they are. A null or wordless text has no runs and collapses to
    an empty one. Whole texts are searched, whatever their length.
    """
    rows, others, schema = replacing(docs, text, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [result for chunk in _chunks(batch.column(len(others))) for result in _searched(chunk, shortest)]
            bounds = np.cumsum([0, *(len(runs) for runs, _ in found)])
            table = np.concatenate([np.empty((0, 3), np.int64), *(runs for runs, _ in found)])
            items = pa.StructArray.from_arrays([pa.array(column) for column in table.T.astype(np.int64)], fields=list(kind.value_type))
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items, type=kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, pa.array([c.decode() for _, c in found], pa.string())], schema.names)

    return rows.mapInArrow(run, schema)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Among runs of equal length the first counts, then the one with the smaller
    period. ``exponent_milli`` is a thousand times length / period, rounded
    down. A document without runs has nulls for its longest one."""
    found = collapse_runs(docs.select(doc_id, text), text)
    ahead = lambda a, b: (a["length"] > b["length"]) | ((a["length"] == b["length"]) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])))
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(ahead(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(doc_id, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        doc_id,
        "n_runs",
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
