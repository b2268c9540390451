"""Perplexity under an interpolated modified Kneser-Ney trigram model.

The model is counted by Spark and kept as sorted arrays in files: the hashes
of all words, and the keys of all word pairs and triples, each with their
counts. The first word of a text is judged by the text's start alone. Every file covers a range of hashes or keys. Workers map the files into memory and
look words up by binary search, so a model larger than a worker's memory can
be used, and all workers of a machine share its pages.

The model folder must be on storage that is mounted on every machine, since
only files of a file system can be mapped.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.work import replacing, shipped, shuffles_freed, stored
from shipwise.session import fresh_dir

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Closes every text and stands before its first word. No word contains white space.
END = xxhash.xxh3_64_intdigest(b"\n")
#: Tokens that are looked up or counted together, which bounds the memory of a task.
CHUNK_TOKENS = 1_000_000
COUNT_TOKENS = 4_000_000


def _packed(values: np.ndarray) -> bytes:
    """A sorted or small-valued array: its size in bytes, then its differences, compressed byte plane by byte plane."""
    planes = np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _added(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order with the sums of their values (of one row each)."""
    together, amounts = np.concatenate(keys), np.concatenate(values, axis=-1)
    order = np.argsort(together, kind="stable")
    together, amounts = together[order], amounts[..., order]
    first = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]])) if len(together) else np.empty(0, np.int64)
    return together[first], np.add.reduceat(amounts, first, axis=-1) if len(first) else amounts


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Written aside and renamed, so that a task that runs twice leaves one whole file."""
    aside = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(aside, "wb") as file:
        np.save(file, values)
    os.replace(aside, f"{folder}/{name}.npy")


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


class Column:
    """One array of the model, in as many mapped files as it has ranges."""

    def __init__(self, folder: str, name: str, starts: np.ndarray):
        self.paths, self.starts = [f"{folder}/{name}-{i}.npy" for i in range(len(starts) - 1)], starts
        self.files: dict[int, np.ndarray] = {}

    def part(self, i: int) -> np.ndarray:
        if i not in self.files:
            self.files[i] = np.load(self.paths[i], mmap_mode="r")
        return self.files[i]

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values at sorted places."""
        cuts = np.searchsorted(places, self.starts)
        parts = [self.part(i)[places[a:b] - self.starts[i]] for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return np.concatenate(parts) if parts else np.empty(0, np.int64)

    def find(self, keys: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """The places of sorted keys, -1 for those that are missing. ``ranges``: the file each key belongs to."""
        found = np.full(len(keys), -1, np.int64)
        cuts = np.searchsorted(ranges, np.arange(len(self.paths) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and self.starts[i + 1] > self.starts[i]:
                there = self.part(i)
                at = np.minimum(np.searchsorted(there, keys[a:b]), len(there) - 1)
                found[a:b] = np.where(there[at] == keys[a:b], at + self.starts[i], -1)
        return found


@dataclass
class NgramModel:
    """Where the model's files are, and its totals."""

    folder: str
    parts: int
    word_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    #: Tokens before the words of each file.
    token_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    pair_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    triple_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    #: Discounts for counts of 1, 2 and more: of triples, of the words before a pair, and of those before a word.
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(3))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(3))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(3))
    #: How many words follow 1, 2 and more different words.
    continued: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @property
    def tokens(self) -> int:
        return int(self.token_starts[-1])

    @property
    def words(self) -> int:
        return int(self.word_starts[-1])

    def column(self, name: str) -> Column:
        columns = self.__dict__.setdefault("_columns", {})
        if name not in columns:
            starts = {"pair": self.pair_starts, "triple": self.triple_starts}.get(name.split("_")[0], self.word_starts)
            columns[name] = Column(self.folder, name, starts)
        return columns[name]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_columns"}

    def find_words(self, hashes: np.ndarray) -> np.ndarray:
        return self.column("word").find(hashes, _hash_range(hashes, self.parts))

    def pair_range(self, pairs: np.ndarray) -> np.ndarray:
        """The file for each of the sorted pairs: equal shares of the tokens,
        so that the pairs of a very frequent word spread over several files."""
        first, inverse = np.unique(pairs >> np.uint64(32), return_inverse=True)
        first = first.astype(np.int64)
        count, before = self.column("count").take(first).astype(np.float64), self.column("before").take(first)
        before = before + self.token_starts[np.searchsorted(self.word_starts, first, side="right") - 1]
        share = (pairs & np.uint64(0xFFFFFFFF)).astype(np.float64) / self.words
        place = before[inverse] + count[inverse] * share
        return np.minimum((place * (self.parts / self.tokens)).astype(np.int64), self.parts - 1)

    @property
    def word_bits(self) -> np.uint64:
        """A triple's key is the place of its first two words among all pairs, then so many bits for the third."""
        return np.uint64(self.words.bit_length())

    def triple_range(self, triples: np.ndarray) -> np.ndarray:
        """Triples are in the file with the number of their first pair's file."""
        return np.searchsorted(self.pair_starts, (triples >> self.word_bits).astype(np.int64), side="right") - 1

    def find_pairs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted places of the distinct known pairs of word ids, and for each pair its index there, or -1."""
        index = np.full(len(first), -1, np.int64)
        seen = np.flatnonzero((first >= 0) & (second >= 0))
        if not len(seen):
            return np.empty(0, np.int64), index
        keys, inverse = np.unique((first[seen].astype(np.uint64) << np.uint64(32)) | second[seen].astype(np.uint64), return_inverse=True)
        found = self.column("pair").find(keys, self.pair_range(keys))
        index[seen] = np.where(found >= 0, np.cumsum(found >= 0) - 1, -1)[inverse]
        return found[found >= 0], index

    def score(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of a stream but its first: count, unigram log10 with
        one added to every count, and log10 probability after the two tokens before."""
        hashes, inverse = np.unique(stream, return_inverse=True)
        ids = self.find_words(hashes)
        known = np.flatnonzero(ids >= 0)
        order = ids[known]
        count, follows, total = np.zeros(len(hashes)), np.zeros((3, len(hashes))), np.zeros(len(hashes))
        alone = np.full(len(hashes), 1 / (self.words + 1))
        if len(known):
            count[known], total[known] = self.column("count").take(order), self.column("total").take(order)
            for i in range(3):
                follows[i, known] = self.column(f"follow{i + 1}").take(order)
            continuations = np.zeros(len(hashes))
            continuations[known] = self.column("continuations").take(order)
            kept = continuations - _discount(continuations, self.word_discounts)
            pairs = self.pair_starts[-1]
            alone = kept / pairs + (self.continued @ self.word_discounts) / pairs * alone
        before, now = inverse[:-1], inverse[1:]
        chance = alone[now]
        places, pair = self.find_pairs(ids[before], ids[now])
        # The last entry stands for unknown pairs.
        different = np.append(self.column("pair_before").take(places), 0)[pair].astype(np.float64)
        shared = (self.pair_discounts @ follows)[before] / np.maximum(total[before], 1)
        chance = np.where(
            total[before] > 0, (different - _discount(different, self.pair_discounts)) / np.maximum(total[before], 1) + shared * chance, chance
        )

        # Where the two words before are a known pair of one text, the triple counts.
        at = np.flatnonzero((pair[:-1] >= 0) & (stream[1:-1] != np.uint64(END))) + 1
        if len(at):
            context, last = pair[at - 1], ids[now[at]]
            times = np.zeros(len(at))
            keys, inverse = np.unique((places[context[last >= 0]].astype(np.uint64) << self.word_bits) | last[last >= 0].astype(np.uint64), return_inverse=True)
            found = self.column("triple").find(keys, self.triple_range(keys))
            counts = np.zeros(len(keys))
            counts[found >= 0] = self.column("triple_count").take(found[found >= 0])
            times[last >= 0] = counts[inverse]
            occurs, left = self.column("pair_count").take(places)[context], self.column("pair_left").take(places)[context]
            chance[at] = (times - _discount(times, self.triple_discounts)) / occurs + left * chance[at]
        plain = np.log10((count[now] + 1) / (self.tokens + self.words + 1))
        return count[now], plain, np.log10(chance)


def _discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], discounts])[np.minimum(counts, 3).astype(np.int64)]


def _discounts(n: list[float]) -> np.ndarray:
    """Modified Kneser-Ney discounts from how many n-grams occur 1, 2, 3 and 4
    times. Where a small corpus lacks one of these, the discount is 0.75."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] and n[k] and share else 0.75 for k in (1, 2, 3)]
    return np.clip(found, 0.05, [0.95, 1.95, 2.95])


def _hash_range(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _streams(texts: pa.Array, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts as token hashes, with the lengths of the texts. Each run starts with an end token."""
    run, lengths, size = [np.array([END], np.uint64)], [], 0
    for text in texts:
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        run += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), run[0]]
        lengths.append(len(words) + 1)
        size += lengths[-1]
        if size >= most:
            yield np.concatenate(run), np.array(lengths)
            run, lengths, size = run[:1], [], 0
    if lengths:
        yield np.concatenate(run), np.array(lengths)


def _by_range(keys: np.ndarray, counts: np.ndarray, range_of) -> list[tuple[int, bytes, bytes]]:
    """Sorted keys with their counts, one row for each range of keys."""
    if not len(keys):
        return []
    ranges = range_of(keys)
    at = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))
    return [(int(ranges[a]), _packed(keys[a:b]), _packed(counts[a:b].astype(np.uint32))) for a, b in zip(at, [*at[1:], len(keys)])]


def _counted(keys_of, range_of):
    """A task that sums equal keys before anything is shuffled, one row for each range of keys."""

    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = _by_range(*np.unique(np.concatenate(held), return_counts=True), range_of)
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for stream, _ in _streams(batch.column(0), CHUNK_TOKENS):
                held.append(keys_of(stream))
                size += len(held[-1])
                if size >= COUNT_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return run


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _added([_unpacked(x, np.uint64) for x in rows["keys"]], [_unpacked(x, np.uint32).astype(np.uint64) for x in rows["counts"]])


def _write_words(folder: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        words, counts = _merged(rows)
        _save(folder, f"word-{part}", words)
        _save(folder, f"count-{part}", _narrow(counts))
        _save(folder, f"before-{part}", np.cumsum(counts).astype(np.int64) - counts.astype(np.int64))
        return pd.DataFrame({"part": [part], "words": [len(words)], "tokens": [int(counts.sum())]})

    return run


def _write_pairs(folder: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        pairs, counts = _merged(rows)
        _save(folder, f"pair-{part}", pairs)
        _save(folder, f"pair_count-{part}", _narrow(counts))
        return pd.DataFrame({"part": [part], "pairs": [len(pairs)]})

    return run


def _summary(part: int, counts: np.ndarray) -> tuple[int, bytes, bytes]:
    return -1, np.array([part, len(counts), *((counts == k).sum() for k in (1, 2, 3, 4))], np.uint64).tobytes(), b""


def _write_triples(model: NgramModel):
    """Writes a range of triples; returns for the pairs that end them, by their places, how many different words come before, and a summary as part -1."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        triples, counts = _merged(rows)
        _save(model.folder, f"triple-{part}", triples)
        _save(model.folder, f"triple_count-{part}", _narrow(counts))
        first = model.column("pair").part(part)[(triples >> model.word_bits).astype(np.int64) - model.pair_starts[part]]
        last = triples & ((np.uint64(1) << model.word_bits) - np.uint64(1))
        pairs, different = np.unique((first << np.uint64(32)) | last, return_counts=True)
        # Places lie closer together than keys, and so take half the space.
        places = model.column("pair").find(pairs, model.pair_range(pairs)).astype(np.uint64)
        found = _by_range(places, different, lambda places: np.searchsorted(model.pair_starts, places.astype(np.int64), side="right") - 1)
        return pd.DataFrame([*found, _summary(part, counts)], columns=["part", "keys", "counts"])

    return run


def _write_pair_statistics(model: NgramModel):
    """Writes what a range of pairs has from its triples; returns what it adds to the words' statistics, and a summary as part -1."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part, end = int(rows["part"].iloc[0]), int(model.find_words(np.array([END], np.uint64))[0])
        pairs, occurs = model.column("pair").part(part), model.column("pair_count").part(part)
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Nothing comes before the start of a text: its pairs keep their own counts.
        counts = np.where(first == end, occurs, 0).astype(np.uint32)
        for keys, different in zip(rows["keys"], rows["counts"]):
            counts[_unpacked(keys, np.uint64).astype(np.int64) - model.pair_starts[part]] += _unpacked(different, np.uint32)
        _save(model.folder, f"pair_before-{part}", _narrow(counts))
        left = np.zeros(len(pairs))
        if model.triple_starts[part + 1] > model.triple_starts[part]:
            place = (model.column("triple").part(part) >> model.word_bits).astype(np.int64) - model.pair_starts[part]
            left = np.bincount(place, _discount(model.column("triple_count").part(part), model.triple_discounts), len(pairs)) / occurs
        _save(model.folder, f"pair_left-{part}", left.astype(np.float32))

        none = np.zeros(len(pairs), np.uint64)
        follows = np.stack([counts == 1, counts == 2, counts > 2, counts, none]).astype(np.uint64)
        continues = np.stack([none, none, none, none, none + np.uint64(1)])
        words, sums = _added([first, second], [follows, continues])
        cuts = np.searchsorted(words, model.word_starts)
        found = [
            (i, _packed(words[a:b].astype(np.uint64)), _packed(sums[:, a:b].ravel())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
        ]
        return pd.DataFrame([*found, _summary(part, counts)], columns=["part", "keys", "counts"])

    return run


def _write_statistics(folder: str, word_starts: np.ndarray):
    names = ("follow1", "follow2", "follow3", "total", "continuations")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        sums = np.zeros((len(names), int(word_starts[part + 1] - word_starts[part])), np.uint64)
        for keys, counts in zip(rows["keys"], rows["counts"]):
            at = _unpacked(keys, np.uint64).astype(np.int64) - word_starts[part]
            sums[:, at] += _unpacked(counts, np.uint64).reshape(len(names), -1)
        for name, values in zip(names, sums):
            _save(folder, f"{name}-{part}", _narrow(values))
        before = sums[-1]
        return pd.DataFrame([[part, *(int((before == k).sum()) for k in (1, 2, 3, 4)), int((before > 2).sum())]], columns=["part", "n1", "n2", "n3", "n4", "more"])

    return run


def _summaries(statistics: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each file starts, and the discounts."""
    found = [np.frombuffer(r["keys"], np.uint64).astype(np.int64) for r in statistics.filter("part = -1").collect()]
    return _starts({int(s[0]): int(s[1]) for s in found}, parts), _discounts(list(np.sum([s[2:] for s in found] or [np.zeros(4)], axis=0).astype(float)))


def _starts(sizes: dict[int, int], parts: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(parts)])]).astype(np.int64)


def _mounted(folder: str) -> str:
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{folder}: the model's files are mapped into memory, so its folder must be mounted on every machine")
    os.makedirs(place.path, exist_ok=True)
    return place.path


def learn_ngrams(docs: DataFrame, text: str = "text", folder: str | None = None, parts: int | None = None) -> NgramModel:
    """Counts all whole texts of ``docs`` into a model in ``folder``.

    Words are separated by ASCII white space, A-Z count as a-z; an end token
    closes each text. A null text is empty. ``parts`` files hold each array,
    by default as many as the session has shuffle partitions. The driver only
    receives totals of each file."""
    spark = docs.sparkSession
    folder = _mounted(folder or fresh_dir(spark, "llm/ngrams"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = NgramModel(folder, parts)
    texts = docs.select(F.col(text).cast("string"))
    fields = "part int, keys binary, counts binary"

    counted = texts.mapInArrow(_counted(lambda stream: stream[1:], lambda keys: _hash_range(keys, parts)), fields)
    with shuffles_freed(spark):
        words = counted.groupBy("part").applyInPandas(_write_words(folder), "part int, words bigint, tokens bigint").collect()
    if not words:
        return model
    model.word_starts = _starts({r["part"]: r["words"] for r in words}, parts)
    model.token_starts = _starts({r["part"]: r["tokens"] for r in words}, parts)

    def pairs(stream: np.ndarray) -> np.ndarray:
        hashes, inverse = np.unique(stream, return_inverse=True)
        ids = model.find_words(hashes).astype(np.uint64)[inverse]
        return (ids[:-1] << np.uint64(32)) | ids[1:]

    counted = texts.mapInArrow(_counted(pairs, model.pair_range), fields)
    with shuffles_freed(spark):
        written = counted.groupBy("part").applyInPandas(_write_pairs(folder), "part int, pairs bigint").collect()
    model.pair_starts = _starts({r["part"]: r["pairs"] for r in written}, parts)
    if int(model.pair_starts[-1]).bit_length() + int(model.word_bits) > 64:
        raise ValueError("too many different words and pairs for keys of 64 bits")

    def triples(stream: np.ndarray) -> np.ndarray:
        hashes, inverse = np.unique(stream, return_inverse=True)
        ids = model.find_words(hashes)[inverse]
        places, pair = model.find_pairs(ids[:-1], ids[1:])
        inner = stream[1:-1] != np.uint64(END)
        return (places[pair[:-1][inner]].astype(np.uint64) << model.word_bits) | ids[2:][inner].astype(np.uint64)

    counted = texts.mapInArrow(_counted(triples, model.triple_range), fields)
    before = stored(counted.groupBy("part").applyInPandas(_write_triples(model), fields), "pair-statistics")
    model.triple_starts, model.triple_discounts = _summaries(before, parts)
    # Every file of pairs has its turn, also one whose pairs end no triple.
    none = _packed(np.empty(0, np.uint64))
    every = spark.createDataFrame([(r["part"], none, none) for r in written], fields)
    found = before.filter("part >= 0").unionByName(every).groupBy("part")
    statistics = stored(found.applyInPandas(_write_pair_statistics(model), fields), "word-statistics")
    model.pair_discounts = _summaries(statistics, parts)[1]
    found = statistics.filter("part >= 0").groupBy("part")
    with shuffles_freed(spark):
        found = found.applyInPandas(_write_statistics(folder, model.word_starts), "part int, n1 bigint, n2 bigint, n3 bigint, n4 bigint, more bigint")
        n = np.array([r[1:] for r in found.collect()], float).sum(axis=0)
    model.word_discounts, model.continued = _discounts(list(n[:4])), np.array([n[0], n[1], n[4]])
    return model


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``docs`` with scores in place of its text: ``n_tokens`` with the end
    token, ``n_known`` of them known, the model's ``train_tokens``,
    ``base_score`` (log10 under word counts with one added) and ``score``
    (log10 under the model). A null text is empty. Perplexity is
    10 ** (-score / n_tokens)."""
    new = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    rows, others, schema = replacing(docs, text, new)
    models = shipped(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for stream, lengths in _streams(batch.column(len(others)), CHUNK_TOKENS):
                count, plain, chance = models().score(stream)
                at = np.cumsum(lengths) - lengths
                known = np.add.reduceat((count > 0).astype(np.int64), at)
                found.append((lengths, known, np.add.reduceat(plain, at), np.add.reduceat(chance, at)))
            lengths, known, plain, chance = map(np.concatenate, zip(*found)) if found else [np.empty(0)] * 4
            total = np.full(len(lengths), models().tokens)
            columns = [*(pa.array(x, pa.int64()) for x in (lengths, known, total)), *(pa.array(x, pa.float64()) for x in (plain, chance))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return rows.mapInArrow(run, schema)
