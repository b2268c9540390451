"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``MAX_ORDER`` bytes with
the counts of the bytes seen after them. A text is scored by the exact code
length its bytes would take under each tree: a byte is coded in the longest
context that the language knows, and where it was never seen there, an escape
is paid and the next shorter context tried. The shortest code wins.

The statistics are frozen after learning, so the code length of a byte
depends only on its context and can be tabulated. All languages share one set
of context nodes; the table has a row per node and byte with one code length
for each language, and scoring is two look-ups per byte.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.work import replacing, shipped

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ORDER = 3
#: Labelled documents per language that the model is fitted on, in expectation, drawn by a hash of the id.
SAMPLE_PER_LANGUAGE = 600
#: Contexts of two or more bytes need so many occurrences to get a node; rarer ones use their shorter suffix.
MIN_CONTEXT = 8
#: Code lengths are divided by this before they become a probability: neighbouring bytes are not independent evidence.
EVIDENCE = 8.0
UNDETERMINED = "und"
_BLOCK = 1 << 20


def _contexts(data: np.ndarray) -> np.ndarray:
    """For each byte, the byte with the three before it as one number; a text starts after zero bytes."""
    wide = np.concatenate([np.zeros(MAX_ORDER, np.uint32), data.astype(np.uint32)])
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def _folded(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, context with its byte, count), summed within a batch."""
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(_contexts(_folded(text)))
        for lang, found in by_lang.items():
            seen, counts = np.unique(np.concatenate(found), return_counts=True)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int64)), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "context", "n"])


class ContextTrees:
    """The frozen context trees of all languages as look-up tables."""

    def __init__(self, langs: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language its contexts of three bytes with the byte after them, and how often each occurred."""
        self.langs = langs
        seen = np.concatenate([c for c, _ in counts])
        times = np.concatenate([n for _, n in counts])
        # Nodes: the empty context, every single byte, and the longer contexts that are frequent enough.
        self.pair_node, pairs = self._nodes((seen >> 8) & 0xFFFF, times, 1 << 16, 257)
        pair_of = self.pair_node[(seen >> 8) & 0xFFFF]
        triple = ((seen >> 24) & 0xFF) * (len(pairs) + 1) + pair_of
        self.width = len(pairs) + 1
        self.triple_node, triples = self._nodes(np.where(pair_of > 0, triple, 0), times, 256 * self.width, 257 + len(pairs), skip=self.width)
        lengths = [self._code_lengths(*of, pairs, triples) for of in counts]
        self.table = np.stack(lengths, axis=-1).reshape(-1, len(langs))

    @staticmethod
    def _nodes(keys: np.ndarray, times: np.ndarray, size: int, first: int, skip: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers from 1 for the frequent keys, and these keys."""
        total = np.bincount(keys.astype(np.int64), weights=times, minlength=size)
        frequent = np.flatnonzero(total >= MIN_CONTEXT)
        # Keys whose shorter suffix has no node are multiples of the width and can't have one either.
        frequent = frequent[frequent % skip != 0] if skip > 1 else frequent
        numbers = np.zeros(size, np.int32)
        numbers[frequent] = np.arange(1, len(frequent) + 1)
        return numbers, frequent

    def _code_lengths(self, seen: np.ndarray, times: np.ndarray, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
        """Bits for each byte after each node: the empty context, 256 bytes, pairs, triples."""
        symbol = (seen & 0xFF).astype(np.int64)
        pair = self.pair_node[(seen >> 8) & 0xFFFF].astype(np.int64)
        triple = np.where(pair > 0, self.triple_node[((seen >> 24) & 0xFF) * self.width + pair], 0)
        empty = self._level(np.zeros_like(symbol), symbol, times, 1, np.full((1, 256), 1 / 256))
        single = self._level(((seen >> 8) & 0xFF).astype(np.int64), symbol, times, 256, np.repeat(empty, 256, axis=0))
        double = self._level(pair - 1, symbol, times, len(pairs), single[pairs & 0xFF])
        third = self._level(triple - 1, symbol, times, len(triples), double[triples % self.width - 1])
        return -np.log2(np.concatenate([empty, single, double, third])).astype(np.float32)

    @staticmethod
    def _level(node: np.ndarray, symbol: np.ndarray, times: np.ndarray, n: int, shorter: np.ndarray) -> np.ndarray:
        """Byte probabilities of ``n`` contexts of one order. Escape method C:
        a context with t occurrences and d different bytes escapes with d / (t + d),
        and the escaped mass is shared by the shorter context among unseen bytes."""
        inside = node >= 0
        count = np.bincount(node[inside] * 256 + symbol[inside], weights=times[inside], minlength=n * 256).reshape(n, 256)
        total, kinds = count.sum(axis=1, keepdims=True), (count > 0).sum(axis=1, keepdims=True)
        rest = np.where(count > 0, 0, shorter)
        share = rest / np.maximum(rest.sum(axis=1, keepdims=True), 1e-12)
        known = (count + kinds * share) / np.maximum(total + kinds, 1)
        return np.where(total > 0, np.maximum(known, 1e-12), shorter)

    def bits(self, text: str) -> np.ndarray:
        """The code length of a text in each language."""
        data = _folded(text)
        total = np.zeros(len(self.langs))
        for at in range(0, len(data), _BLOCK):
            part = _contexts(data[max(0, at - MAX_ORDER) : at + _BLOCK])[min(at, MAX_ORDER) :]
            pair = self.pair_node[(part >> 8) & 0xFFFF]
            triple = self.triple_node[(part >> 24) * np.uint32(self.width) + pair]
            n_pairs = self.width - 1
            node = np.where(triple > 0, 256 + n_pairs + triple, np.where(pair > 0, 256 + pair, 1 + ((part >> 8) & 0xFF)))
            row = node.astype(np.int64) * 256 + (part & 0xFF)
            total += self.table[row].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.langs or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.bits(text)
        chance = np.exp2((bits.min() - bits) / EVIDENCE)
        return self.langs[int(bits.argmin())], float(1 / chance.sum())


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Context trees learned from about ``sample`` whole documents of each language.

    Rows without text or language are ignored; without any labelled row the
    model knows no language. Only counts of byte contexts reach the driver,
    which the sample bounds."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id).cast("string"), F.lit("sample")).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, sample / n))).otherwise(share)
    drawn = rows.filter(F.col("draw") < (share * 2.0 - 1.0) * float(2**63))
    counts = drawn.select("lang", "text").mapInArrow(_count, "lang string, context bigint, n bigint")
    found = counts.groupBy("lang", "context").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    if not langs:
        return _nothing()
    of = [found[found["lang"] == name] for name in langs]
    return ContextTrees(langs, [(f["context"].to_numpy(np.int64), f["n"].to_numpy(np.float64)) for f in of])


def _nothing() -> ContextTrees:
    model = ContextTrees.__new__(ContextTrees)
    model.langs = []
    return model


def identify_languages(docs: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of its text.

    The whole text is scored. Null, empty and letterless texts are ``und``
    with score 0; otherwise the score is the predicted language's share of the
    evidence, from 1 / languages up to 1."""
    shared = shipped(docs.sparkSession, model)
    rows, others, schema = replacing(docs, text, "lang_pred string, score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared()
        for batch in batches:
            found = [trees.predict(t.as_py()) for t in batch.column(len(others))]
            columns = [*batch.columns[:-1], pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept out of learning: one part in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
