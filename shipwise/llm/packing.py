"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, pieces, and attention cost (the sum
of the squared piece lengths). Pieces are placed from the longest to the
shortest; each goes to the sequence that still has room in every capacity and
whose room matches the piece best.

Pieces of equal length are alike, and so are sequences with equal room left.
The choice is therefore made once for whole runs of them: the planner sees
only how many pieces of each length there are, at most one number per length,
and its plan says which ranks of which length go to which sequences. The
pieces themselves stay on the executors and find their places by their rank.
"""

from __future__ import annotations

import re
import struct
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipwise.llm.work import shipped, stored

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Word encodings a worker remembers before it starts afresh.
CACHED_WORDS = 600_000
#: Groups that pieces are ranked in, per length; about 100,000 pieces each keeps a task small.
PIECES_PER_GROUP = 100_000


# Byte-level BPE writes each byte as a printable character: itself where it is one, else the next from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_SYMBOLS[ord(" ")])


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold. None sets no bound beyond the tokens."""

    tokens: int = 1024
    pieces: int | None = None
    attention: int | None = None
    #: "dot": largest weighted dot product of piece and room; "norm": smallest norm of the room left.
    rule: str = "norm"
    #: What tokens, pieces and attention cost count in the choice.
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Byte-level BPE never merges across the start of a space that follows
    another character, so a text's ids are those of its words in order."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.source = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.words = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
        # Texts with other white space, or with the string of a special token, are encoded as a whole.
        self.other_space = re.compile(r"[^\S \n]|[\x1c-\x1f\x85]").search
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __reduce__(self):
        return WordEncoder, (self.source,)

    def _encoded(self, text: str) -> bytes:
        if text.isalpha() or (text[:1] == " " and text[1:].isalpha()):  # one word: only the merges are left to do
            symbols = text.replace(" ", _SPACE) if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = [token.id for token in self.merges.tokenize(symbols)]
            return struct.pack(f"<{len(ids)}I", *ids)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        # A full stop or comma after a letter is a token of its own.
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
            ids = self._known(word[:-1]) + self._known(word[-1])
        else:
            ids = self._encoded(word)
        self.known[word] = ids
        return ids

    def _known(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encoded(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.other_space(text) or any(token in text for token in self.special):
            return self._encoded(text)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known.get
        return b"".join([known(w) or self._word(w) for w in self.words(text)])


def _cut(encoders, end_id: int, most: int, keep_ids: bool):
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoders()
        for batch in batches:
            source, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                n = len(data) // 4
                cuts = [0, *range(n % most or most, n + 1, most)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = data[4 * a : 4 * b]
                    source.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def cut_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, most: int, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Each document's tokens, closed by ``end_id``, in pieces of at most ``most``.

    Only a document's first piece may be shorter than ``most``. A null text is
    empty and gives one piece, the end token."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string"))
    fields = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    # The encoder lives as long as the worker process, and so do the words it remembers.
    encoders = shipped(docs.sparkSession, WordEncoder(tokenizer_json))
    return rows.mapInArrow(_cut(encoders, end_id, most, keep_ids), fields + ", ids array<int>" * keep_ids)


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Every entry (length, first, last, sequence, offset) puts the pieces of
    that length with ranks ``first`` to ``last`` into as many sequences from
    ``sequence`` on, each at ``offset``."""
    full = np.array(
        [capacity.tokens, capacity.pieces or capacity.tokens, capacity.attention or capacity.tokens**2], np.float64
    )
    weights = np.array(capacity.weights)
    # Sequences with equal room: their room, and runs (first sequence, how many) of them.
    rooms: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        piece = np.array([length, 1, length * length], np.float64)
        if (piece > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence")
        placed, left = 0, counts[length]
        while left:
            states = np.array(list(rooms), np.float64).reshape(-1, 3)
            fits = np.flatnonzero((states >= piece).all(axis=1))
            if len(fits):
                room = states[fits] / full
                if capacity.rule == "dot":
                    score = -(room * (piece / full) * weights).sum(axis=1)
                else:
                    score = ((room - piece / full) ** 2 * weights).sum(axis=1)
                state = tuple(int(x) for x in states[fits[int(score.argmin())]])
                first, n = rooms[state].pop()
                if not rooms[state]:
                    del rooms[state]
            else:
                # Open as many sequences as pieces of this length need when they fill them alone.
                alone = int(min(full // piece))
                state, first, n = tuple(int(x) for x in full), opened, -(-left // alone)
                opened += n
            used = min(n, left)
            if used < n:
                rooms.setdefault(state, []).append((first + used, n - used))
            plan.append((length, placed, placed + used - 1, first, capacity.tokens - state[0]))
            rest = tuple(int(a - b) for a, b in zip(state, piece))
            if min(rest) > 0:
                rooms.setdefault(rest, []).append((first, used))
            placed, left = placed + used, left - used
    return plan


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with id, piece and length. Sequences are
    filled from offset 0 without gaps; no piece is dropped or cut. Rows that
    repeat an id and piece are packed each."""
    columns = pieces.columns
    total = pieces.count()
    groups = max(1, -(-total // PIECES_PER_GROUP))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    sizes = stored(sizes.withColumn("before", before), "length-groups")
    counts = {r["length"]: r["total"] for r in sizes.groupBy("length").agg(F.sum("n").alias("total")).collect()}

    fields = "plan_length bigint, first bigint, last bigint, sequence bigint, offset bigint"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), fields))
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "piece"))
    ranked = grouped.withColumn("in_group", rank).join(sizes.drop("n"), ["length", "group"]).withColumn("rank", F.col("in_group") + F.col("before") - 1)
    placed = ranked.join(plan, (F.col("length") == F.col("plan_length")) & F.col("rank").between(F.col("first"), F.col("last")))
    return placed.select(*columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer's JSON file, which the tasks get along with their work."""
    with open(path, encoding="utf-8") as file:
        return file.read()
