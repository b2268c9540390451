"""Joins that stay balanced when a few keys hold a large share of the rows.

A key holding a third of one side would put a third of that side into one
task of a shuffle join. When the other side has one row per key, the rows of
such hot keys can instead meet a broadcast copy of their (few) partner rows,
while all other keys take the regular shuffle join. Hot keys are found from
per-key row counts the caller already has, so no extra pass over the big side
is needed, and at most ``MAX_HOT_KEYS`` keys are ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this many rows and at least a
# 1/MAX_HOT_KEYS share of all rows, so there are never more than
# MAX_HOT_KEYS hot keys and their partner rows are a bounded broadcast.
HOT_KEY_MIN_ROWS = 1_000_000
MAX_HOT_KEYS = 1_000


def hot_keys(sizes: DataFrame, key: str, size_col: str) -> list:
    """Keys whose row count in ``sizes`` (one row per key) makes them hot."""
    total = sizes.agg(F.sum(size_col).alias("t")).collect()[0]["t"] or 0
    threshold = max(HOT_KEY_MIN_ROWS, total / MAX_HOT_KEYS)
    rows = sizes.filter(F.col(size_col) >= threshold).select(key).limit(MAX_HOT_KEYS).collect()
    return [r[key] for r in rows]


def join_hot_keys_apart(big: DataFrame, small: DataFrame, key: str, how: str, hot: list) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner/left, where
    ``small`` has one row per key and ``hot`` lists keys concentrated in
    ``big``. Rows of hot keys join a broadcast of their partner rows; the
    rest take a shuffle join. Same result as the plain join."""
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    cold_part = big.filter(~is_hot | F.col(key).isNull()).join(small.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
