"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v]
    if isinstance(v, (list, tuple, dict)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, duck_pdf: pd.DataFrame, key: list[str] | None, tol: float = 1e-9) -> None:
    """Same columns, same row count and, matched on ``key``, the same values."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(duck_pdf.columns), (columns, list(duck_pdf.columns))
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_pdf, columns)
    assert len(got) == len(want), (len(got), len(want))
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def sort_key(r):
        return tuple((v is None, str(v)) for v in (r[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _same(a, b, tol), (c, g, w)
