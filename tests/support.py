"""Helpers shared by the tests: sessions, table folders and result comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import numpy as np
import pandas as pd


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v, digits: int):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # pandas turns integer columns with NULLs into floats: compare whole
        # numbers as integers on both sides.
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, digits)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _key(row) -> tuple:
    """Sort key: exact values first, numbers (rounded) last, NULLs lowest."""
    def part(v, numeric: bool):
        if v is None:
            return (0, 0.0, "")
        if _is_number(v):
            return (1, round(float(v), 4), "") if numeric else (1, 0.0, "")
        return (2, 0.0, "") if numeric else (2, 0.0, repr(v))

    return tuple(part(v, False) for v in row) + tuple(part(v, True) for v in row)


def _close(a, b, tol: float) -> bool:
    if _is_number(a) and _is_number(b):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Differences between two results compared as multisets of rows.

    Floats are compared with a relative and absolute tolerance, timestamps as
    UTC instants; returns a list of readable problems (empty when equal)."""
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
    common = [c for c in expected.columns if c in got.columns]
    a = sorted(rows_of(got, common, 15), key=_key)
    b = sorted(rows_of(expected, common, 15), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}")
    return problems
