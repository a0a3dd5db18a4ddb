"""Bag comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0",)
    if isinstance(v, (date, datetime)):
        return ("d", v.isoformat())
    return ("v", str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(got: Iterable, want: Iterable, label: str = "") -> None:
    g = sorted((tuple(r) for r in got), key=_key)
    w = sorted((tuple(r) for r in want), key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{label}: row width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"{label}: row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]
