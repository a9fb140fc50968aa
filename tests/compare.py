"""Row-set comparison between Spark results and SQL results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value), value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", float(value), Decimal(value))
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, (dt.date, dt.datetime)):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", value)


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        elif isinstance(v, Decimal):
            key.append((1, f"{float(v):.12g}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (Decimal, int)) and not isinstance(a, bool):
        return Decimal(a) == Decimal(b)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, *, ordered: bool = False, rel: float = 1e-9) -> None:
    """Multiset (or ordered) equality; decimals exact, doubles within ``rel``."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _same(x, y, rel), f"row {i} column {j}: {x!r} != {y!r}\n  {a}\n  {e}"
