"""Test-table folders and order-insensitive comparison of rows.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(x, y) -> bool:
    """Equal after normalising, or floats equal to nine significant digits (two
    engines may round a power or a long sum differently in the last bit)."""
    if x == y:
        return True
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(u, v) for u, v in zip(x, y))
    return False


def assert_same_rows(got, expected, label=""):
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"{label}: {len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{label}: first differing row\n got      {x}\n expected {y}"
