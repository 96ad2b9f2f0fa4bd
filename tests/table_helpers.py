"""Test tables and comparison of row sets."""

import math
import os
from collections import Counter

import pytest

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one table set under TEST_DATA_DIR; skips when that set is not there."""
    path = f"{DATA_ROOT}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {DATA_ROOT}")
    return path


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def as_bag(rows, columns):
    """Multiset of rows projected on ``columns``, NaN and nesting normalised."""
    bag = Counter()
    for row in rows:
        d = row.asDict() if hasattr(row, "asDict") else row
        bag[tuple(_norm(d[c]) for c in columns)] += 1
    return bag


def assert_same(actual_rows, expected_rows, columns):
    got, want = as_bag(actual_rows, columns), as_bag(expected_rows, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
