"""Hard negatives against a brute-force search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, id string, block int, hash string"


def score(a, b):
    return sum(x * y for x, y in zip(a, b, strict=False))


def brute_force(rows, positives, negatives, share):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    out = set()
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in usable)
        for minus, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            close = [r for r in ranked if r[2] != label and share[0] * -minus <= 100 * -r[0] <= share[1] * -minus]
            out |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(close[:negatives], 1)}
    return out


def found(spark, rows, **kwargs):
    table = spark.createDataFrame([(*r, "x", 3, "y") for r in rows], SCHEMA)
    result = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, **kwargs).collect()
    assert len(result) == len({tuple(r) for r in result})
    return {tuple(r) for r in result}


@pytest.fixture
def rows():
    chosen = random.Random(3)
    centres = [[chosen.randint(-20, 20) for _ in range(19)] for _ in range(4)]
    # Small whole numbers, so that many scores tie.
    clustered = [(i, chosen.randrange(3), [float(x + chosen.randint(-3, 3)) for x in centres[i % 4]]) for i in range(400)]
    odd = [(1000, 1, None), (1001, None, [1.0] * 19), (None, 1, [9.0] * 19), (1010, 1, [math.nan] * 19), (1020, 1, [None] * 19), (1030, 2, []), (1040, 2, [50.0, 2.0]), (1050, 2, [0.0] * 19), (1060, 77, [3.0] * 19)]
    return clustered + odd


@pytest.mark.parametrize("block_rows", [50, 4096])
def test_equals_brute_force(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "MIN_BLOCK_ROWS", block_rows)
    want = brute_force(rows, 5, 10, (30, 90))
    assert len(want) > 500
    assert found(spark, rows) == want
    assert found(spark, rows, positives=2, negatives=3, share=(50, 120)) == brute_force(rows, 2, 3, (50, 120))


def test_repeated_rows_and_empty_tables(spark, rows):
    assert found(spark, rows[:0]) == set()
    assert found(spark, rows[:1]) == set()
    repeated = spark.createDataFrame([(*r, "x", 3, "y") for r in [*rows[:60], rows[0]]], SCHEMA)
    again = {tuple(r) for r in hn.hard_negatives(repeated, F.col("vec_id") % 10 == 0).where("anchor_id = 0").collect()}
    assert again == {r for r in found(spark, rows[:60]) if r[0] == 0}


def test_bounds_hold_and_rule_rows_out():
    random_numbers = np.random.default_rng(1)
    # Smooth vectors: neighbouring components are alike, as in slowly changing signals.
    rows = np.cumsum(random_numbers.normal(size=(3000, 64)), axis=1)
    for segments in hn.SEGMENTS:
        means, deviations = hn.summaries(rows, segments)
        middle, spread = means[:50] @ means.T, deviations[:50] @ deviations.T
        assert (np.abs(rows[:50] @ rows.T - middle) <= spread).all()
    levels = [hn.summaries(rows, s) for s in hn.SEGMENTS]
    everything = np.ones((50, len(rows)), bool)
    unlimited = np.full(50, -np.inf), np.full(50, np.inf)
    left = hn.possible_rows(rows[:50], levels, everything, unlimited, unlimited, 5)
    assert left.mean() < 0.05
