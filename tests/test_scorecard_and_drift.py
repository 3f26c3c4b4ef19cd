"""Scorecard development and column drift."""

import math
from collections import Counter

import numpy as np
import pytest

from lendscope.models.points import Bin, develop_scorecard, merge_bins
from lendscope.operators.drift import population_stability
from lendscope.plans import profiling, training

FEATURES = ["a", "b", "constant", "empty"]


@pytest.fixture(scope="module")
def borrowers(spark):
    """Made-up borrowers: default rises with a, is highest in the middle of b, and has nothing to do with the rest."""
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 6, 4000), rng.normal(size=4000).round(3)
    y = rng.random(4000) < 0.05 + 0.08 * a + 0.2 * (np.abs(b) < 0.5)
    rows = [(i, int(y[i]), None if i % 11 == 0 else float(a[i]), float(b[i]), 1.0, None) for i in range(4000)]
    return spark.createDataFrame(rows, "id long, y int, a double, b double, constant double, empty double").cache()


def test_scorecard_without_defaults(borrowers):
    card = develop_scorecard(borrowers, borrowers.where("y = 0"), FEATURES, "y").collect()
    assert {r["points"] for r in card} == {75.0}
    assert len(develop_scorecard(borrowers.limit(0), borrowers.limit(0), FEATURES, "y").collect()) == 8


def test_merging_joins_equal_rates_first():
    merged = merge_bins([Bin(1.0, 100, 10), Bin(2.0, 200, 20), Bin(3.0, 100, 50), Bin(4.0, 100, 51), Bin(None, 100, 95)], 8)
    assert [(b.upper, b.rows) for b in merged] == [(2.0, 300), (4.0, 200), (None, 100)]
    assert len(merge_bins([Bin(float(i), 1000, 100 * i) for i in range(9)], 4)) == 4


def test_trained_scorecard_is_saved(spark, small_dir):
    card = training.scorecard_training(spark, small_dir)
    assert card.count() == card.select("feature", "bin").distinct().count() and card.inputFiles()


def test_drift_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(4)

    def table(n, shift):
        return [(float(rng.integers(0, 5)) if i % 9 else None, float(rng.normal() + shift), rng.choice(["x", "y", "X", ""] if shift else ["x", "y"]).item() if i % 7 else None) for i in range(n)]

    sides = table(700, 0), table(300, 0.5)
    frames = [spark.createDataFrame(rows, "few double, many double, text string") for rows in sides]
    want = []
    for i, name in enumerate(["few", "many", "text"]):
        columns = [[row[i] for row in rows] for rows in sides]
        known = sorted(v for v in columns[0] if v is not None)
        cuts = [] if i == 2 else [min(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)]
        groups = [Counter(v if v is None or i == 2 else sum(cut < v for cut in cuts) for v in column) for column in columns]
        shares = {g: [max(0.0001, c[g] / c.total()) for c in groups] for g in set().union(*groups)}
        want.append((name, sum((q - p) * math.log(q / p) for p, q in shares.values()), *(c[None] / c.total() for c in groups)))
    found = sorted(tuple(r) for r in population_stability(*frames, ["few", "many", "text"]).collect())
    assert [r[0] for r in found] == [r[0] for r in want]
    assert all(a == pytest.approx(b) for x, y in zip(found, want) for a, b in zip(x[1:], y[1:]))
    assert {r["psi"] for r in population_stability(frames[0], frames[0], ["few", "many", "text"]).collect()} == {0.0}


def test_home_loan_drift_has_every_shared_column(spark, small_dir):
    assert profiling.home_loan_drift(spark, small_dir).count() == 22
