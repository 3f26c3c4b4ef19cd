"""Exact percentiles, row numbers, running totals and top-k against brute force,
including forced sketch misses, ties and repeated values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators.quantiles import order_statistics, percentiles
from lendscope.operators.ranking import top_k_per_group, with_row_number, with_running_total


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        a = rnd.lognormvariate(8, 2)
        b = float(rnd.choice([0, 0, 0, 1, 2, 96, 98]))  # heavy ties
        c = None if i % 5 == 0 else rnd.gauss(0, 1)
        rows.append((i, a, b, c))
    return spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(5)


PROBS = [0.0, 0.001, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0]


@pytest.mark.parametrize("accuracy", [20_000, 30])
def test_percentiles_match_numpy(values, accuracy):
    got = percentiles(values, ["a", "b", "c"], PROBS, accuracy=accuracy)
    pdf = values.toPandas()
    for c in ["a", "b", "c"]:
        x = pdf[c].dropna().to_numpy()
        assert np.allclose(got[c], np.percentile(x, [p * 100 for p in PROBS]), rtol=1e-12, atol=1e-12)


def test_ranks_with_a_coarse_sketch(values):
    pdf = values.toPandas()
    x = np.sort(pdf["a"].to_numpy())
    ranks = [0, 17, 1500, 2999]
    got = order_statistics(values, {"a": ranks}, {"a": len(x)}, accuracy=10)
    assert [got[("a", r)] for r in ranks] == [x[r] for r in ranks]


def test_rank_next_to_a_value_that_repeats(spark):
    df = spark.createDataFrame([(max(0.0, i - 999.0),) for i in range(2000)], "v double")
    for accuracy in (10, 20_000):
        assert order_statistics(df, {"v": [999, 1000]}, {"v": 2000}, accuracy=accuracy) == {("v", 999): 0.0, ("v", 1000): 1.0}
    assert percentiles(df, ["v"], [0.5]) == {"v": [0.5]}


def test_empty_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert percentiles(df, ["v"], [0.5]) == {"v": [None]}


def test_row_number_is_a_dense_order(values):
    out = with_row_number(values, ["a", "id"], "rn", partitions=7).select("id", "a", "rn").toPandas()
    expected = out.sort_values(["a", "id"]).reset_index(drop=True)
    assert list(expected["rn"]) == list(range(1, len(out) + 1))


def test_running_total(spark):
    rows = [(float(i), i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "s double, v long")
    out = with_running_total(df, "s", "v", "before", partitions=6).toPandas().sort_values("s")
    assert list(out["before"]) == list(np.concatenate([[0], np.cumsum(out["v"].to_numpy())[:-1]]))


def test_top_k_per_group(spark):
    rnd = random.Random(3)
    rows = [(g, f"v{i}", rnd.randint(1, 20)) for g in ("x", "y") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v string, n long")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("v").asc()], 10).toPandas()
    for g in ("x", "y"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        have = got[got.g == g].sort_values("rank")
        assert list(have["v"]) == [r[1] for r in want]
        assert list(have["rank"]) == list(range(1, 11))
