"""Custom learners and preprocessing stages against small NumPy calculations,
quality above a constant predictor, and save/load round trips. Inputs are
made-up numbers."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def synthetic(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(1500):
        a, b = rnd.gauss(0, 1), rnd.expovariate(0.5)
        y = 1 if a + 0.5 * b + rnd.gauss(0, 0.7) > 1.5 else 0
        rows.append((i, y, a, b, rnd.choice(["x", "y", "z", None])))
    return spark.createDataFrame(rows, "id long, y int, a double, b double, t string")


def _vector(df):
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df).withColumn("label", F.col("y").cast("double"))


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x, lam):
    return -len(x) / 2 * math.log(_yj(x, lam).var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_scoring_rejects_unknown_model_before_reading(spark):
    from lendscope.plans.training import home_loan_scoring

    with pytest.raises(ValueError):
        home_loan_scoring(spark, "/nonexistent/folder", "LGBM")
