"""Splits and resampling are exact and independent of partitioning; the band
join finds exactly the brute-force nearest neighbours; SMOTE rows lie between
parent and neighbour. All inputs are made-up numbers."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.operators import sampling as S


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(11)
    rows = [(i, 1 if rnd.random() < 0.08 else 0, rnd.random(), rnd.gauss(0, 3), float(rnd.randint(0, 4))) for i in range(2500)]
    return spark.createDataFrame(rows, "id long, y int, f1 double, f2 double, f3 double")


def test_random_split_ignores_partitioning(labelled):
    a = {r["id"]: r["split"] for r in S.random_split(labelled, "id").collect()}
    b = {r["id"]: r["split"] for r in S.random_split(labelled.repartition(13), "id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) < 0.05


def test_stratified_split_quota(labelled):
    out = S.stratified_split(labelled, "id", "y", 0.8).toPandas()
    for _, g in out.groupby("y"):
        assert abs((g["split"] == "train").sum() - 0.8 * len(g)) <= 1
    again = S.stratified_split(labelled.repartition(3), "id", "y", 0.8).toPandas()
    assert dict(zip(out.id, out.split)) == dict(zip(again.id, again.split))


def test_contiguous_folds(spark):
    df = spark.range(3, 3 + 11).withColumnRenamed("id", "k")
    folds = [r["fold"] for r in S.contiguous_folds(df, "k", 3).orderBy("k").collect()]
    assert folds == [0] * 4 + [1] * 4 + [2] * 3


def test_undersample_exact(labelled):
    out = S.random_undersample(labelled, "id", "y", 0.75).toPandas()
    m = int((labelled.toPandas().y == 1).sum())
    assert (out.y == 1).sum() == m
    assert (out.y == 0).sum() == min(int((labelled.toPandas().y == 0).sum()), math.floor(m / 0.75))
    assert out.id.is_unique


def _brute(q, r, k, exclude_self=False):
    out = {}
    for qi, qv in q.items():
        ds = sorted(((float(np.sum((qv - rv) ** 2)), ri) for ri, rv in r.items() if not (exclude_self and ri == qi)))
        out[qi] = [ri for _, ri in ds[:k]]
    return out


def test_smote_rows(spark, labelled):
    feats = ["f1", "f2", "f3"]
    out = S.smote(labelled, "id", "y", feats, 0.25, 5, seed=1).toPandas()
    pdf = labelled.toPandas()
    m, big_m = int((pdf.y == 1).sum()), int((pdf.y == 0).sum())
    assert len(out) == max(0, math.floor(0.25 * big_m) - m)
    minority = pdf[pdf.y == 1].set_index("id")
    nn = _brute({i: minority.loc[i, feats].to_numpy(float) for i in minority.index},
                {i: minority.loc[i, feats].to_numpy(float) for i in minority.index}, 5, exclude_self=True)
    for _, r in out.iterrows():
        assert r.neighbour_row_id in nn[r.parent_row_id]
        a = minority.loc[r.parent_row_id, feats].to_numpy(float)
        b = minority.loc[r.neighbour_row_id, feats].to_numpy(float)
        assert 0.0 <= r.u <= 1.0
        assert np.allclose(r[feats].to_numpy(float), a + r.u * (b - a))
    again = S.smote(labelled.repartition(7), "id", "y", feats, 0.25, 5, seed=1).toPandas()
    key = ["parent_row_id", "neighbour_row_id", "u"]
    assert sorted(map(tuple, out[key].to_numpy())) == sorted(map(tuple, again[key].to_numpy()))


def test_stratified_hash_folds_balance_classes(labelled):
    out = S.hash_folds(labelled, "id", 5, seed=3, label="y").toPandas()
    for _, g in out.groupby("y"):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
