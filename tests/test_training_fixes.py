"""Model fits that once depended on narrow ranges, scales or partition counts."""

import threading

import numpy as np
import pytest
from lendscope.operators.sampling import random_split
from lendscope.plans import modelling
from lendscope.plans.modelling import draw_settings, randomized_search


def test_search_ranks_distinct_settings(spark, small_dir):
    assert len({tuple(s.values()) for s in draw_settings(20)}) == 20
    rows = randomized_search(spark, small_dir, n_settings=4, folds=2).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    means = [r["auc_mean"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert means == sorted(means, reverse=True) and all(0 <= m <= 1 for m in means)


def test_folds_are_compared_at_the_same_time(spark, tmp_path, monkeypatch):
    spark.range(60).selectExpr("id AS row_id", "int(id % 2) AS SeriousDlqin2yrs").write.parquet(str(tmp_path / "credit_history.parquet"))
    all_here = threading.Barrier(3, timeout=60)

    def scores(name, train, valid):
        all_here.wait()  # an error unless all three folds get here
        return valid.selectExpr("label", "label AS score")

    monkeypatch.setattr(modelling, "_prepared", lambda fit_rows, other: (fit_rows, other))
    monkeypatch.setattr(modelling, "_classifier_scores", scores)
    assert [row["auc_mean"] for row in modelling.cross_validated_comparison(spark, str(tmp_path)).collect()] == [1.0] * 5
