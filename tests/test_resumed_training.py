"""The default-probability training job goes on from its finished stages after a failure."""

import pytest

from lendscope.operators.sampling import random_split
from lendscope.plans import modelling, training
from lendscope.sources import read_table


def test_training_goes_on_from_finished_stages(spark, small_dir, tmp_path, monkeypatch):
    def result(*args, **kwargs):
        return spark.createDataFrame([(1,)], "settings int")

    def breaks_off(*args, **kwargs):
        raise RuntimeError("lost")

    # The two long stages are stood in for; the others run as they are.
    monkeypatch.setattr(modelling, "cross_validated_comparison", result)
    monkeypatch.setattr(modelling, "randomized_search", breaks_off)
    with pytest.raises(RuntimeError, match="lost"):
        training.default_model_training(spark, small_dir, run=str(tmp_path / "run"))

    monkeypatch.setattr(modelling, "cross_validated_comparison", breaks_off)
    monkeypatch.setattr(modelling, "randomized_search", result)
    found = training.default_model_training(spark, small_dir, run=str(tmp_path / "run")).orderBy("id").collect()
    test = random_split(read_table(spark, small_dir, "credit_history").select("row_id"), "row_id", 0.7, 42).where("split = 'test'")
    assert [r["row_id"] for r in found] == sorted(r["row_id"] for r in test.collect())
    assert [r["id"] for r in found] == list(range(1, len(found) + 1))
    assert all(0 <= r["probability"] <= 1 for r in found)
