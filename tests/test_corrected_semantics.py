"""The corrected reading of the served formulas: shares, class-1 probabilities,
nulls instead of silent zeros, and eligibility when losses are low."""

from pyspark.sql import functions as F

from lendscope.plans import applications as A

from test_application_cases import apps


def test_corrected_assessment_ranges(spark, small_dir):
    out = A.assess_applications(spark, small_dir, semantics="corrected")
    row = out.agg(
        F.min("loss_given_default").alias("lo"),
        F.max("loss_given_default").alias("hi"),
        F.count_if(F.col("loan_eligibility_flag") & (F.col("expected_loss_v1") > 0.5)).alias("bad"),
    ).first()
    assert row["lo"] is None or row["lo"] >= 0.0
    assert row["hi"] is None or row["hi"] <= 1.0
    assert row["bad"] == 0


def test_corrected_bins_and_rules(spark):
    from lendscope.operators import rules as R
    from lendscope.operators.scorecard import with_scorecard_bins

    df = apps(spark, {"loan_tenure": 36.0, "interest_rate": 12.05, "months_since_last_delinquency": None, "mobile": "919000000000"})
    bins = with_scorecard_bins(df, "corrected").first()["bins"]
    assert "term:36" in bins
    assert "int_rate:12.025-15.74" in bins
    assert "mths_since_last_delinq:Missing" in bins
    sig = df.select(R.min_qualification_signals("corrected").alias("s")).first()["s"]
    assert sig["overall_min_qualification_check_success"] is True
