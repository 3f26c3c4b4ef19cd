"""Jobs over the loan-application feed: dedupe, validate, assess, rules and status.

Every job reads the feed with the declared schema and returns one row per
distinct application id. Per-application measures are narrow projections; the
only shuffle is the one that collapses redelivered copies, and it runs on the
narrow result columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import rules as R
from lendscope.operators.applications import one_per_application, reject_reasons, validate
from lendscope.operators.coefficients import scorecard_points
from lendscope.operators.history import with_applicant_history, worsened
from lendscope.operators.rings import application_rings
from lendscope.operators.risk import (
    delinquency_features,
    with_assessment,
    with_exposure_at_default,
    with_expected_loss,
    with_loan_eligibility,
    with_loss_given_default,
    with_pd_v1,
    with_pd_v2,
    with_segment_eligibility,
)
from lendscope.operators.scorecard import with_credit_score, with_score_reasons, with_scorecard_bins
from lendscope.plans.common import load_scoring_inputs, run_date, write_and_read
from lendscope.functions import age_in_years
from lendscope.schemas import APPLICATION_SCHEMA, ASSESSMENT_NAMES
from lendscope.sources import read_applications, read_table

KEY = "application_id"


def dedupe_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application id, every column unchanged; written as a table."""
    apps = read_applications(spark, data_dir)
    deduped = one_per_application(apps).select(*APPLICATION_SCHEMA.fieldNames())
    out, _ = write_and_read(deduped, spark, "applications_deduped")
    return out.select(*APPLICATION_SCHEMA.fieldNames())


def _validated(spark: SparkSession, data_dir: str, semantics: str) -> DataFrame:
    return one_per_application(validate(read_applications(spark, data_dir), semantics))


def validate_applications(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    """Valid/rejected split with every failing field and its reason code.

    One write, partitioned by ``valid``: ``valid=true`` is the table of valid
    applications, ``valid=false`` the quarantine of rejected ones with their errors.
    """
    validated = _validated(spark, data_dir, semantics)
    out, _ = write_and_read(validated, spark, "applications_validated", partition_by=["valid"])
    return out.select(KEY, F.col("valid").cast("boolean").alias("valid"), "errors")


def reject_reason_report(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    """Rejected applications per failing field and reason code."""
    rejected = validate(read_applications(spark, data_dir), semantics).filter(~F.col("valid")).select(KEY, "errors")
    return reject_reasons(rejected.dropDuplicates([KEY])).select("field", "code", "applications")


def assess_applications(
    spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served"
) -> DataFrame:
    """Score every valid application with all risk measures and store the assessments."""
    inputs = load_scoring_inputs(spark, data_dir)
    apps = validate(read_applications(spark, data_dir), semantics).filter(F.col("valid"))
    scored = with_assessment(
        apps.drop("errors"),
        segment_weights=inputs.segment_weights,
        pd_v1_weights=inputs.pd_v1_weights,
        pd_v2_weights=inputs.pd_v2_weights,
        ead_weights=inputs.ead_weights,
        points=inputs.points,
        as_of=run_date(spark, as_of),
        semantics=semantics,
    )
    result = one_per_application(scored.select(KEY, *ASSESSMENT_NAMES, "errors"))
    out, _ = write_and_read(result, spark, "assessments")
    return out.select(KEY, *ASSESSMENT_NAMES, "errors")


def _distinct(df: DataFrame, cols: list[str]) -> DataFrame:
    return one_per_application(df.select(KEY, *cols))


def applicant_age(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    apps = read_applications(spark, data_dir)
    return _distinct(apps.withColumn("age", age_in_years(F.col("date_of_birth"), run_date(spark, as_of))), ["age"])


def delinquency_feature_table(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The ten delinquency-model features of each application, in model order."""
    feats = delinquency_features(run_date(spark, as_of))
    return _distinct(read_applications(spark, data_dir).withColumns(feats), list(feats))


def scorecard_bins(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    apps = with_scorecard_bins(read_applications(spark, data_dir), semantics)
    return _distinct(apps.withColumnRenamed("bins_fell_back", "fell_back"), ["bins", "fell_back"])


def segment_eligibility(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_segment_eligibility(read_applications(spark, data_dir), inputs.segment_weights, semantics)
    return _distinct(
        apps.withColumnRenamed("segment_fell_back", "fell_back"),
        ["segment_score", "customer_eligibility_flag", "fell_back"],
    )


def pd_v1(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_pd_v1(read_applications(spark, data_dir), inputs.pd_v1_weights, run_date(spark, as_of), semantics)
    return _distinct(
        apps.withColumnRenamed("pd_v1_fell_back", "fell_back"),
        ["probability_of_default_score_v1", "probability_of_default_flag_v1", "fell_back"],
    )


def pd_v2(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_pd_v2(with_scorecard_bins(read_applications(spark, data_dir), semantics), inputs.pd_v2_weights, semantics)
    return _distinct(
        apps.withColumnRenamed("pd_v2_fell_back", "fell_back"),
        ["probability_of_default_score_v2", "probability_of_default_flag_v2", "fell_back"],
    )


def credit_score(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_credit_score(with_scorecard_bins(read_applications(spark, data_dir), semantics), inputs.points)
    return _distinct(apps.withColumnRenamed("credit_score_fell_back", "fell_back"), ["credit_score", "fell_back"])


def credit_score_reasons(spark: SparkSession, data_dir: str, most: int = 4) -> DataFrame:
    """The characteristics that cost each application the most scorecard points."""
    points = scorecard_points(read_table(spark, data_dir, "scorecard"))
    scored = with_credit_score(with_scorecard_bins(read_applications(spark, data_dir)), points)
    return _distinct(with_score_reasons(scored, points, most), ["credit_score", "reasons", "lost_points"])


def loss_given_default(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    apps = with_loss_given_default(read_applications(spark, data_dir), semantics)
    return _distinct(
        apps.withColumnRenamed("lgd_fell_back", "fell_back"),
        ["loss_given_default_recovery_rate", "loss_given_default", "fell_back"],
    )


def exposure_at_default(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_exposure_at_default(
        with_scorecard_bins(read_applications(spark, data_dir), semantics), inputs.ead_weights, semantics
    )
    return _distinct(apps.withColumnRenamed("ead_fell_back", "fell_back"), ["exposure_at_default", "fell_back"])


def _loss_frame(spark: SparkSession, data_dir: str, as_of: str | None, semantics: str) -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = read_applications(spark, data_dir)
    apps = with_pd_v1(apps, inputs.pd_v1_weights, run_date(spark, as_of), semantics)
    apps = with_pd_v2(with_scorecard_bins(apps, semantics), inputs.pd_v2_weights, semantics)
    apps = with_loss_given_default(apps, semantics)
    if semantics == "corrected":
        apps = with_exposure_at_default(apps, inputs.ead_weights, semantics)
    return with_expected_loss(apps, semantics)


def expected_loss(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    return _distinct(_loss_frame(spark, data_dir, as_of, semantics), ["expected_loss_v1", "expected_loss_v2"])


def loan_eligibility(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    apps = with_loan_eligibility(_loss_frame(spark, data_dir, as_of, semantics), semantics)
    return _distinct(apps, ["loan_eligibility_flag"])


def loan_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(read_applications(spark, data_dir).withColumn("grade", R.loan_grade()), ["grade"])


def _stage(df: DataFrame, stage_col, flags: list[str]) -> DataFrame:
    return df.select(KEY, stage_col.alias("_stage")).select(KEY, *[F.col("_stage")[f].alias(f) for f in flags])


def min_qualification_rule(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    apps = read_applications(spark, data_dir).filter(R.min_qualification_runs())
    return one_per_application(_stage(apps, R.min_qualification_signals(semantics), R.MIN_QUALIFICATION_FLAGS))


def behaviour_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_applications(spark, data_dir).filter(R.behaviour_runs())
    return one_per_application(_stage(apps, R.behaviour_signals(), R.BEHAVIOUR_FLAGS))


def intent_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_applications(spark, data_dir)
    return one_per_application(_stage(apps, R.intent_signals(), R.INTENT_FLAGS))


def location_rule(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    apps = read_applications(spark, data_dir).filter(R.location_runs())
    return one_per_application(_stage(apps, R.location_signals(inputs.state_names, semantics), R.LOCATION_FLAGS))


def bureau_rule(spark: SparkSession, data_dir: str, semantics: str = "served") -> DataFrame:
    inputs = load_scoring_inputs(spark, data_dir)
    apps = with_credit_score(with_scorecard_bins(read_applications(spark, data_dir), semantics), inputs.points)
    return one_per_application(_stage(apps, R.bureau_signals(), R.BUREAU_FLAGS))


def early_warning(apps: DataFrame, inputs, as_of, semantics: str = "served") -> DataFrame:
    """The form path: grade from existing loans, all measures, rule signals and status."""
    graded = apps.withColumn("grade", R.loan_grade())
    scored = with_assessment(
        graded,
        segment_weights=inputs.segment_weights,
        pd_v1_weights=inputs.pd_v1_weights,
        pd_v2_weights=inputs.pd_v2_weights,
        ead_weights=inputs.ead_weights,
        points=inputs.points,
        as_of=as_of,
        semantics=semantics,
    )
    signals = R.with_rule_signals(scored, inputs.state_names, semantics)
    return signals.withColumn("status", R.warning_status(semantics))


def warning_status(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    """One early-warning status per application."""
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    decided = early_warning(read_applications(spark, data_dir), inputs, run_date(spark, as_of), semantics)
    return _distinct(decided, ["status"])


def applicant_history(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Earlier applications and recent loan enquiries of every application's applicant."""
    apps = one_per_application(read_applications(spark, data_dir).select(KEY, "submitted_at", "pan", "loan_amount_required"))
    found = with_applicant_history(apps, days)
    return found.withColumnsRenamed({"enquiries": f"enquiries_{days}d", "requested": f"requested_{days}d"})


def worsening_applicants(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    """Alerts on applicants whose early-warning status is worse than at their application before, written as a table."""
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    decided = early_warning(read_applications(spark, data_dir), inputs, run_date(spark, as_of), semantics)
    alerts, _ = write_and_read(worsened(_distinct(decided, ["submitted_at", "pan", "status"])), spark, "worsening_applicants")
    return alerts


def linked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ring of applications, tied together by shared PANs or mobile numbers, that each application is in."""
    return application_rings(one_per_application(read_applications(spark, data_dir).select(KEY, "pan", "mobile")))
