"""Portfolio jobs over the decision log, and appending new decisions to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions import r2
from lendscope.operators import portfolio as P
from lendscope.operators.applications import one_per_application, validate
from lendscope.operators.ranking import with_row_number
from lendscope.plans.applications import early_warning
from lendscope.operators.risk import PD_FLAG_THRESHOLD, bin_model_probability
from lendscope.operators.rules import warning_reasons
from lendscope.operators.scorecard import with_scorecard_bins
from lendscope.plans.common import folder_key, load_scoring_inputs, run_date, write_and_read
from lendscope.schemas import ASSESSMENT_NAMES, REQUEST_FIELD_NAMES
from lendscope.session import fresh_path, new_version, path_exists, publish, work_path
from lendscope.sources import decision_store as store
from lendscope.sources import read_applications, read_table


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.status_counts(read_table(spark, data_dir, "decision_log"))


def decision_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decision_listing(read_table(spark, data_dir, "decision_log"))


def listing_search(spark: SparkSession, data_dir: str, column: str = "pan", text: str = "bqxp") -> DataFrame:
    """The dashboard search box: case-insensitive substring on one listing column."""
    return P.listing_search(decision_listing(spark, data_dir), column, text)


def new_decisions(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    """Early-warning decisions for every valid application, shaped like the decision log."""
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    apps = validate(read_applications(spark, data_dir), semantics).filter(F.col("valid")).drop("errors", "valid")
    decided = early_warning(apps, inputs, run_date(spark, as_of), semantics)
    shaped = decided.select(
        "application_id",
        "pan",
        "first_name",
        "last_name",
        F.struct(*[F.col(c) for c in REQUEST_FIELD_NAMES]).alias("input_data"),
        F.struct(*[F.col(c) for c in ASSESSMENT_NAMES]).alias("result_data"),
        "status",
    )
    return one_per_application(shaped)


def decision_store_append(spark: SparkSession, data_dir: str, as_of: str | None = None, store_path: str | None = None) -> DataFrame:
    """Append today's decisions to the store and read the whole store back.

    The store lasts: a new one starts from the existing decision log, and every run
    adds its decisions, with ids after the largest one stored, in application-id
    order (a distributed row number). Input and result are stored as JSON text and
    decoded on read. Without ``store_path`` each data folder has its own store below
    the work folder. One run at a time may append.
    """
    path = store_path or work_path(spark, "decision_store", folder_key(data_dir))
    columns = ["id", "pan", "first_name", "last_name", "input_data", "result_data", "status"]
    if not path_exists(spark, path) or spark.read.schema("id long").parquet(path).isEmpty():
        store.append_parquet(read_table(spark, data_dir, "decision_log").select(*columns), path)
    last_id = spark.read.schema("id long").parquet(path).agg(F.max("id")).first()[0] or 0
    fresh = with_row_number(new_decisions(spark, data_dir, as_of), ["application_id"], "_n")
    store.append_parquet(fresh.withColumn("id", F.col("_n") + F.lit(int(last_id))).select(*columns), path)
    return store.read_store(spark, path)


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard snapshot: the status counts and the decision listing, each written as
    JSON. Every run adds a version; ``latest_version`` names the newest complete one.
    Returns the counts."""
    counts = status_counts(spark, data_dir)
    base = new_version(work_path(spark, "dashboard_snapshot", folder_key(data_dir)))
    counts.coalesce(1).write.json(f"{base}/summary")
    decision_listing(spark, data_dir).write.json(f"{base}/decisions")
    publish(spark, base)
    return spark.read.schema(counts.schema).json(f"{base}/summary")


def portfolio_reassessment(spark: SparkSession, data_dir: str, as_of: str | None = None, semantics: str = "served") -> DataFrame:
    """Every stored decision decided again by today's rules and models, with all reasons that hold.

    The changed decisions are also written to a table of their own.
    """
    inputs = load_scoring_inputs(spark, data_dir, with_states=True, with_points=False)
    stored = read_table(spark, data_dir, "decision_log").select("id", F.col("status").alias("stored_status"), "input_data.*")
    decided = early_warning(stored, inputs, run_date(spark, as_of), semantics).select(
        "id", "stored_status", F.col("status").alias("current_status"), (F.col("status") != F.col("stored_status")).alias("changed"), warning_reasons(semantics).alias("reasons")
    )
    out, _ = write_and_read(decided, spark, "portfolio_reassessment")
    out.where("changed").write.parquet(fresh_path(spark, "changed_decisions"))
    return out


def _expected_losses(apps: DataFrame, inputs) -> DataFrame:
    """Valid applications with ``exposure`` and ``loss`` in rupees; ``loss`` is null where no recovery can be worked out."""
    binned = with_scorecard_bins(apps)
    due = F.col("monthly_loan_installment_amount") * F.col("loan_tenure")
    lost = F.lit(1.0) - F.col("existing_loans_amount") / F.nullif(due, F.lit(0.0))
    share = F.when(lost.isNotNull(), F.greatest(F.least(lost, F.lit(1.0)), F.lit(0.0)))
    exposed = binned.withColumns({"exposure": bin_model_probability(inputs.ead_weights) * F.col("loan_amount_required"), "p_default": bin_model_probability(inputs.pd_v2_weights)})
    return exposed.withColumn("loss", F.col("p_default") * share * F.col("exposure"))


def _valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["application_id", "grade", "loan_purpose", *_LOSS_INPUTS]
    return one_per_application(validate(read_applications(spark, data_dir)).where("valid").select(*columns))


_LOSS_INPUTS = [
    "home_ownership", "annual_income", "loan_amount_required", "loan_tenure", "employment_length", "interest_rate", "existing_loan_flag",
    "months_since_last_delinquency", "existing_loans_amount", "monthly_loan_installment_amount",
]


def portfolio_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of the valid applications by grade and purpose: default probability x share lost x exposure.

    Where the instalments add up to nothing, no recovery is defined: the application counts as
    unrated and adds nothing to the expected loss.
    """
    apps = _expected_losses(_valid_applications(spark, data_dir), load_scoring_inputs(spark, data_dir, with_points=False))
    return apps.groupBy("grade", "loan_purpose").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("loss").isNull()).alias("unrated"),
        F.sum("loan_amount_required").alias("requested_amount"),
        F.sum("exposure").alias("exposure"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("expected_loss"),
    )


def loss_stress_test(spark: SparkSession, data_dir: str, income_factor: float = 0.8, rate_rise: float = 2.0, highest_rate: float = 21.5) -> DataFrame:
    """How default flags and expected losses by grade grow if incomes fall, interest rates rise, or both."""
    income, rate = F.col("annual_income") * F.lit(income_factor), F.least(F.col("interest_rate") + F.lit(rate_rise), F.lit(highest_rate))
    scenarios = {"base": {}, "income": {"annual_income": income}, "rate": {"interest_rate": rate}, "both": {"annual_income": income, "interest_rate": rate}}
    changed = ["annual_income", "interest_rate"]
    cases = F.array(*[F.struct(F.lit(name).alias("scenario"), *[case.get(c, F.col(c)).alias(c) for c in changed]) for name, case in scenarios.items()])
    apps = _valid_applications(spark, data_dir).withColumn("case", F.explode(cases)).drop(*changed).select("*", "case.*").drop("case")
    apps = _expected_losses(apps, load_scoring_inputs(spark, data_dir, with_points=False))
    totals = apps.groupBy("scenario", "grade").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(r2(F.col("p_default")) > PD_FLAG_THRESHOLD).alias("default_flags"),
        F.sum("exposure").alias("exposure"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("expected_loss"),
    )
    base = F.max(F.when(F.col("scenario") == "base", F.col("expected_loss"))).over(Window.partitionBy("grade"))  # four rows for each grade
    return totals.withColumn("added_loss", F.col("expected_loss") - base)
