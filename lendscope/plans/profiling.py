"""Profiling jobs: the first look at the credit tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import profiling as P
from lendscope.operators.drift import population_stability
from lendscope.schemas import DELINQUENCY_FEATURES, DELINQUENCY_LABEL, SEGMENT_NUMERIC_COLUMNS
from lendscope.sources import read_table

CREDIT_TABLES = [
    "loan_applications",
    "decision_log",
    "home_loans",
    "home_loans_test",
    "credit_history",
    "segment_loans",
    "segment_loans_test",
    "scorecard",
    "states",
    "model_coefficients",
]


def table_shape(spark: SparkSession, data_dir: str, tables: list[str] = CREDIT_TABLES) -> DataFrame:
    """Rows (repeats included) and top-level columns of every credit table."""
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return P.preview(read_table(spark, data_dir, "home_loans"), "SK_ID_CURR", n)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(read_table(spark, data_dir, "home_loans"))


def nulls_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.nulls_per_row(read_table(spark, data_dir, "credit_history"))


def _credit_columns() -> list[str]:
    return [DELINQUENCY_LABEL, *DELINQUENCY_FEATURES]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(read_table(spark, data_dir, "credit_history"), _credit_columns(), exact=True)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(read_table(spark, data_dir, "credit_history"), _credit_columns(), exact=False)


def iqr_outlier_counts(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    return P.iqr_outlier_counts(read_table(spark, data_dir, "credit_history"), _credit_columns(), k)


def duplicate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_histogram(read_table(spark, data_dir, "credit_history"), _credit_columns())


def top_value_counts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    seg = read_table(spark, data_dir, "segment_loans")
    return P.top_value_counts(seg, P.text_columns(seg, exclude=("Loan_ID",)), k)


def column_roles(spark: SparkSession, data_dir: str, table: str = "home_loans") -> DataFrame:
    return P.column_roles(read_table(spark, data_dir, table))


def approx_column_roles(spark: SparkSession, data_dir: str, table: str = "loan_applications") -> DataFrame:
    return P.column_roles(read_table(spark, data_dir, table), approximate=True)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_statistics(
        read_table(spark, data_dir, "segment_loans"), ["ApplicantIncome", "CoapplicantIncome", "LoanAmount"]
    )


def pairwise_class_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pairwise_class_bins(read_table(spark, data_dir, "segment_loans"), SEGMENT_NUMERIC_COLUMNS, "Loan_Status")


def null_profile_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return P.null_profile(read_table(spark, data_dir, table))


def home_loan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the applicants to be scored has drifted from the training rows."""
    train, test = read_table(spark, data_dir, "home_loans"), read_table(spark, data_dir, "home_loans_test")
    return population_stability(train, test, [c for c in train.columns if c in test.columns and c != "SK_ID_CURR"])
