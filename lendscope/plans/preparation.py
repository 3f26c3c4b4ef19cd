"""Data-preparation jobs: cleaning, imputation, capping, scaling and encoding of
the training tables, each fitted on training rows and applied to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.preprocess import ColumnPreprocessor, YeoJohnson
from lendscope.operators import cleaning as C
from lendscope.operators import features as FE
from lendscope.operators.profiling import text_columns
from lendscope.schemas import DELINQUENCY_FEATURES, SEGMENT_NUMERIC_COLUMNS, SEGMENT_TEXT_COLUMNS
from lendscope.session import fresh_path
from lendscope.sources import read_table
from pyspark.ml.functions import vector_to_array


def segment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tagged_union(read_table(spark, data_dir, "segment_loans"), read_table(spark, data_dir, "segment_loans_test"))


def home_loan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tagged_union(read_table(spark, data_dir, "home_loans"), read_table(spark, data_dir, "home_loans_test"))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_tables(spark, data_dir)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_incomplete_rows(read_table(spark, data_dir, "segment_loans"))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    both = segment_tables(spark, data_dir)
    meds = FE.fit_medians(both.filter(F.col("source") == "train"), SEGMENT_NUMERIC_COLUMNS)
    return FE.fill_values(both, meds).select("Loan_ID", "source", *SEGMENT_NUMERIC_COLUMNS)


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    both = segment_tables(spark, data_dir)
    modes = FE.fit_modes(both.filter(F.col("source") == "train"), SEGMENT_TEXT_COLUMNS)
    return FE.fill_values(both, modes).select("Loan_ID", "source", *SEGMENT_TEXT_COLUMNS)


# Upper caps applied in turn, per column.
SEGMENT_CAPS = {
    "ApplicantIncome": [0.99, 0.95, 0.90],
    "CoapplicantIncome": [0.99, 0.95],
    "LoanAmount": [0.99, 0.95, 0.90],
}


def percentile_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    both = segment_tables(spark, data_dir)
    caps = FE.fit_sequential_caps(both.filter(F.col("source") == "train"), SEGMENT_CAPS)
    return FE.apply_caps(both, caps).select("Loan_ID", "source", *SEGMENT_CAPS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "home_loans")
    cols = [f.name for f in train.schema.fields if f.dataType.typeName() == "double"]
    ranges = FE.fit_ranges(train, cols)
    both = home_loan_tables(spark, data_dir)
    return FE.apply_min_max(both, ranges).select("SK_ID_CURR", "source", *cols)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.one_hot_long(segment_tables(spark, data_dir), "Loan_ID", SEGMENT_TEXT_COLUMNS, extra=["source"])


def home_loan_preprocessor(train: DataFrame, exclude: tuple[str, ...] = ("SK_ID_CURR", "TARGET")) -> ColumnPreprocessor:
    """The column preprocessor for a home-loan frame: doubles and texts in table order."""
    nums = [f.name for f in train.schema.fields if f.dataType.typeName() == "double" and f.name not in exclude]
    texts = text_columns(train, exclude=exclude)
    return ColumnPreprocessor(inputCols=nums, textCols=texts, outputCol="features")


def column_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "home_loans")
    model = home_loan_preprocessor(train).fit(train)
    both = home_loan_tables(spark, data_dir)
    return model.transform(both).select("SK_ID_CURR", "source", vector_to_array("features").alias("features"))


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = read_table(spark, data_dir, "credit_history")
    model = YeoJohnson(inputCols=DELINQUENCY_FEATURES).fit(ch)
    return model.transform(ch).select("row_id", *DELINQUENCY_FEATURES)


def exclude_known_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.exclude_known_bad_rows(read_table(spark, data_dir, "home_loans"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sentinel_to_null(home_loan_tables(spark, data_dir)).select(
        "SK_ID_CURR", "source", "DAYS_EMPLOYED", "DAYS_LAST_PHONE_CHANGE"
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold_percent: float = 40.0) -> DataFrame:
    """Report each home-loan column's null share; write both tables without the sparse ones."""
    train = read_table(spark, data_dir, "home_loans")
    test = read_table(spark, data_dir, "home_loans_test")
    report = C.sparse_columns(train, threshold_percent)
    dropped = [c for c, _, d in report if d]
    C.drop_columns(train, dropped).write.parquet(fresh_path(spark, "home_loans_dense"))
    C.drop_columns(test, dropped).write.parquet(fresh_path(spark, "home_loans_test_dense"))
    return spark.createDataFrame(report, "column_name string, null_percent double, dropped boolean")


def recode_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_tables(spark, data_dir).select("Loan_ID", "source", C.recode_dependents().alias("Dependents"))


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_loans").select("Loan_ID", C.binary_label().alias("label"))


def csv_export_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment training table as CSV with a header, plus a column metadata CSV
    giving each column's inferred role; returns the metadata."""
    from lendscope.operators.profiling import column_roles
    from lendscope.sources.files import write_csv

    seg = read_table(spark, data_dir, "segment_loans")
    base = fresh_path(spark, "segment_export")
    write_csv(seg, f"{base}/data")
    meta = column_roles(seg).select("column_name", F.col("role").alias("type"))
    write_csv(meta.coalesce(1), f"{base}/metadata")
    return spark.read.schema("column_name string, type string").option("header", True).csv(f"{base}/metadata")
