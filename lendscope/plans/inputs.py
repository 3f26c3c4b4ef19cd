"""Prepared inputs of the three model families.

* home loans: known-bad rows excluded (training table only), sentinels to null,
  derived features, then the column preprocessor fitted on training rows;
* credit history: training medians for nulls and a Yeo-Johnson transform fitted
  on training rows, assembled into a vector;
* segment loans: tagged union, dependents recoded, medians and modes from the
  training rows, sequential percentile caps and one-hot encoding with categories
  from both tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.preprocess import MedianFiller, YeoJohnson
from lendscope.operators import cleaning as C
from lendscope.operators import features as FE
from lendscope.operators.sampling import random_split
from lendscope.plans.preparation import SEGMENT_CAPS, home_loan_preprocessor
from lendscope.schemas import DELINQUENCY_FEATURES, DELINQUENCY_LABEL
from lendscope.sources import read_table


def home_loan_inputs(loans: DataFrame) -> DataFrame:
    """Home-loan rows as the models read them: sentinels to null, derived features added."""
    return FE.home_loan_features(C.sentinel_to_null(loans))


def home_loan_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training rows with label, test rows) after cleaning and feature derivation."""
    train = home_loan_inputs(C.exclude_known_bad_rows(read_table(spark, data_dir, "home_loans")))
    test = home_loan_inputs(read_table(spark, data_dir, "home_loans_test"))
    return train.withColumn("label", F.col("TARGET").cast("double")), test


def home_loan_preprocessing(train: DataFrame):
    """The unfitted column preprocessor for derived home-loan frames (key and label excluded)."""
    return home_loan_preprocessor(train.drop("label"), exclude=("SK_ID_CURR", "TARGET"))


def credit_frames(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the 70/30 random split of the delinquency table, with ``label``."""
    ch = random_split(read_table(spark, data_dir, "credit_history"), "row_id", 0.7, seed)
    ch = ch.withColumn("label", F.col(DELINQUENCY_LABEL).cast("double"))
    return ch.filter(F.col("split") == "train"), ch.filter(F.col("split") == "test")


def credit_preprocessing() -> Pipeline:
    """Training medians, Yeo-Johnson fitted on training rows, then a feature vector."""
    return Pipeline(
        stages=[
            MedianFiller(inputCols=DELINQUENCY_FEATURES),
            YeoJohnson(inputCols=DELINQUENCY_FEATURES),
            VectorAssembler(inputCols=DELINQUENCY_FEATURES, outputCol="features", handleInvalid="keep"),
        ]
    )


SEGMENT_NUMERIC = ["Dependents", "ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
SEGMENT_TEXT = ["Gender", "Married", "Education", "Self_Employed", "Property_Area"]


def segment_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Both segment tables prepared (``source`` tags train/test), and the feature names.

    Statistics come from the training rows; categories from both tables.
    """
    train_raw = read_table(spark, data_dir, "segment_loans")
    test_raw = read_table(spark, data_dir, "segment_loans_test")
    both = C.tagged_union(train_raw, test_raw).withColumn("Dependents", C.recode_dependents())
    train = both.filter(F.col("source") == "train")
    both = FE.fill_values(both, FE.fit_medians(train, SEGMENT_NUMERIC))
    both = FE.fill_values(both, FE.fit_modes(train, SEGMENT_TEXT))
    both = FE.apply_caps(both, FE.fit_sequential_caps(both.filter(F.col("source") == "train"), SEGMENT_CAPS))
    cats = FE.fit_categories([train_raw, test_raw], SEGMENT_TEXT)
    indicators = FE.one_hot_wide(cats)
    both = both.withColumns(indicators)
    names = SEGMENT_NUMERIC + list(indicators)
    # Incomes would drown every other feature in a kernel's distances. What never varies in training counts as 0 everywhere.
    both = FE.apply_min_max(both, FE.fit_ranges(both.filter(F.col("source") == "train"), names))
    both = both.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in names])))
    both = both.withColumn("label", C.binary_label().cast("double"))
    return both, names
