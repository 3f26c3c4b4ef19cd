"""Cleaning operators for the training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known-bad home-loan records: (column, value).
KNOWN_BAD_VALUES = [("CODE_GENDER", "XNA"), ("AMT_INCOME_TOTAL", 117000000.0)]
# Sentinels meaning "unknown": (column, value).
SENTINELS = [("DAYS_EMPLOYED", 365243.0), ("DAYS_LAST_PHONE_CHANGE", 0.0)]


def exclude_known_bad_rows(df: DataFrame, bad_values=KNOWN_BAD_VALUES) -> DataFrame:
    """Drop rows holding a known-bad value; rows with nulls in those columns stay."""
    keep = F.lit(True)
    for col, value in bad_values:
        keep = keep & ~F.col(col).eqNullSafe(F.lit(value))
    return df.filter(keep)


def sentinel_to_null(df: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Replace sentinel values by null."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(v)) for c, v in sentinels if c in df.columns})


def sparse_columns(df: DataFrame, threshold_percent: float = 40.0) -> list[tuple[str, float, bool]]:
    """(column, null percent, dropped) in table order; dropped when percent > threshold."""
    from lendscope.operators.profiling import null_counts

    rows, nulls = null_counts(df)
    return [(c, 100.0 * nulls[c] / rows if rows else 0.0, (100.0 * nulls[c] / rows if rows else 0.0) > threshold_percent) for c in df.columns]


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def recode_dependents(col: str = "Dependents") -> F.Column:
    """'3+' -> 3; text that reads as a decimal number -> that number; anything else -> null."""
    c = F.col(col)
    decimal = c.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return F.when(c == F.lit("3+"), F.lit(3.0)).when(decimal, c.try_cast("double"))


def binary_label(col: str = "Loan_Status", positive: str = "N") -> F.Column:
    """1 when the label text is exactly ``positive`` (a rejected loan), else 0, nulls included."""
    return F.when(F.col(col).eqNullSafe(F.lit(positive)), F.lit(1)).otherwise(F.lit(0))


def tagged_union(train: DataFrame, test: DataFrame, tag: str = "source") -> DataFrame:
    """Stack train and test by column name with a source tag; missing columns are null."""
    return train.withColumn(tag, F.lit("train")).unionByName(test.withColumn(tag, F.lit("test")), allowMissingColumns=True)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column; empty text counts as a value."""
    return df.na.drop(how="any")
