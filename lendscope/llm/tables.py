"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import fresh_path

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of repeating
    the work) and leaves joins free to split skewed keys, which they cannot do
    above an aggregate.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one named row, out of the way of columns that an operator adds; ``row.*`` unpacks it."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]
