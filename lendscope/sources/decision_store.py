"""The decision store the dashboard reads: one row per decision with the
request and the result encoded as JSON text, appended and never rewritten.

Parquet in the shared work folder is the default store. ``append_jdbc`` writes
the same rows to a relational table through Spark's JDBC sink, for
deployments that keep the log in a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.schemas import REQUEST_SCHEMA, RESULT_SCHEMA

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_decisions(decisions: DataFrame) -> DataFrame:
    """Struct columns ``input_data`` and ``result_data`` as JSON text (nulls kept)."""
    return decisions.withColumns(
        {
            "input_data": F.to_json(F.col("input_data"), JSON_OPTIONS),
            "result_data": F.to_json(F.col("result_data"), JSON_OPTIONS),
        }
    )


def decode_decisions(stored: DataFrame) -> DataFrame:
    """JSON text back to the request and result structs."""
    return stored.withColumns(
        {
            "input_data": F.from_json(F.col("input_data"), REQUEST_SCHEMA),
            "result_data": F.from_json(F.col("result_data"), RESULT_SCHEMA),
        }
    )


def append_parquet(decisions: DataFrame, path: str) -> None:
    encode_decisions(decisions).write.mode("append").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return decode_decisions(spark.read.parquet(path))


def append_jdbc(decisions: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append encoded decisions to a database table (JSON columns as text)."""
    encode_decisions(decisions).write.mode("append").jdbc(url, table, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str], partition_column: str = "id",
              lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read the store from a database, split on ``id`` ranges when bounds are given."""
    reader = spark.read
    if lower is not None and upper is not None:
        stored = reader.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=properties)
    else:
        stored = reader.jdbc(url, table, properties=properties)
    return decode_decisions(stored)
