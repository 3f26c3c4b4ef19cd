"""Parquet table access by name, below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.schemas import APPLICATION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_applications(spark: SparkSession, data_dir: str, name: str = "loan_applications") -> DataFrame:
    """Read the application feed with the declared schema (no inference)."""
    return spark.read.schema(APPLICATION_SCHEMA).parquet(table_path(data_dir, name))
