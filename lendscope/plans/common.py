"""Shared inputs of the jobs: run date, fixed models, scorecard and state list."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.coefficients import MAX_LOOKUP_ENTRIES, all_coefficient_weights, scorecard_points
from lendscope.session import fresh_path, local_path
from lendscope.sources import read_table

RUN_DATE_CONF = "lendscope.as_of"
# Run date at which the delivered application feed is scored, unless the caller
# passes ``as_of`` or the session sets ``lendscope.as_of``.
DEFAULT_RUN_DATE = "2026-07-01"


def run_date(spark: SparkSession, as_of: str | None = None) -> Column:
    """The run date as a DATE literal: argument, then session setting, then the default."""
    value = as_of or spark.conf.get(RUN_DATE_CONF, None) or DEFAULT_RUN_DATE
    if value == "today":
        return F.current_date()
    return F.lit(value).cast("date")


@dataclass(frozen=True)
class ScoringInputs:
    """The fixed models and configuration an assessment needs, as small dictionaries."""

    segment_weights: dict[str, float]
    pd_v1_weights: dict[str, float]
    pd_v2_weights: dict[str, float]
    ead_weights: dict[str, float]
    points: dict[str, float]
    state_names: list[str]


def load_states(spark: SparkSession, data_dir: str) -> list[str]:
    rows = read_table(spark, data_dir, "states").select("state").distinct().limit(MAX_LOOKUP_ENTRIES + 1).collect()
    if len(rows) > MAX_LOOKUP_ENTRIES:
        raise ValueError("state list is too large for a lookup")
    return [r["state"] for r in rows if r["state"] is not None]


def load_scoring_inputs(spark: SparkSession, data_dir: str, with_states: bool = False, with_points: bool = True) -> ScoringInputs:
    models = all_coefficient_weights(read_table(spark, data_dir, "model_coefficients"))
    return ScoringInputs(
        segment_weights=models.get("customer_segment", {}),
        pd_v1_weights=models.get("pd_v1", {}),
        pd_v2_weights=models.get("pd_v2", {}),
        ead_weights=models.get("ead", {}),
        points=scorecard_points(read_table(spark, data_dir, "scorecard")) if with_points else {},
        state_names=load_states(spark, data_dir) if with_states else [],
    )


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, for outputs that outlast a run."""
    return hashlib.sha256((local_path(data_dir) or data_dir).rstrip("/").encode()).hexdigest()[:12]


def data_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short name for what ``tables`` hold now: another one as soon as any of their files changes."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    files = reduce(DataFrame.union, [read_table(spark, data_dir, name).select(file).distinct() for name in tables])
    return f"{(files.agg(F.bit_xor('file')).first()[0] or 0) & (1 << 64) - 1:016x}"


def write_and_read(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` as a new parquet table below the work folder and read it back."""
    path = fresh_path(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path), path


def for_training(df: DataFrame, rows_per_partition: int = 100_000, least: int = 1) -> DataFrame:
    """``df`` in as many partitions as its rows fill, cached for an iterative fit.

    Each round of such a fit runs a task for every partition, so hundreds of nearly
    empty ones would cost far more than the rows do. Work that is heavy for every row
    asks for ``least`` partitions.
    """
    cached = df.cache()
    partitions = max(least, -(-cached.count() // rows_per_partition))
    spread = cached.repartition(partitions).cache()
    spread.count()
    cached.unpersist()
    return spread
