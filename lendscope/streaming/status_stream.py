"""Continuous early warning: each arriving application gets its status, and the
portfolio counts per status are kept up to date.

The streams keep no state: which applications are known already is looked up in the
log of decisions that they write. So redelivered copies change nothing, however late
they come, and memory does not grow with the applications ever seen. A batch that a
restart repeats finds what it had logged before and adds only the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.portfolio import STATUSES
from lendscope.plans.applications import early_warning
from lendscope.plans.common import ScoringInputs
from lendscope.schemas import APPLICATION_SCHEMA, ASSESSMENT_NAMES, REQUEST_FIELD_NAMES
from lendscope.session import path_exists


def application_stream(
    spark: SparkSession, folder: str, file_glob: str | None = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Application files landing in ``folder`` (names matching ``file_glob``, if given), with the declared schema."""
    reader = spark.readStream.schema(APPLICATION_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def log_new_decisions(batch: DataFrame, batch_id: int, decide: Callable[[DataFrame], DataFrame], log_path: str) -> None:
    """Append what ``decide`` makes of the applications in ``batch`` that the log does not hold yet.

    Ids mostly grow with time, so the range of the batch's ids lets Parquet skip most of the log.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["application_id"])
    if path_exists(spark, log_path):
        least, greatest = batch.agg(F.min("application_id"), F.max("application_id")).first()
        known = _log(spark, log_path, "application_id long").where(F.col("application_id").between(least, greatest))
        new = new.join(known.select("application_id"), "application_id", "left_anti")
    decide(new).withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(log_path)


def _log(spark: SparkSession, log_path: str, columns: str) -> DataFrame:
    return spark.read.schema(f"{columns}, batch long").parquet(log_path)


def running_counts(decisions: DataFrame) -> DataFrame:
    aggs = [F.count_if(F.col("status") == F.lit(s)).alias(name) for name, s in STATUSES.items()]
    return decisions.agg(*aggs, F.count(F.lit(1)).alias("overall_count"))


def start_status_counts(
    spark: SparkSession,
    folder: str,
    file_glob: str | None,
    inputs: ScoringInputs,
    as_of,
    counts_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the counting query; each batch adds the running counts to ``counts_path`` under its number.

    A batch's counts are those of the batch before and of what the log holds under its own
    number. ``latest_counts`` reads the last complete ones, so readers never meet a gap. A
    batch that a restart repeats adds the same counts again.
    """
    log_path = f"{counts_path}_log"

    def decide(apps: DataFrame) -> DataFrame:
        return early_warning(apps, inputs, as_of).select("application_id", "status")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log_new_decisions(batch, batch_id, decide, log_path)
        counts = running_counts(_log(batch.sparkSession, log_path, "status string").where(F.col("batch") == batch_id))
        if path_exists(batch.sparkSession, counts_path):
            both = counts.unionByName(latest_counts(batch.sparkSession, counts_path, before=batch_id))
            counts = both.agg(*[F.sum(c).alias(c) for c in counts.columns])
        counts.coalesce(1).write.mode("append").parquet(f"{counts_path}/batch={batch_id}")

    return _start(application_stream(spark, folder, file_glob), publish, checkpoint_path, available_now)


def _start(apps: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool):
    writer = apps.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, counts_path: str, before: int | None = None) -> DataFrame:
    """The counts of the last batch that ``start_status_counts`` published, or of the last one ``before`` a batch."""
    counts = spark.read.parquet(counts_path)
    if before is not None:
        counts = counts.where(F.col("batch") < before)
    return counts.join(counts.agg(F.max("batch").alias("batch")), "batch").drop("batch").distinct()


def start_decision_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None,
    inputs: ScoringInputs,
    as_of,
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Append one decision per new application to a parquet decision log.

    The decision carries identity, the request and the result as structs, the status, and
    the number of the batch that brought it. Each application is logged once, across restarts too.
    """

    def decide(apps: DataFrame) -> DataFrame:
        return early_warning(apps, inputs, as_of).select(
            "application_id",
            "pan",
            "first_name",
            "last_name",
            F.struct(*REQUEST_FIELD_NAMES).alias("input_data"),
            F.struct(*ASSESSMENT_NAMES).alias("result_data"),
            "status",
        )

    def append(batch: DataFrame, batch_id: int) -> None:
        log_new_decisions(batch, batch_id, decide, log_path)

    return _start(application_stream(spark, folder, file_glob), append, checkpoint_path, available_now)
