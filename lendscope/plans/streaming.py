"""Streaming job: running portfolio counts over the application feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.common import load_scoring_inputs, run_date
from lendscope.session import work_path
from lendscope.sources.tables import table_path
from lendscope.streaming.status_stream import latest_counts, start_decision_log_stream, start_status_counts


def _state_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a stream over ``data_dir`` keeps its state and output, so that the next run continues it."""
    return work_path(spark, name, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def _feed(data_dir: str) -> str:
    """The application table as a pattern, which a stream reads alike if it is a folder or a single file."""
    return table_path(data_dir, "{loan_applications}")


def stream_status_counts(spark: SparkSession, data_dir: str, as_of: str | None = None, state_path: str | None = None) -> DataFrame:
    """Run the counting stream over the feed until it has caught up, and return the counts.

    A later run over the same folder, or with the same ``state_path``, reads only the
    files that are new and continues the counts.
    """
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    base = state_path or _state_path(spark, "status_counts", data_dir)
    query = start_status_counts(
        spark,
        _feed(data_dir),
        None,
        inputs,
        run_date(spark, as_of),
        counts_path=f"{base}/counts",
        checkpoint_path=f"{base}/checkpoint",
    )
    query.awaitTermination()
    return latest_counts(spark, f"{base}/counts")


def stream_assessment(spark: SparkSession, data_dir: str, as_of: str | None = None, state_path: str | None = None) -> DataFrame:
    """Run the continuous assessment over the feed until caught up; return the logged decisions.

    Each distinct arriving application gets all risk measures, the rule signals and
    its status, and is appended once to the decision log.
    """
    inputs = load_scoring_inputs(spark, data_dir, with_states=True)
    base = state_path or _state_path(spark, "stream_decisions", data_dir)
    query = start_decision_log_stream(
        spark,
        _feed(data_dir),
        None,
        inputs,
        run_date(spark, as_of),
        log_path=f"{base}/log",
        checkpoint_path=f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/log").drop("batch")
