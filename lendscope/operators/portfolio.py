"""Portfolio reporting over the decision log: status counts, listing and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = {
    "credit_worthy_count": "Credit Worthy",
    "defaulted_count": "Defaulted",
    "upcoming_defaults_count": "Upcoming Default",
}


def status_counts(decisions: DataFrame) -> DataFrame:
    """One row: decisions per status and overall. Counts decisions, not people.

    A single global aggregate: each task emits four partial counts.
    """
    aggs = [F.count_if(F.col("status") == F.lit(s)).alias(name) for name, s in STATUSES.items()]
    return decisions.agg(*aggs, F.count(F.lit(1)).alias("overall_count"))


def full_name() -> F.Column:
    """First and last name joined by one space, leaving out a null part; null when both are."""
    first, last = F.col("first_name"), F.col("last_name")
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )


def decision_listing(decisions: DataFrame) -> DataFrame:
    """id, PAN, full name and status of every stored decision."""
    return decisions.select("id", "pan", full_name().alias("name"), "status")


SEARCHABLE = ("id", "pan", "name", "status")


def listing_search(listing: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` (as text) contains ``text``, ignoring case; empty text keeps all."""
    if column not in SEARCHABLE:
        raise ValueError(f"cannot search column {column!r}; choose one of {SEARCHABLE}")
    if text == "":
        return listing
    value = F.lower(F.col(column).cast("string"))
    return listing.filter(F.coalesce(value.contains(F.lit(text.lower())), F.lit(False)))
