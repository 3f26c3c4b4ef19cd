"""What an applicant did before: earlier applications, recent enquiries, and the status before.

An applicant is known by PAN. One PAN may stand on a large share of all applications, so
nothing here gathers an applicant's rows in one task: the rows are put in one order, by
applicant and time, and cut into ranges of equal size wherever that falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ranking import with_previous, with_running_totals

DAY = 24 * 60 * 60 * 1_000_000  # microseconds
_AMOUNT = "decimal(30,6)"  # exact sums, however many amounts there are

#: Statuses from mild to severe.
SEVERITY = ["Credit Worthy", "Upcoming Default", "Defaulted"]


def applicant(pan: Column) -> Column:
    """What identifies an applicant: the PAN without outer white space, in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(pan, r"(?U)^\s+|\s+$", "")), F.lit(""))


def with_applicant_history(apps: DataFrame, days: int = 180) -> DataFrame:
    """application_id, earlier_applications, enquiries and requested (within ``days`` before) for every row of ``apps``.

    ``apps`` has one row for each application_id, with submitted_at, pan and loan_amount_required.
    Only applications submitted before count, not those at the same instant. Each instant of an
    applicant asks for three running totals: at its own time, at the beginning of the time span and
    before the applicant's first application. Their differences are the numbers wanted.
    """
    rows = apps.select("application_id", applicant(F.col("pan")).alias("who"), F.unix_micros("submitted_at").alias("at"), F.col("loan_amount_required").cast(_AMOUNT).alias("amount"))
    known = rows.where("who is not null")
    instants = known.groupBy("who", "at").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("amount"))

    def asks(point: int, time: Column) -> Column:
        """Points in time are ordered before what was submitted then."""
        own = point == 2
        values = (F.when(F.lit(own), F.col(c)).otherwise(F.lit(0).cast(kind)).alias(c) for c, kind in (("n", "long"), ("amount", "decimal(38,6)")))
        return F.struct(F.struct("who", time.alias("time"), F.lit(point).alias("point"), "at").alias("order"), *values)

    first = F.lit(-(1 << 62)).cast("long")
    events = instants.select("who", "at", F.explode(F.array(asks(0, first), asks(1, F.col("at") - days * DAY), asks(2, F.col("at")))).alias("event"))
    totals = with_running_totals(events.select("who", "at", "event.*"), "order", {"n_before": "n", "amount_before": "amount"})

    def total(point: int, value: str) -> Column:
        return F.max(F.when(F.col("order.point") == point, F.col(value)))

    history = totals.groupBy("who", "at").agg(
        (total(2, "n_before") - total(0, "n_before")).alias("earlier_applications"),
        (total(2, "n_before") - total(1, "n_before")).alias("enquiries"),
        (total(2, "amount_before") - total(1, "amount_before")).cast("double").alias("requested"),
    )
    columns = ["application_id", "earlier_applications", "enquiries", "requested"]
    nobody = rows.where("who is null").select("application_id", F.lit(0).cast("long").alias(columns[1]), F.lit(0).cast("long").alias(columns[2]), F.lit(0.0).alias(columns[3]))
    return known.join(history, ["who", "at"]).select(*columns).unionByName(nobody)


def worsened(decisions: DataFrame) -> DataFrame:
    """Applications with a more severe status than the same applicant's application directly before.

    ``decisions`` has one row for each application_id, with submitted_at, pan and status.
    Applications of the same instant follow each other by id.
    """
    order = F.struct(applicant(F.col("pan")).alias("who"), F.unix_micros("submitted_at").alias("at"), F.col("application_id").alias("id"))
    rows = decisions.select("application_id", "pan", "status", order.alias("order")).where("order.who is not null")
    rows = with_previous(rows.withColumn("own", F.struct("order", "status")), "order", "own", "previous")
    severity = {column: F.array_position(F.array(*map(F.lit, SEVERITY)), F.col(column)) for column in ("status", "previous.status")}
    return rows.where((F.col("previous.order.who") == F.col("order.who")) & (severity["status"] > severity["previous.status"])).select(
        "application_id", "pan", "status", F.col("previous.order.id").alias("previous_application_id"), F.col("previous.status").alias("previous_status"),
        F.floor((F.col("order.at") - F.col("previous.order.at")) / F.lit(DAY)).alias("days_since_previous"),
    )
