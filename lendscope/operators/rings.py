"""Rings of applications that are tied together by shared PANs or mobile numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.history import applicant
from lendscope.operators.joins import connected, join_unique
from lendscope.session import checkpoint_root


def mobile_number(mobile: Column) -> Column:
    """The last ten ASCII digits, whatever stands between or before them; null if there are fewer."""
    digits = F.regexp_replace(mobile, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def application_rings(apps: DataFrame) -> DataFrame:
    """application_id, ring_id, ring_size, pans and mobiles for every row of ``apps``.

    ``apps`` has one row for each application_id, with pan and mobile. A ring is named by
    its least application_id; an application with neither PAN nor number is a ring of its own.
    The graph joins PANs with mobile numbers, not applications with each other: a PAN on a
    tenth of all applications adds one node, and repeated pairs add one edge.
    """
    checkpoint_root(apps.sparkSession)

    def node(kind: str, value: Column) -> Column:
        return F.unhex(F.md5(F.concat(F.lit(kind), value)))

    rows = apps.select("application_id", node("pan ", applicant(F.col("pan"))).alias("pan"), node("mobile ", mobile_number(F.col("mobile"))).alias("mobile"))
    rows = rows.withColumn("node", F.coalesce("pan", "mobile")).checkpoint()
    roots = connected(rows.where("pan is not null and mobile is not null").select(F.col("pan").alias("a"), F.col("mobile").alias("b")))

    # One row for each PAN and number, with the applications that are counted under it.
    named = rows.where("node is not null")
    members = named.groupBy("node").agg(F.min("application_id").alias("least"), F.count(F.lit(1)).alias("n"))
    kinds = [rows.where(f"{kind} is not null").select(F.col(kind).alias("node"), F.lit(kind).alias("kind")).distinct() for kind in ("pan", "mobile")]
    nodes = kinds[0].union(kinds[1]).join(members, "node", "left").join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node")).checkpoint()
    rings = nodes.groupBy("root").agg(
        F.min("least").alias("ring_id"), F.sum("n").alias("ring_size"), F.count_if(F.col("kind") == "pan").alias("pans"), F.count_if(F.col("kind") == "mobile").alias("mobiles")
    )
    columns = ["ring_id", "ring_size", "pans", "mobiles"]
    ring_of = join_unique(nodes.select("node", "root"), rings.checkpoint(), "root").select("node", *columns).checkpoint()
    alone = [F.col("application_id").alias(columns[0]), *[F.lit(n).cast("long").alias(c) for n, c in zip((1, 0, 0), columns[1:])]]
    found = join_unique(named.select("application_id", "node"), ring_of, "node").select("application_id", *columns)
    return found.unionByName(rows.where("node is null").select("application_id", *alone))
