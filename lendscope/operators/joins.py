"""Joins that hold however unevenly the keys are spread, and what they connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root

HOT_SHARE = 1000  # a key on more than one in so many rows is joined without a shuffle


def join_unique(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has at most one row for each ``key`` (never null in ``rows``).

    Fewer than ``HOT_SHARE`` keys can each stand on more than that share of all rows, so
    what ``lookup`` says of those is broadcast. The other keys are shuffled.
    """
    checkpoint_root(rows.sparkSession)
    total = rows.count()
    hot = rows.groupBy(key).count().where(F.col("count") * HOT_SHARE > total).select(key)
    hot = hot.join(lookup, key, "left").checkpoint()
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(lookup, key, "left"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b); two nodes share a root if a path joins them.

    In each pass every node moves onto its least neighbour if that is less than itself,
    and edges within one node vanish. With nodes in random order, such as digests,
    a constant share of them goes in each pass, along chains too.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node")).checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")).checkpoint()
        roots = join_unique(roots, moves.withColumnRenamed("a", "root"), "root").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        moved = join_unique(edges, moves, "a").select("b", F.col("to").alias("x"))
        moved = join_unique(moved, moves.withColumnRenamed("a", "b"), "b").where("x != to")
        edges = moved.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct().checkpoint()
    return roots
