"""Connected components of an undirected graph, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); connected nodes share a root.

    Every round moves each node onto its least neighbour, if that is less than the
    node itself, and rewrites the edges between the remaining nodes. Node ids must
    be digests or otherwise in random order: then a constant share of the nodes goes
    each round, also along chains, and the rounds grow with the logarithm of the
    largest component.
    """
    edges = materialise(edges.select("a", "b").where("a != b").distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves.append(materialise(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "moves"))
        edges = materialise(
            edges.join(moves[-1].select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves[-1].select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(roots: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("node").alias("root"), "to")
        return roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))

    return reduce(follow, moves[1:], moves[0].select("node", F.col("to").alias("root")))
