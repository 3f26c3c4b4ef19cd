"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise, whole_row, words
from lendscope.operators.ranking import with_row_number, with_running_total


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: float) -> DataFrame:
    """(source, source_size, target) from each source's size.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    total size by weight. A target stops at ``repeats`` times the source's size; what
    is left over is shared again by weight until no target is above its limit.
    """
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    ranked = with_row_number(sizes, order, "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = materialise(ranked.select("source", "source_size", "place", weight.alias("weight")), "sources")
    full = F.col("source_size") * F.lit(float(repeats))
    level, stopped = 0.0, -1
    while True:  # each round stops at least one more source, or ends
        over = F.col("weight") * F.lit(level) >= full
        row = sources.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(over, full)).alias("full"), F.sum(F.when(~over, F.col("weight"))).alias("weight"), F.count_if(over).alias("stopped")
        ).first()
        if not row["weight"] or row["stopped"] == stopped:
            break
        stopped, level = row["stopped"], (row["total"] - (row["full"] or 0)) / row["weight"]
    return sources.select("source", "source_size", "place", F.least(full, F.col("weight") * F.lit(level)).alias("target"))


def mixing_plan(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, damping: float = 0.25, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: id, size (words), source_size, target, copies, taken.

    Within a source, a document's expected copies fall with its length (by the power
    ``damping``), so that a few long texts do not make up a share, and never exceed
    ``repeats``. Their whole part is certain. The rest is a Pareto order sample: with a
    random u and a remaining probability p, documents are ranked by the odds of u over
    the odds of p, and the first ones are taken until their words fill the target.
    The random numbers are hashes of id, text, source and ``seed``, so reruns agree. Null
    sources are one source; null and empty texts have size 0; repeated rows each count.
    """
    return _plan(docs, id, text, source, weights, repeats, damping, seed).drop("key")


def _key(*columns: str) -> Column:
    """Tells rows apart, also those whose id is missing or shared."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def _plan(docs: DataFrame, id: str, text: str, source: str, weights: tuple[float, ...], repeats: int, damping: float, seed: int) -> DataFrame:
    """``mixing_plan`` with the key of each row."""
    rows = materialise(
        docs.select(F.col(f"`{id}`").alias("id"), _key(id, text, source).alias("key"), F.col(f"`{source}`").alias("source"), F.size(words(F.col(f"`{text}`"))).cast("long").alias("size")), "sizes"
    )
    rows = rows.withColumn("step", F.floor(F.log2(F.col("size") + F.lit(1.0))))
    classes = materialise(rows.groupBy("source", "step").agg(F.sum("size").alias("words")), "size_classes")
    targets = materialise(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats), "targets")

    # The factor that makes the expected words of a source its target. Short texts reach the
    # limit first: try each length class as the first one below it.
    up = Window.partitionBy("source").orderBy("step")
    scale = F.pow(F.lit(2.0), -F.lit(damping) * F.col("step"))
    joined = classes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    before = F.coalesce(F.sum("words").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * repeats
    after = F.sum(F.col("words") * scale).over(up.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factors = joined.withColumn("factor", F.when(after > 0, (F.col("target") - before) / after))
    expected = F.least(F.lit(float(repeats)), F.coalesce(F.col("factor"), F.lit(float("inf"))) * scale)
    fits = F.when(F.col("factor") * scale <= repeats, F.struct("step", "factor"))
    factors = factors.groupBy("source", "source_size", "target", "place").agg(F.min(fits)["factor"].alias("factor"))
    factors = materialise(factors.withColumnRenamed("source", "s"), "factors")

    u = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    chances = rows.join(factors, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("expected", expected)
    chances = chances.withColumn("whole", F.floor(F.col("expected") + 1e-9)).withColumn("p", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    chances = materialise(chances.withColumn("rank", F.when(F.col("p") > 1e-9, u / (1 - u) / (F.col("p") / (1 - F.col("p"))))), "chances")

    # Words of a source that are ranked before each document; a source's first total is its start.
    drawn = F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)
    order = F.struct("place", F.coalesce("rank", F.lit(float("inf"))).alias("rank"), "key")
    ranked = materialise(with_running_total(chances.withColumns({"order": order, "drawn": drawn}), "order", "drawn", "before"), "ranked")
    starts = ranked.groupBy(F.col("place").alias("p_")).agg(F.min("before").alias("start"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
    starts = materialise(starts, "starts")
    room = F.col("target") - F.col("certain") - (F.col("before") - F.col("start"))
    extra = (F.col("rank").isNotNull() & (room > F.col("size") / 2)).cast("long")
    return (
        ranked.join(starts, F.col("place") == F.col("p_"))
        .withColumn("copies", F.col("whole") + extra)
        .select("key", F.col("id").alias(id), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_sources(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, damping: float = 0.25, seed: int = 0
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixing_plan`` takes it; documents that are not taken are left out.

    Rows with a missing or shared id are told apart by their text and source. Rows that agree
    in all three are copies: together they are returned as often as the plan takes them all.
    """
    plan = _plan(docs, id, text, source, weights, repeats, damping, seed)
    copies = materialise(plan.groupBy(F.col("key").alias("_key")).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0"), "copies")
    taken = docs.select(whole_row(docs), _key(id, text, source).alias("key")).join(copies.hint("shuffle_hash"), F.col("key") == F.col("_key"))
    if not copies.where("_rows > 1").isEmpty():
        taken = taken.where("_rows = 1").unionByName(taken.where("_rows > 1").dropDuplicates(["key"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("row.*")
