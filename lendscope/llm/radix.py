"""Ranks of all rows of a table by a distributed radix sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise

_DIGIT = 12  # bits of a digit
_ROWS = 1_000_000  # most rows in a block


def radix_ranked(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """Add each row's place, from 1, in the order of ``keys`` (long columns without nulls, read as unsigned numbers).

    The composite key is sorted from its last digit to its first. Each pass is a stable
    counting sort over blocks of rows: the rows of every (digit, block) are counted, the
    counts of all earlier digits and blocks make up its offset, and a row's new place is
    that offset plus the number of rows before it in its block that have the same digit.
    Bits that are the same in all rows are skipped. Rows with equal keys are ranked in
    the order in which they are stored. No task holds more than a block at once, whatever
    keys repeat, and every pass is written down, so a lost executor repeats one pass only.
    """
    placed = materialise(rows.withColumn("_place", F.monotonically_increasing_id()), "radix")
    differing = [F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys]
    found = placed.agg(F.count(F.lit(1)).alias("_rows"), *differing).first()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(_ROWS, max(1, -(-found["_rows"] // partitions)))
    block = F.shiftright("_place", 33)  # at first, a block is what one task wrote
    for key in reversed(keys):
        for low in range(0, ((found[key] or 0) & (1 << 64) - 1).bit_length(), _DIGIT):
            digit = F.shiftrightunsigned(F.col(key), low).bitwiseAND(F.lit((1 << _DIGIT) - 1))
            placed = materialise(_counting_pass(placed.withColumns({"_digit": digit, "_block": block})), "radix")
            block = F.floor(F.col("_place") / size)
    if not any(found[key] for key in keys):  # no pass has run: the places have gaps
        placed = materialise(_counting_pass(placed.withColumns({"_digit": F.lit(0).cast("long"), "_block": block})), "radix")
    return placed.withColumn(name, F.col("_place") + 1).drop("_place")


def _counting_pass(dealt: DataFrame) -> DataFrame:
    """Rows with their place after a stable sort by ``_digit``; ``_block`` numbers the stretches of places so far."""
    counts = dealt.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_total"))  # one row for each value of a digit
    ahead = totals.select("_digit", (F.sum("_total").over(Window.orderBy("_digit")) - F.col("_total")).alias("_ahead"))
    blocks = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block"))
    starts = counts.join(F.broadcast(ahead), "_digit").select("_digit", "_block", (F.col("_ahead") + blocks - F.col("_n")).alias("_start"))
    same = Window.partitionBy("_digit", "_block").orderBy("_place")
    moved = dealt.withColumn("_before", F.row_number().over(same) - 1).join(starts, ["_digit", "_block"])
    return moved.withColumn("_place", F.col("_start") + F.col("_before")).drop("_digit", "_block", "_start", "_before")
