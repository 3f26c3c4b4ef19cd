"""Distributed ranking: row numbers over a total order and top-k per group.

A window ordered over a whole table runs in one task. ``with_row_number``
instead range-partitions and sorts the rows, numbers them inside each partition,
and adds each partition's offset: the offsets are one count per partition, so
the only data that reaches the driver is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def with_row_number(
    df: DataFrame,
    order: list[str | Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order``, which must be a total order (unique keys).

    The range-partitioned, sorted rows are checkpointed so that the per-partition
    counts and the numbering see the same partitioning, and a lost executor is
    recomputed from the checkpoint, not from a re-sampled range partitioning.
    """
    from lendscope.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = placed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        placed.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_mid", "_pid", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order within the group).

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle (WindowGroupLimit), so each map task sends at most k rows per group
    and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= F.lit(k))


def with_running_total(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows strictly before each row in ``order`` (unique values)."""
    return with_running_totals(df, order, {name: value}, partitions)


def with_running_totals(df: DataFrame, order: str, totals: dict[str, str], partitions: int | None = None) -> DataFrame:
    """For each (name, value) of ``totals``, add the sum of ``value`` over all rows strictly before each row in ``order`` (unique values).

    Range partitions are summed and their offsets broadcast (one row per
    partition); the running sum inside a partition is a window over that
    partition's rows only.
    """
    placed = _range_partitioned(df, order, partitions)
    sums = placed.groupBy("_pid").agg(*[F.sum(value).alias(f"_t{i}") for i, value in enumerate(totals.values())])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_offset{i}") for i in range(len(totals))])
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.col(f"_offset{i}") + F.coalesce(F.sum(value).over(inside), F.lit(0)) for i, (name, value) in enumerate(totals.items())}
    return placed.join(F.broadcast(offsets), "_pid").withColumns(before).drop("_pid", *[f"_offset{i}" for i in range(len(totals))])


def with_previous(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``value``, a struct, of the row directly before each row in ``order`` (unique values); null for the first row.

    Every range partition hands its last row on to the next one, so neighbours are
    found across partitions however many rows share the beginning of ``order``.
    """
    placed = _range_partitioned(df, order, partitions)
    last = placed.groupBy("_pid").agg(F.max_by(value, order).alias("_last"))
    handed = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_handed"))
    before = F.lag(value).over(Window.partitionBy("_pid").orderBy(order))
    return placed.join(F.broadcast(handed), "_pid").withColumn(name, F.coalesce(before, "_handed")).drop("_pid", "_handed")


def _range_partitioned(df: DataFrame, order: str, partitions: int | None) -> DataFrame:
    """``df`` in range partitions by ``order``, numbered in ``_pid`` and checkpointed, so that all that follows sees the same ones."""
    from lendscope.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(order)).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
