"""How far the columns of a new table have drifted from those of a reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.quantiles import order_statistics

LEAST_SHARE = 0.0001


def tenth_cuts(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """For k = 1 to 9, the smallest value of each column with at least k tenths of its non-null values at or below."""
    if not columns:
        return {}
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(columns)]).first()
    counts = {c: row[str(i)] for i, c in enumerate(columns)}
    ranks = {c: [-(-k * n // 10) - 1 for k in range(1, 10)] for c, n in counts.items() if n}
    found = order_statistics(df, ranks, counts)
    return {c: [found[c, rank] for rank in ranks.get(c, [])] for c in columns}


def _groups(df: DataFrame, columns: list[str], cuts: dict[str, list[float]]) -> Column:
    """(column_name, value group) of every column of a row: a number's tenth, or a text itself; null for nulls."""

    def group(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name not in cuts:
            return value.cast("string")
        below = sum(((value > F.lit(cut)).cast("int") for cut in cuts[name]), F.lit(0))
        return F.when(value.isNotNull(), below.cast("string"))

    return F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), group(c).alias("value")) for c in columns]))


def population_stability(reference: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, psi, train_null_share and test_null_share of each of ``columns``.

    Numbers fall into tenths of their reference values, texts into a group for each value, nulls into
    one of their own. With shares p and q of all reference and current rows, psi sums (q - p) ln(q / p);
    shares below ``LEAST_SHARE`` count as that. Equal shares give 0, and so do two empty tables.
    """
    numeric = [c for c in columns if isinstance(reference.schema[c].dataType, T.NumericType)]
    cuts = tenth_cuts(reference, numeric)
    sides = [
        df.select(_groups(df, columns, cuts).alias("entry")).groupBy("entry.column_name", "entry.value").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))
        for side, df in enumerate((reference, current))
    ]
    counts = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)) for side in (0, 1)]
    groups = sides[0].union(sides[1]).groupBy("column_name", "value").agg(counts[0].alias("n0"), counts[1].alias("n1"))
    totals = groups.groupBy("column_name").agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))  # one row for each column
    share = [F.coalesce(F.try_divide(F.col(f"n{i}"), F.col(f"all{i}")), F.lit(0.0)) for i in (0, 1)]
    p, q = (F.greatest(s, F.lit(LEAST_SHARE)) for s in share)
    nulls = [F.coalesce(F.max(F.when(F.col("value").isNull(), s)), F.lit(0.0)) for s in share]
    return groups.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"), nulls[0].alias("train_null_share"), nulls[1].alias("test_null_share")
    )
