"""Feature engineering: derived home-loan features and statistics learned from
training rows (medians, modes, caps, ranges, categories) applied to every row.

Learned statistics are Spark aggregates over the training rows only; the few
numbers they produce are applied to train and test alike as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.quantiles import medians, order_statistics
from lendscope.operators.ranking import with_row_number

# ---------------------------------------------------------------- home-loan derived features

POWER_COLUMNS = [
    "DAYS_BIRTH",
    "REGION_RATING_CLIENT_W_CITY",
    "REGION_RATING_CLIENT",
    "EXT_SOURCE_3",
    "EXT_SOURCE_2",
    "EXT_SOURCE_1",
]


def home_loan_features(df: DataFrame) -> DataFrame:
    """Ratios, threshold flags, and squares and cubes of six strong columns.

    CREDIT_INCOME_RATIO, ANNUITY_INCOME_RATIO, EMPLOYED_BIRTH_RATIO; flags (1/0,
    missing gives 0) for age over 32 years, employment over 5 years and income
    above credit; then <column>_POWER_2 and _POWER_3.
    """
    def years(c: str) -> Column:
        return F.col(c) / F.lit(-365.25)

    def flag(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))

    cols: dict[str, Column] = {
        "CREDIT_INCOME_RATIO": F.try_divide(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")),
        "ANNUITY_INCOME_RATIO": F.try_divide(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
        "EMPLOYED_BIRTH_RATIO": F.try_divide(F.col("DAYS_EMPLOYED"), F.col("DAYS_BIRTH")),
        "FLAG_AGE_OVER_32": flag(years("DAYS_BIRTH") > F.lit(32.0)),
        "FLAG_EMPLOYED_OVER_5": flag(years("DAYS_EMPLOYED") > F.lit(5.0)),
        "FLAG_INCOME_OVER_CREDIT": flag(F.col("AMT_INCOME_TOTAL") > F.col("AMT_CREDIT")),
    }
    for c in POWER_COLUMNS:
        x = F.col(c).cast("double")
        cols[f"{c}_POWER_2"] = x * x
        cols[f"{c}_POWER_3"] = x * x * x
    return df.withColumns(cols)


# ---------------------------------------------------------------- imputation


def fit_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of the training rows' non-null values."""
    return medians(train, columns)


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls by the given per-column values (a None value leaves the column as is)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def fit_modes(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest (code-point order).

    Value counts are a distributed aggregate; the per-column pick is a bounded
    ``min_by`` over the counted values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    counts = (
        train.select(F.explode(pairs).alias("p"))
        .select("p.c", "p.v")
        .filter(F.col("v").isNotNull())
        .groupBy("c", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("c").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode")).collect()
    found = {r["c"]: r["mode"] for r in best}
    return {c: found.get(c) for c in columns}


# ---------------------------------------------------------------- capping


def fit_sequential_caps(train: DataFrame, plan: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """Upper caps applied in turn: each cap is the percentile of the column as already capped.

    ``plan`` maps a column to its percentiles in order, such as [0.99, 0.95, 0.90].
    Capping keeps the order of values, so the value at a rank of a capped column is the
    lesser of the cap and the value at that rank before. One search for all ranks is enough.
    """
    row = train.agg(*[F.count(c).alias(str(i)) for i, c in enumerate(plan)]).first()
    counts = {c: row[str(i)] for i, c in enumerate(plan)}
    places = {c: [p * (counts[c] - 1) for p in ps] for c, ps in plan.items() if counts[c]}
    values = order_statistics(train, {c: [rank for at in ats for rank in (math.floor(at), math.ceil(at))] for c, ats in places.items()}, counts)
    caps: dict[str, list[float | None]] = {c: [None] * len(ps) for c, ps in plan.items()}
    for c, ats in places.items():
        cap = math.inf
        for i, at in enumerate(ats):
            low, high = (min(values[c, rank], cap) for rank in (math.floor(at), math.ceil(at)))
            caps[c][i] = cap = low + (at - math.floor(at)) * (high - low)
    return caps


def apply_caps(df: DataFrame, caps: dict[str, list[float | None]]) -> DataFrame:
    """Replace values above each cap by the cap, in turn; other values and nulls unchanged."""
    cols = {}
    for c, cs in caps.items():
        x = F.col(c)
        for cap in cs:
            if cap is not None:
                x = F.when(x > F.lit(float(cap)), F.lit(float(cap))).otherwise(x)
        cols[c] = x
    return df.withColumns(cols)


# ---------------------------------------------------------------- scaling and encoding


def fit_ranges(train: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = train.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(columns)], *[F.max(c).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(columns)}


def min_max_scaled(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min), 0 for a constant column; not clipped; null stays null."""
    x = F.col(c)
    if lo is None or hi is None:
        return x.cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def apply_min_max(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    return df.withColumns({c: min_max_scaled(c, lo, hi) for c, (lo, hi) in ranges.items()})


MAX_CATEGORIES = 10_000


def fit_categories(frames: list[DataFrame], columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values per column over the given frames, sorted by code point."""
    def pairs(df: DataFrame) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
        return df.select(F.explode(entries).alias("p")).select("p.c", "p.v")

    allv = pairs(frames[0])
    for f in frames[1:]:
        allv = allv.unionByName(pairs(f))
    distinct = allv.filter(F.col("v").isNotNull()).distinct()
    rows = distinct.limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories; too many for a column each, see one_hot_long")
    cats: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        cats[r["c"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in cats.items()}


def one_hot_long(df: DataFrame, key: str, columns: list[str], extra: list[str] = (), block: int = 1000) -> DataFrame:
    """Long-form indicators: one row for each row of ``df`` and category of ``columns``, the first of each column dropped.

    Categories are the distinct non-null values, in code-point order. However many there are,
    they stay a table: blocks of ``block`` categories, which every row is joined with. Spark
    broadcasts them if they are few. If not, each block meets the rows in equal shares.
    """
    shares = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns]
    found = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("category is not null").distinct()
    numbered = with_row_number(found, ["column", "category"], "_n")
    first = numbered.groupBy("column").agg(F.min("_n").alias("_n"))
    kept = numbered.join(F.broadcast(first), ["column", "_n"], "left_anti")
    blocks = kept.groupBy(F.floor(F.col("_n") / block).alias("_block")).agg(F.collect_list(F.struct("column", "category")).alias("_categories"))
    blocks = blocks.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    rows = df.select(key, *extra, F.map_from_entries(F.array(*entries)).alias("_values"), F.pmod(F.hash(key), F.lit(shares)).alias("_share"))
    rows = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(numbered.count() // block).cast("long"))))
    each = rows.join(blocks, ["_block", "_share"]).select(key, *extra, "_values", F.explode("_categories").alias("e"))
    holds = F.col("_values")[F.col("e.column")].eqNullSafe(F.col("e.category"))
    return each.select(key, *extra, F.concat_ws("_", "e.column", "e.category").alias("feature"), holds.cast("int").alias("value"))


def one_hot_wide(categories: dict[str, list[str]]) -> dict[str, Column]:
    """Wide-form indicator columns named <column>_<category> (the first category dropped)."""
    out = {}
    for c, cats in categories.items():
        for cat in cats[1:]:
            out[f"{c}_{cat}"] = F.when(F.col(c).eqNullSafe(F.lit(cat)), F.lit(1.0)).otherwise(F.lit(0.0))
    return out
