"""Profiling operators: shape, nulls, descriptive statistics, outliers,
duplicates, value counts, column roles, box statistics and pairwise bins.

Every statistic is a Spark aggregate over the whole table; only the summary
(one row per column or per value kept) comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.quantiles import percentiles
from lendscope.operators.ranking import top_k_per_group

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _rows(spark, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def shape(df: DataFrame) -> tuple[int, int]:
    """(rows including repeats, top-level columns)."""
    return df.count(), len(df.columns)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a sort of the table)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and null count per column, in one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    ).first()
    return int(row["__rows"]), {c: int(row[f"n{i}"]) for i, c in enumerate(df.columns)}


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with nulls: count, percent of rows, rank (most first, ties by column order)."""
    rows, nulls = null_counts(df)
    items = [(c, nulls[c], i) for i, c in enumerate(df.columns) if nulls[c] > 0]
    items.sort(key=lambda t: (-t[1], t[2]))
    data = [(c, n, 100.0 * n / rows, r + 1) for r, (c, n, _) in enumerate(items)]
    return _rows(df.sparkSession, "column_name string, null_count bigint, null_percent double, rank int", data)


def nulls_per_row(df: DataFrame) -> DataFrame:
    """How many rows miss exactly k values, for k >= 1."""
    k = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (
        df.select(k.alias("nulls_in_row"))
        .filter(F.col("nulls_in_row") > 0)
        .groupBy("nulls_in_row")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


DESCRIBE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999]
DESCRIBE_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99", "p999"]
DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    + ", ".join(f"{n} double" for n in DESCRIBE_NAMES)
    + ", max double"
)


def _moments(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    row = df.agg(*aggs).first()
    return {c: (int(row[f"n{i}"]), row[f"mean{i}"], row[f"std{i}"], row[f"min{i}"], row[f"max{i}"]) for i, c in enumerate(columns)}


def describe(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, tail percentiles and max of each column.

    ``exact=False`` takes the percentiles from one ``percentile_approx`` sketch
    (rank error at most 1 / accuracy); moments stay exact.
    """
    m = _moments(df, columns)
    counts = {c: m[c][0] for c in columns}
    if exact:
        pct = percentiles(df, columns, DESCRIBE_PROBS, counts=counts)
    else:
        row = df.agg(
            *[F.percentile_approx(F.col(c), DESCRIBE_PROBS, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
        ).first()
        pct = {c: [float(v) for v in row[f"q{i}"]] if row[f"q{i}"] is not None else [None] * 7 for i, c in enumerate(columns)}
    data = []
    for c in columns:
        n, mean, std, lo, hi = m[c]
        data.append((c, n, mean, std, lo, *pct[c], hi))
    return _rows(df.sparkSession, DESCRIBE_SCHEMA, data)


def iqr_outlier_counts(df: DataFrame, columns: list[str], k: float = 3.0) -> DataFrame:
    """Values strictly outside [Q1 - k IQR, Q3 + k IQR]; non-zero counts, ranked."""
    q = percentiles(df, columns, [0.25, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        q1, q3 = q[c]
        if q1 is None:
            aggs.append(F.lit(0).alias(f"o{i}"))
            continue
        iqr = q3 - q1
        x = F.col(c)
        aggs.append(F.count_if((x < F.lit(q1 - k * iqr)) | (x > F.lit(q3 + k * iqr))).alias(f"o{i}"))
    row = df.agg(*aggs).first()
    items = [(c, int(row[f"o{i}"]), i) for i, c in enumerate(columns) if int(row[f"o{i}"]) > 0]
    items.sort(key=lambda t: (-t[1], t[2]))
    data = [(c, n, r + 1) for r, (c, n, _) in enumerate(items)]
    return _rows(df.sparkSession, "column_name string, outliers bigint, rank int", data)


def duplicate_histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group sizes of identical rows (over ``columns``, rows with a null skipped).

    The first aggregate is partial per partition, so a record repeated a third of
    all rows collapses before the shuffle.
    """
    groups = df.na.drop(how="any", subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return groups.groupBy("occurrences").agg(F.count(F.lit(1)).alias("distinct_rows"))


def _unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def top_value_counts(df: DataFrame, columns: list[str], k: int = 50) -> DataFrame:
    """The k most frequent non-null values of each column (ties by value, code-point order)."""
    counts = (
        _unpivot_text(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(
        counts,
        ["column_name"],
        [F.col("count").desc(), F.col("value").asc()],
        k,
    )
    return ranked.select("column_name", "value", "count", F.col("rank").cast("int"))


def distinct_counts(df: DataFrame, columns: list[str], approximate: bool = False, rsd: float = 0.01) -> tuple[int, dict[str, int]]:
    """Row count and distinct values per column, a null counting as one value."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        d = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(F.col(c))
        aggs.append((d + F.max(F.col(c).isNull().cast("int"))).alias(f"d{i}"))
    row = df.agg(*aggs).first()
    return int(row["__rows"]), {c: int(row[f"d{i}"]) for i, c in enumerate(columns)}


def column_roles(df: DataFrame, approximate: bool = False, share: float = 0.2) -> DataFrame:
    """'categorical' when distinct < share x rows, else 'numerical' if numeric, else 'object'."""
    rows, distinct = distinct_counts(df, df.columns, approximate)
    numeric = set(numeric_columns(df))
    data = []
    for c in df.columns:
        d = distinct[c]
        role = "categorical" if d < share * rows else ("numerical" if c in numeric else "object")
        data.append((c, d, role))
    return _rows(df.sparkSession, "column_name string, distinct_values bigint, role string", data)


BOX_PROBS = [0.25, 0.5, 0.75, 0.95, 0.96, 0.97, 0.98, 0.99]


def box_statistics(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR), outlier count and p95-p99."""
    q = percentiles(df, columns, BOX_PROBS)
    aggs = []
    fences = {}
    for i, c in enumerate(columns):
        q1, med, q3 = q[c][0], q[c][1], q[c][2]
        if q1 is None:
            fences[c] = None
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}")]
            continue
        iqr = q3 - q1
        lo_f, hi_f = q1 - whisker * iqr, q3 + whisker * iqr
        fences[c] = (lo_f, hi_f)
        x = F.col(c)
        aggs += [
            F.min(F.when(x >= F.lit(lo_f), x)).alias(f"lo{i}"),
            F.max(F.when(x <= F.lit(hi_f), x)).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    aggs2 = []
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        x = F.col(c)
        if lo is None:
            aggs2.append(F.lit(0).alias(f"o{i}"))
        else:
            aggs2.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}"))
    row2 = df.agg(*aggs2).first()
    data = []
    for i, c in enumerate(columns):
        q1, med, q3, *tail = q[c]
        data.append((c, q1, med, q3, row[f"lo{i}"], row[f"hi{i}"], int(row2[f"o{i}"]), *tail))
    schema = (
        "column_name string, q1 double, median double, q3 double, whisker_low double, whisker_high double, "
        "outliers bigint, p95 double, p96 double, p97 double, p98 double, p99 double"
    )
    return _rows(df.sparkSession, schema, data)


def pairwise_class_bins(df: DataFrame, columns: list[str], label: str, bins: int = 10) -> DataFrame:
    """Counts per (column pair, bin of x, bin of y, label); replaces a scatter matrix.

    bin = floor(bins x (x - min) / (max - min)), the maximum in the last bin, 0 for a
    constant column. Each row emits one entry per pair with both values present.
    """
    row = df.agg(*[F.min(c).alias(f"min{i}") for i, c in enumerate(columns)], *[F.max(c).alias(f"max{i}") for i, c in enumerate(columns)]).first()
    binned: dict[str, Column] = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"min{i}"], row[f"max{i}"]
        x = F.col(c)
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        elif hi == lo:
            binned[c] = F.when(x.isNotNull(), F.lit(0))
        else:
            b = F.floor(F.lit(float(bins)) * (x - F.lit(float(lo))) / F.lit(float(hi - lo))).cast("int")
            # The maximum falls in the last bin; least() would turn a null into that bin.
            binned[c] = F.when(b > F.lit(bins - 1), F.lit(bins - 1)).otherwise(b)
    pairs = []
    for i, cx in enumerate(columns):
        for cy in columns[i + 1:]:
            pairs.append(
                F.when(
                    binned[cx].isNotNull() & binned[cy].isNotNull(),
                    F.struct(
                        F.lit(cx).alias("column_x"),
                        F.lit(cy).alias("column_y"),
                        binned[cx].alias("bin_x"),
                        binned[cy].alias("bin_y"),
                    ),
                )
            )
    exploded = df.select(F.explode(F.array_compact(F.array(*pairs))).alias("p"), F.col(label).alias(label))
    return (
        exploded.select("p.column_x", "p.column_y", "p.bin_x", "p.bin_y", label)
        .groupBy("column_x", "column_y", "bin_x", "bin_y", label)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
