"""Splitting and resampling, reproducible from a seed and independent of
partitioning, file layout and row order: every random choice is a hash of the
row's key and the seed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import uniform_key_hash
from lendscope.operators.ranking import with_row_number


def random_split(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42, name: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by a seeded hash of its key.

    Adding rows never moves existing ones; the train share is binomial around
    ``train_share``.
    """
    u = uniform_key_hash(key, seed, "split")
    return df.withColumn(name, F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def stratified_split(
    df: DataFrame, key: str, label: str, train_share: float = 0.8, seed: int = 42, name: str = "split"
) -> DataFrame:
    """Within each label class of c rows, exactly round(train_share x c) rows are 'train'.

    Rows are ranked inside their class by a seeded hash of the key (key breaks
    ties) with a distributed row number, so no class is gathered in one task.
    """
    u = uniform_key_hash(key, seed, "stratified")
    ranked = with_row_number(df.withColumn("_u", u), [label, "_u", key], "_rn")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window

    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_c").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_quota", F.floor(F.col("_c") * F.lit(train_share) + F.lit(0.5)))
    joined = ranked.join(F.broadcast(starts), label, "left")
    in_class = F.col("_rn") - F.col("_start")
    return joined.withColumn(
        name, F.when(in_class <= F.col("_quota"), F.lit("train")).otherwise(F.lit("validation"))
    ).drop("_u", "_rn", "_c", "_start", "_quota")


def contiguous_folds(df: DataFrame, order: str, k: int = 3, name: str = "fold") -> DataFrame:
    """k consecutive blocks in ``order``; the first n mod k blocks hold one extra row."""
    ranked = with_row_number(df, [order], "_rn")
    n = ranked.count()
    base, extra = divmod(n, k)
    bounds = []
    acc = 0
    for i in range(k):
        acc += base + (1 if i < extra else 0)
        bounds.append(acc)
    fold = None
    for i in reversed(range(k)):
        fold = F.lit(i) if fold is None else F.when(F.col("_rn") <= F.lit(bounds[i]), F.lit(i)).otherwise(fold)
    return ranked.withColumn(name, fold.cast("int")).drop("_rn")


def hash_folds(df: DataFrame, key: str, k: int, seed: int = 42, label: str | None = None, name: str = "fold") -> DataFrame:
    """Shuffled k folds from a seeded hash; with ``label``, folds are balanced per class.

    Stratified folds rank rows by hash inside each class (distributed row number)
    and deal them round-robin, so each fold holds floor or ceil of c / k per class.
    """
    u = uniform_key_hash(key, seed, "fold")
    if label is None:
        return df.withColumn(name, F.floor(u * F.lit(k)).cast("int"))
    ranked = with_row_number(df.withColumn("_u", u), [label, "_u", key], "_rn")
    from pyspark.sql import Window

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_c").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        ranked.join(F.broadcast(starts), label, "left")
        .withColumn(name, F.pmod(F.col("_rn") - F.col("_start") - F.lit(1), F.lit(k)).cast("int"))
        .drop("_u", "_rn", "_c", "_start")
    )


def random_undersample(
    df: DataFrame, key: str, label: str, ratio: float = 0.75, seed: int = 42, minority_label: int = 1
) -> DataFrame:
    """Keep every minority row and exactly min(M, floor(m / ratio)) majority rows.

    Majority rows are kept in the order of a seeded hash of the key, so each is
    equally likely to stay and the choice does not depend on partitioning.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    m = int(counts.get(minority_label, 0))
    majority = df.filter(~F.col(label).eqNullSafe(F.lit(minority_label)))
    big_m = sum(int(v) for k, v in counts.items() if k != minority_label)
    keep = min(big_m, int(math.floor(m / ratio + 1e-9)))
    u = uniform_key_hash(key, seed, "undersample")
    ranked = with_row_number(majority.withColumn("_u", u), ["_u", key], "_rn")
    kept = ranked.filter(F.col("_rn") <= F.lit(keep)).drop("_u", "_rn")
    return df.filter(F.col(label).eqNullSafe(F.lit(minority_label))).unionByName(kept)


def smote_vectors(
    df: DataFrame,
    key: str,
    label: str,
    vector: str,
    target_ratio: float = 0.25,
    k: int = 5,
    seed: int = 42,
    minority_label: int = 1,
) -> DataFrame:
    """Synthetic minority rows on a packed feature column (array<double>).

    Rows whose vector is null or holds a null take no part. Exactly
    max(0, floor(ratio x M) - m) new rows: parents are dealt round-robin in
    seeded-hash order; each new row picks one of its parent's k nearest other
    minority rows (exact, ties by key) and a weight u in [0, 1], both from seeded
    hashes, and lies at a + u (b - a). Returns parent key, neighbour key, u, the
    new vector (same column name) and the label.
    """
    from lendscope.functions import unit_hash
    from lendscope.operators.neighbours import exact_knn

    vec = F.col(vector).cast("array<double>")
    complete = df.select(F.col(key), F.col(label), vec.alias(vector)).filter(
        F.col(vector).isNotNull() & F.forall(F.col(vector), lambda x: x.isNotNull())
    )
    counts = {r[label]: r["n"] for r in complete.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    m = int(counts.get(minority_label, 0))
    big_m = sum(int(v) for kk, v in counts.items() if kk != minority_label)
    n_new = max(0, int(math.floor(target_ratio * big_m + 1e-9)) - m)
    minority = complete.filter(F.col(label) == F.lit(minority_label)).select(key, vector).checkpoint(eager=True)
    empty = df.sparkSession.range(0).select(
        F.lit(None).cast("bigint").alias("parent_row_id"),
        F.lit(None).cast("bigint").alias("neighbour_row_id"),
        F.lit(None).cast("double").alias("u"),
        F.lit(None).cast("array<double>").alias(vector),
        F.lit(None).cast("int").alias(label),
    )
    if n_new == 0 or m < 2:
        return empty
    nbrs = exact_knn(minority, minority, key, key, vector, k, exclude_self=True)
    nbr_lists = nbrs.groupBy("q_key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("r_key")))).alias("nbrs")
    )
    base, extra = divmod(n_new, m)
    ranked = with_row_number(minority.withColumn("_u", uniform_key_hash(key, seed, "smote-parent")), ["_u", key], "_rn")
    parents = ranked.withColumn("_copies", F.lit(base) + F.when(F.col("_rn") <= F.lit(extra), F.lit(1)).otherwise(F.lit(0)))
    parents = parents.filter(F.col("_copies") > 0).join(nbr_lists, parents[key] == nbr_lists["q_key"])
    draws = parents.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_copies") - F.lit(1))))
    pick = F.floor(unit_hash(F.col(key), F.col("_i"), F.lit("nbr"), seed=seed) * F.size("nbrs")).cast("int")
    u = unit_hash(F.col(key), F.col("_i"), F.lit("u"), seed=seed)
    chosen = draws.withColumn("_nb", F.element_at("nbrs", pick + F.lit(1))["r_key"]).withColumn("u", u)
    other = minority.select(F.col(key).alias("_nb"), F.col(vector).alias("_b"))
    joined = chosen.join(other, "_nb")
    new_vec = F.zip_with(F.col(vector), F.col("_b"), lambda a, b: a + F.col("u") * (b - a))
    return joined.select(
        F.col(key).cast("bigint").alias("parent_row_id"),
        F.col("_nb").cast("bigint").alias("neighbour_row_id"),
        F.col("u"),
        new_vec.alias(vector),
        F.lit(minority_label).cast("int").alias(label),
    )


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: list[str],
    target_ratio: float = 0.25,
    k: int = 5,
    seed: int = 42,
    minority_label: int = 1,
) -> DataFrame:
    """``smote_vectors`` on named feature columns; output has one column per feature.

    Features are packed into one array column for the work (distances, neighbour
    choice, interpolation) and unpacked only at the end.
    """
    packed = df.select(key, label, F.array(*[F.col(f).cast("double") for f in features]).alias("_v"))
    out = smote_vectors(packed, key, label, "_v", target_ratio, k, seed, minority_label)
    return out.select(
        "parent_row_id",
        "neighbour_row_id",
        "u",
        *[F.col("_v").getItem(i).alias(f) for i, f in enumerate(features)],
        F.col(label).cast("int").alias(label),
    )
