"""Importance resampling: documents that look like a target collection, drawn at random by their weight."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.radix import radix_ranked
from lendscope.llm.tables import materialise
from lendscope.llm.terms import word_blocks

_REMEMBERED = 500_000


class _Buckets(dict):
    """Feature to bucket; forgets all features now and then, so that its size stays bounded."""

    def __init__(self, buckets: int):
        self._buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature) % self._buckets
        return bucket


def _features(text: bytes | None, longest: int) -> Iterator[list[bytes]]:
    """All runs of 1 to ``longest`` neighbouring words, joined by one space, a block of the text at a time."""
    before: list[bytes] = []
    for words in word_blocks(text):
        yield words
        for width in range(2, longest + 1):
            reach = before[1 - width :] + words
            yield [b" ".join(run) for run in zip(*(reach[i:] for i in range(width)))]
        before = (before + words)[1 - longest :] if longest > 1 else []


def _bucket_counts(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket; every task sends one row for each at most."""

    def count(batches):
        table, counts = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for features in _features(text.as_py(), longest):
                    counts += np.bincount(np.fromiter(map(table.__getitem__, features), np.int64, len(features)), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(texts: DataFrame, target: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """For each bucket, 1,000 times the log of how much likelier a feature of it is in ``target``, rounded down.

    Both tables have one binary column. Counts are smoothed by one for each bucket.
    """
    raw = _bucket_counts(texts, buckets, longest).withColumnRenamed("n", "s")
    aim = _bucket_counts(target, buckets, longest).withColumnRenamed("n", "t")
    rows = raw.join(aim, "bucket", "full").select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t"))
    rows = materialise(rows, "bucket_counts")
    sums = rows.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("s"), F.coalesce(F.sum("t"), F.lit(0)).alias("t")).first()

    def gain(s: Column, t: Column) -> Column:
        odds = (t + 1.0) * F.lit(float(sums["s"] + buckets)) / ((s + 1.0) * F.lit(float(sums["t"] + buckets)))
        return F.floor(F.lit(1000.0) * F.log(odds))

    found = rows.select("bucket", gain(F.col("s"), F.col("t")).alias("gain"))
    empty = rows.sparkSession.range(1).select(gain(F.lit(0), F.lit(0)).alias("gain")).first()["gain"]
    gains = np.full(buckets, empty, np.int64)
    for row in found.toLocalIterator():  # one row for each bucket at most
        gains[row["bucket"]] = row["gain"]
    return gains


def resample(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are distributed like those of ``target``.

    A document's weight is the log likelihood ratio of its features (runs of 1 to
    ``longest`` words, hashed into ``buckets``) under the target and under the documents,
    looked up in an array of gains. Adding Gumbel noise, a hash of id and ``seed``, and
    taking the highest scores draws without replacement, with odds by weight. Only
    documents of at least ``least_words`` words are drawn; a distributed radix sort by
    score (ties: the smaller id) ranks them.

    Returns id (an integer column), n_features, weight, score and rank, null if not drawn,
    for every row. Null and empty texts have no features and weight 0. A missing id has the
    noise of an empty one and comes last among equal scores. Repeated rows each count. An
    empty target makes every document's features equally unlikely there, which favours rare words.
    """
    texts = docs.select(F.col(f"`{text}`").cast("binary"))
    gains = bucket_gains(texts, target.select(F.col(f"`{text}`").cast("binary")), buckets, longest)

    def weigh(batches):
        table = _Buckets(buckets)
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, content in zip(rows, batch.column(1)):
                for i, features in enumerate(_features(content.as_py(), longest)):
                    weight = gains[np.fromiter(map(table.__getitem__, features), np.int64, len(features))].sum()
                    row += (len(features) if i % longest == 0 else 0, len(features), weight)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col(f"`{id}`").cast("long"), F.col(f"`{text}`").cast("binary")).mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = materialise(weighed.withColumn("score", F.col("weight") + noise), "importance")

    long_enough = scored.where(F.col("n_words") >= least_words)
    highest = long_enough.agg(F.max("score").alias("score"), F.count(F.lit(1)).alias("rows")).first()
    lowest_id = F.lit(-(1 << 63)).cast("long")  # turns the order of signed numbers into that of unsigned ones
    keyed = long_enough.withColumns({"below": F.lit(highest["score"]).cast("long") - F.col("score"), "by_id": F.coalesce("id", F.lit((1 << 63) - 1)).bitwiseXOR(lowest_id)})
    place = radix_ranked(keyed, ["below", "by_id"]).withColumn("rank", F.when(F.col("rank") <= highest["rows"] * percent // 100, F.col("rank")))
    ranked = place.drop("below", "by_id").unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
