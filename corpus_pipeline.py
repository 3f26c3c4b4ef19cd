"""From raw documents to training sequences: the corpus operators one after another.

``run(spark, data_dir)`` applies the stages to the documents below ``data_dir``.
Each stage works on all that the one before it kept; what it returns is written
to the shared work folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.jobs import tokenizer_path
from lendscope.llm.mixing import mix_sources
from lendscope.llm.near_duplicates import near_duplicate_groups
from lendscope.llm.packing import pack
from lendscope.llm.quality import score_quality, train_quality, training_sample
from lendscope.llm.repeats import cut_repeats
from lendscope.llm.tables import materialise, whole_row
from lendscope.sources import read_table

#: Bytes of a repeated passage: fewer than 50 words have in any of the corpus' languages.
PASSAGE_BYTES = 240


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    model = train_quality(training_sample(docs.select("doc_id", "text", "n_chars"), read_table(spark, data_dir, "labels")))
    return score_quality(docs.select(whole_row(docs), "text", "n_chars"), model).where("score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the least id; one without an id only if none has any.

    Documents are told apart by id and text together: missing or shared ids drop no document.
    """
    # Rows with the same key have the same text, so any one of them stands for all.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), id="key")
    first = groups.where(F.col("key") == F.col("group_id")).select(F.col("key").alias("_key"))
    kept = docs.select(whole_row(docs), key.alias("key")).join(first.distinct().hint("shuffle_hash"), F.col("key") == F.col("_key"))
    repeated = not groups.groupBy("key").count().where("count > 1").isEmpty()
    return (kept.dropDuplicates(["key"]) if repeated else kept).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return cut_repeats(docs, PASSAGE_BYTES, n_chars="n_chars")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
