"""Corpus jobs: each applies one operator to a whole table below a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.fingerprints import compare_versions
from lendscope.llm.importance import resample
from lendscope.llm.languages import identify_languages, train_languages
from lendscope.llm.licenses import scan_licenses
from lendscope.llm.mixing import mixing_plan
from lendscope.llm.near_duplicates import near_duplicate_groups
from lendscope.llm.packing import pack
from lendscope.llm.quality import held_out, score_quality, train_quality, training_sample
from lendscope.llm.repeats import remove_repeats
from lendscope.llm.rule_cascade import judge_texts
from lendscope.llm.search import search
from lendscope.llm.url_rules import judge_urls
from lendscope.llm.warc import archive_folder, read_archives, write_archives
from lendscope.sources import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(training_sample(docs, read_table(spark, data_dir, "labels")))
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once.

    A character that is cut in part shows as a replacement character in ``text``; the digest is that of the bytes.
    """
    kept = remove_repeats(read_table(spark, data_dir, "documents"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document in training sequences of at most 1,024 tokens."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    return mixing_plan(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the crawl's host and path rules."""
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    return judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(rules, "host string, path string, verdict string"))


def judged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    return judge_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return compare_versions(read_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with text likelihoods learned from all labelled documents."""
    return identify_languages(read_table(spark, data_dir, "pages"), train_languages(read_table(spark, data_dir, "documents")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to compressed web archives and read back from them."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), archive_folder(spark)))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, such as leaked copies of it."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like the benchmark's."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
