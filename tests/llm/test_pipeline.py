"""The pipeline on the smallest tables."""

from pyspark.sql import functions as F

from lendscope.sources import read_table


def test_pipeline_packs_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, small_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.where("length > 1024").isEmpty()
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_keep_columns_that_share_a_name_with_their_own(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents").limit(40)
    extra = ["_id", "_key", "_copies", "kept", "score", "row", "size", "_words", "n_removed"]
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in extra})
    docs = corpus_pipeline.materialise(docs, "input")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialise(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        assert all(row[c] == f"{c}{row.doc_id}" for row in docs.collect() for c in extra), name


def test_missing_and_shared_ids_drop_no_document(spark):
    import corpus_pipeline

    texts = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (6, texts[5]), (7, texts[6])]
    copies = [(None, texts[0]), (None, texts[6]), (5, texts[3]), (9, texts[5]), (None, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame([*copies, *rows], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([*rows, (None, texts[7])], docs.schema).collect()))


def test_odd_documents_pass_all_stages(spark, small_dir):
    """Missing ids and texts, empty and very long texts, and an empty table."""
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents").limit(60)
    odd = docs.withColumns({"doc_id": F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")), "text": F.when(F.col("doc_id") % 7 == 0, F.lit(None)).when(F.col("doc_id") % 7 == 1, "").otherwise(F.col("text"))})
    long = docs.limit(1).withColumn("text", F.repeat(F.lit("a long text "), 100_000))
    for table in (odd.union(long), docs.limit(0)):
        table = corpus_pipeline.materialise(table, "odd")
        for name, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.materialise(stage(spark, table, small_dir), "stage")
            assert name == "packing" or table.columns == docs.columns
