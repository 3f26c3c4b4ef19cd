"""Round trips of the file sources and the decision store, the counting stream
against the batch status (including a restart), and plan shape checks."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.plans import applications as A
from lendscope.plans.common import data_key, folder_key, load_scoring_inputs, run_date
from lendscope.plans.portfolio import decision_store_append, portfolio_snapshot
from lendscope.schemas import APPLICATION_SCHEMA, HOME_LOAN_SCHEMA
from lendscope.session import latest_version, work_path
from lendscope.sources import decision_store as store
from lendscope.sources.files import read_csv_deliveries, read_csv_export, read_json_records, read_typed_csv, write_csv
from lendscope.sources.tables import read_table
from lendscope.plans import streaming
from lendscope.streaming.status_stream import latest_counts, log_new_decisions, start_status_counts

from compare import assert_same_rows, rows_of_spark


def test_json_lines_with_quarantine(spark, small_dir, tmp_path):
    apps = read_table(spark, small_dir, "loan_applications")
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    apps.write.option("ignoreNullFields", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(good)
    # Made-up broken lines for the quarantine.
    lines = ["not json", '{"application_id": 5, "pan": ', "[1, 2]"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(bad)
    records, quarantine = read_json_records(spark, [good, bad], APPLICATION_SCHEMA, str(tmp_path / "staged"))
    assert_same_rows(rows_of_spark(records), rows_of_spark(apps))
    assert sorted(r["line"] for r in quarantine.collect()) == sorted(lines)


def test_csv_with_markers(spark, small_dir, tmp_path):
    loans = read_table(spark, small_dir, "home_loans")
    loans.filter("SK_ID_CURR % 2 = 0").write.option("header", True).option("nullValue", "NA").csv(str(tmp_path / "a"))
    loans.filter("SK_ID_CURR % 2 = 1").write.option("header", True).csv(str(tmp_path / "b"))
    back = read_typed_csv(spark, [str(tmp_path / "a"), str(tmp_path / "b")], HOME_LOAN_SCHEMA)
    assert back.schema == HOME_LOAN_SCHEMA
    assert_same_rows(rows_of_spark(back), rows_of_spark(loans))


def test_csv_export_round_trip(spark, small_dir, tmp_path):
    seg = read_table(spark, small_dir, "segment_loans")
    write_csv(seg, str(tmp_path / "seg"))
    back = spark.read.schema(seg.schema).option("header", True).csv(str(tmp_path / "seg"))
    assert_same_rows(rows_of_spark(back), rows_of_spark(seg))


def test_decision_store_round_trip(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "decision_log")
    path = str(tmp_path / "store")
    store.append_parquet(log, path)
    encoded = spark.read.parquet(path)
    assert dict(encoded.dtypes)["input_data"] == "string"
    assert '"grade":null' in encoded.filter(F.col("input_data").contains('"grade":null')).first()["input_data"]
    assert_same_rows(rows_of_spark(store.read_store(spark, path)), rows_of_spark(log))


def test_stream_counts_equal_batch_and_survive_restart(spark, small_dir, tmp_path):
    apps = read_table(spark, small_dir, "loan_applications")
    landing = tmp_path / "landing"
    first = apps.filter("application_id % 2 = 0")
    first.write.parquet(str(landing / "part1"))
    for f in os.listdir(landing / "part1"):
        if f.endswith(".parquet"):
            shutil.copy(landing / "part1" / f, landing / f"batch1-{f}")
    inputs = load_scoring_inputs(spark, small_dir, with_states=True)
    as_of = run_date(spark)
    counts, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    start_status_counts(spark, str(landing), "batch*.parquet", inputs, as_of, counts, ckpt).awaitTermination()
    # The second delivery repeats every row of the first (redeliveries) plus the rest.
    apps.write.parquet(str(landing / "part2"))
    for f in os.listdir(landing / "part2"):
        if f.endswith(".parquet"):
            shutil.copy(landing / "part2" / f, landing / f"batch2-{f}")
    start_status_counts(spark, str(landing), "batch*.parquet", inputs, as_of, counts, ckpt).awaitTermination()
    got = latest_counts(spark, counts).first().asDict()
    batch = {r["status"]: r["n"] for r in A.warning_status(spark, small_dir).groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert got["overall_count"] == sum(batch.values())
    assert got["credit_worthy_count"] == batch.get("Credit Worthy", 0)
    assert got["defaulted_count"] == batch.get("Defaulted", 0)
    assert got["upcoming_defaults_count"] == batch.get("Upcoming Default", 0)


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assessment_plan_has_no_python_and_one_shuffle(spark, small_dir):
    plan = _physical(A.warning_status(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = A.loss_given_default(spark, small_dir)
    plan = _physical(df)
    assert "ReadSchema" in plan and "address" not in plan.split("ReadSchema")[1].split("\n")[0]
    rules = A.location_rule(spark, small_dir)
    assert "PushedFilters: [IsNotNull(pincode)" in _physical(rules)


def test_stream_assessment_equals_batch_status(spark, small_dir):
    from lendscope.plans.streaming import stream_assessment

    streamed = {r["application_id"]: r["status"] for r in stream_assessment(spark, small_dir).collect()}
    batch = {r["application_id"]: r["status"] for r in A.warning_status(spark, small_dir).collect()}
    assert streamed == batch


def test_registered_stream_continues_over_a_growing_folder(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "loan_applications.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    apps = read_table(spark, small_dir, "loan_applications").distinct()
    table = str(tmp_path / "loan_applications.parquet")
    apps.where("application_id % 3 = 0").write.parquet(table)
    first = streaming.stream_status_counts(spark, str(tmp_path)).first()
    assert first["overall_count"] == apps.where("application_id % 3 = 0").count()
    apps.where("application_id % 3 != 0").write.mode("append").parquet(table)
    assert streaming.stream_status_counts(spark, str(tmp_path)).first()["overall_count"] == apps.count()


def test_log_takes_each_application_once(spark, tmp_path):
    log = str(tmp_path / "log")

    def arrive(ids, batch):
        apps = spark.createDataFrame([(i, f"pan {i}") for i in ids], "application_id long, pan string")
        log_new_decisions(apps, batch, lambda new: new.withColumn("status", F.lit("Credit Worthy")), log)

    def logged():
        return sorted((r["application_id"], r["batch"]) for r in spark.read.parquet(log).collect())

    arrive([], 0)
    arrive([5, 1, 5], 1)
    arrive([7], 2)  # a batch that broke off after one of its rows
    arrive([7, 8, 1, 9, 9], 2)
    assert logged() == [(1, 1), (5, 1), (7, 2), (8, 2), (9, 2)]
    for batch in range(3, 8):  # copies that come much later
        arrive([batch * 100, 1, 9], batch)
    assert logged()[5:] == [(batch * 100, batch) for batch in range(3, 8)]


def test_streams_keep_no_state(spark, small_dir, tmp_path):
    streaming.stream_status_counts(spark, small_dir, state_path=str(tmp_path))
    assert (tmp_path / "checkpoint" / "commits").is_dir() and not (tmp_path / "checkpoint" / "state").exists()


def test_csv_export_keeps_odd_text(spark, tmp_path):
    rows = [(1, " a ", 1.5), (2, "", None), (3, None, -0.0), (4, 'line\nbreak, "quoted"', 1e-9)]
    df = spark.createDataFrame(rows, "id int, name string, x double")
    write_csv(df, str(tmp_path / "odd"))
    assert sorted(tuple(r) for r in read_csv_export(spark, str(tmp_path / "odd"), df.schema).collect()) == rows


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "turned.csv").write_text("x,id\n1.5,7\nNA,8\n")
    schema = spark.createDataFrame([], "id int, x double").schema
    assert [tuple(r) for r in read_typed_csv(spark, str(tmp_path / "turned.csv"), schema).collect()] == [(7, 1.5), (8, None)]


def test_json_arrays_are_kept_aside(spark, tmp_path):
    # Made-up lines: only the first is a record.
    lines = ['{"id": 7}', '[{"id": 7}, {"id": 8}]', "[]", '{"id": "x"}', "null"]
    (tmp_path / "lines.json").write_text("\n".join(lines) + "\n\n")
    schema = spark.createDataFrame([], "id int").schema
    records, quarantine = read_json_records(spark, str(tmp_path / "lines.json"), schema, str(tmp_path / "staged"))
    assert [r.id for r in records.collect()] == [7]
    assert sorted(r.line for r in quarantine.collect()) == sorted(lines[1:])


def test_decision_store_keeps_earlier_runs(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    first = decision_store_append(spark, small_dir, "2026-07-01", path).select("id").collect()
    both = decision_store_append(spark, small_dir, "2026-07-02", path).select("id").collect()
    logged = read_table(spark, small_dir, "decision_log").count()
    assert len(both) - len(first) == len(first) - logged > 0
    assert len({r["id"] for r in both}) == len(both) and {r["id"] for r in first} <= {r["id"] for r in both}


def test_snapshot_versions(spark, small_dir):
    counts = portfolio_snapshot(spark, small_dir)
    folder = work_path(spark, "dashboard_snapshot", folder_key(small_dir))
    earlier = latest_version(spark, folder)
    assert portfolio_snapshot(spark, small_dir).collect() == counts.collect()
    assert latest_version(spark, folder) > earlier
    assert spark.read.json(f"{earlier}/decisions").count() == read_table(spark, small_dir, "decision_log").count()


def test_data_key_follows_the_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    before = data_key(spark, str(tmp_path), "t")
    assert data_key(spark, str(tmp_path), "t") == before
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert data_key(spark, str(tmp_path), "t") != before


def test_deliveries_are_read_by_their_own_headers(spark, tmp_path):
    """Made-up deliveries: turned and quoted headers, missing and extra columns, unreadable lines."""
    (tmp_path / "a.csv").write_text('id,x,t\n1,2.5, a \n2,NA,\n3,much,b\n4,1\n')
    (tmp_path / "b.csv").write_text('t,"x",id\n"c, ""d""",20.5,3\n\n')
    (tmp_path / "c.csv").write_text("id,remark\n7,x\n7.5,y\n8,NA\n")
    files = [str(tmp_path / f"{name}.csv") for name in "abc"]
    rows, kept = read_csv_deliveries(spark, files, T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType())]), str(tmp_path / "staged"))
    assert sorted(map(tuple, rows.collect())) == [(1, 2.5, " a "), (2, None, None), (3, 20.5, 'c, "d"'), (7, None, None), (8, None, None)]
    assert sorted((r["file"][-5:], r["line"]) for r in kept.collect()) == [("a.csv", "3,much,b"), ("a.csv", "4,1"), ("c.csv", "7.5,y")]


def test_differing_headers_are_an_error_in_one_delivery(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n1,2.5\n")
    (tmp_path / "b.csv").write_text("x,id\n20.5,3\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType())])
    with pytest.raises(Exception, match="(?i)header"):
        read_typed_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], schema).collect()


def test_json_objects_may_follow_tabs(spark, tmp_path):
    (tmp_path / "lines.json").write_text('\t{"id": 1}\n \t \n[{"id": 2}]\n')
    records, kept = read_json_records(spark, str(tmp_path / "lines.json"), T.StructType([T.StructField("id", T.LongType())]), str(tmp_path / "staged"))
    assert [r["id"] for r in records.collect()] == [1] and [r["line"] for r in kept.collect()] == ['[{"id": 2}]']


def test_large_text_files_are_split_whatever_the_session_allows(spark, tmp_path, monkeypatch):
    (tmp_path / "lines.json").write_text("".join(f'{{"id": {i}}}\n' for i in range(20_000)))
    monkeypatch.setattr("lendscope.sources.files._SPLIT", 10_000)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    records, _ = read_json_records(spark, str(tmp_path / "lines.json"), T.StructType([T.StructField("id", T.LongType())]), str(tmp_path / "staged"))
    assert len(list((tmp_path / "staged" / "malformed=false").glob("*.parquet"))) > 20
    assert records.agg({"id": "sum"}).first()[0] == sum(range(20_000))
    assert spark.conf.get(name) == before
