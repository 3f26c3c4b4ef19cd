"""File sources and sinks: JSON-lines application files with a quarantine for
malformed lines, typed CSV training files, CSV deliveries from several sources,
and CSV export."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_SPLIT = 128 << 20  # bytes of text that one task reads, at most about


def _text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of text files, split into tasks of bounded size even where the session allows larger ones.

    The frame belongs to a session of its own, which has the settings of ``spark`` but for that one.
    """
    name, own = "spark.sql.files.maxPartitionBytes", spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key != name and spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(name, min(_SPLIT, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()))
    return own.read.text(path)


def read_json_records(
    spark: SparkSession, path: str | list[str], schema: T.StructType, staging_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files with a declared schema (no inference).

    Returns (records, quarantine). Lines that do not parse as an object of the
    schema are kept verbatim in the quarantine (column ``line``). The parse runs
    once: its output is written to ``staging_path`` partitioned by a malformed
    flag, and both results read their part back. The path must not exist yet.
    """
    read_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    lines = _text_lines(spark, path).filter(F.col("value").rlike(r"\S"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = lines.select("value", F.from_json("value", read_schema, options).alias("record"))
    # An array of objects would parse as its first one.
    malformed = ~F.col("value").rlike(r"^\s*\{") | F.col("record").isNull() | F.col(f"record.{CORRUPT}").isNotNull()
    flagged = parsed.withColumn("malformed", malformed).select(
        *[F.col(f"record.`{c}`") for c in schema.fieldNames()], F.when(F.col("malformed"), F.col("value")).alias(CORRUPT), "malformed"
    )
    flagged.write.partitionBy("malformed").parquet(staging_path)
    staged = spark.read.schema(T.StructType(list(read_schema.fields) + [T.StructField("malformed", T.BooleanType())])).parquet(staging_path)
    records = staged.filter(~F.col("malformed")).select(*schema.fieldNames())
    quarantine = staged.filter(F.col("malformed")).select(F.col(CORRUPT).alias("line"))
    return records, quarantine


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, null_markers: tuple[str, ...] = ("NA",), multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header and a declared schema; empty fields and the
    null markers become null in every column. Text is not trimmed; ``multi_line``
    allows line breaks within quoted text, at the price of unsplit files. All
    files must have the same header; ``read_csv_deliveries`` reads others."""
    # Numbers are parsed from text so that any marker maps to null, not to a parse failure.
    # Columns are found by their names in the header, whatever their order.
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)  # an error, rather than values under wrong names, where headers differ
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[_typed(F.col(f.name), f, null_markers).alias(f.name) for f in schema.fields])


def _missing(text: Column, null_markers: tuple[str, ...]) -> Column:
    return text.isNull() | text.isin("", *null_markers)


def _typed(text: Column, field: T.StructField, null_markers: tuple[str, ...]) -> Column:
    value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
    return F.when(~_missing(text, null_markers), value)


MAX_HEADERS = 1000


def read_csv_deliveries(
    spark: SparkSession, path: str | list[str], schema: T.StructType, staging_path: str, null_markers: tuple[str, ...] = ("NA",)
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files whose headers name, order and choose the columns differently.

    Returns (rows, quarantine). Every value goes under the column that its own file's header
    names; columns that a file lacks are null, others are dropped. Empty fields and the null
    markers are null; text is not trimmed. A line with anything else in a number column, or with
    too many or too few fields, is unreadable: it is kept as it is in the quarantine (file, line).

    The first line of each file is its header. Quoted text may hold no line breaks, so large files
    can be split. The parse runs once: its output is written to ``staging_path``, which must not
    exist yet, and both results read their part back.
    """
    lines = _text_lines(spark, path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    headers = [row["header"] for row in first.select("header").distinct().limit(MAX_HEADERS + 1).collect()]
    if len(headers) > MAX_HEADERS:
        raise ValueError(f"more than {MAX_HEADERS} different headers")

    def parsed(header: str) -> Column:
        """The target columns as text, and whether the number of fields is right."""
        names = next(csv.reader([header]))
        record = T.StructType([*[T.StructField(f"c{i}", T.StringType()) for i in range(len(names))], T.StructField(CORRUPT, T.StringType())])
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        fields = F.from_csv("value", F.lit(record.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")), options)
        found = [fields[f"c{names.index(f.name)}"] if f.name in names else F.lit(None).cast("string") for f in schema.fields]
        return F.struct(*[c.alias(f"t{i}") for i, c in enumerate(found)], fields[CORRUPT].isNull().alias("whole"))

    texts = F.lit(None)
    for header in headers:
        texts = F.when(F.col("header") == header, parsed(header)).otherwise(texts)
    rows = lines.join(first, "file_path").where((F.col("value") != F.col("header")) & F.col("value").rlike(r"\S")).withColumn("texts", texts)
    typed = {f.name: _typed(F.col(f"texts.t{i}"), f, null_markers) for i, f in enumerate(schema.fields)}
    unread = ~F.col("texts.whole")
    for i, f in enumerate(schema.fields):
        unread = unread | (~_missing(F.col(f"texts.t{i}"), null_markers) & typed[f.name].isNull())
    flagged = rows.select(F.struct(*[value.alias(name) for name, value in typed.items()]).alias("row"), F.struct(F.col("file_path").alias("file"), F.col("value").alias("line")).alias("kept"), unread.alias("unread"))
    parts = flagged.select(F.when(~F.col("unread"), F.col("row")).alias("row"), F.when(F.col("unread"), F.col("kept")).alias("kept"), "unread")
    parts.write.partitionBy("unread").parquet(staging_path)
    back = spark.read.schema(parts.schema).parquet(staging_path)
    return back.where(~F.col("unread")).select("row.*"), back.where("unread").select("kept.*")


_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; nulls as empty fields, text as it is and empty text as a quoted empty field.

    ``path`` must not exist yet.
    """
    df.write.options(**_CSV, emptyValue='""').csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote: the same rows, with blanks, empty text and line breaks kept."""
    empty = "\0"  # stands for quoted empty text, which would otherwise become null
    rows = spark.read.schema(schema).options(**_CSV, emptyValue=empty, multiLine=True).csv(path)
    return rows.withColumns({f.name: F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)})
