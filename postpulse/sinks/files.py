"""File sinks.  Each writer replaces what it wrote before for the same batch or
window, so a replayed micro-batch never doubles its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.formats import delimited_record
from postpulse.schema import ARCHIVE_BATCH_SCHEMA, DOC_COLUMNS, POSTS_SCHEMA, TREND_SCHEMA
from postpulse.session import path_exists, swap_file

# Timestamps in JSON output keep their microseconds.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": JSON_TIME}


def _dynamic_overwrite(df: DataFrame, partitions: list[str]):
    return (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """The folder read with ``schema``; an empty frame when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


# --- archive ---------------------------------------------------------------

def archive_output(rows: DataFrame, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """What one archive batch writes: typed rows, or one text line per record.

    Rows are range-partitioned on ``(batch_time, tweet_Id)``: each task takes
    a contiguous run of batches, so a batch folder gets one file in the usual
    case while tasks write in parallel, and a very large batch still spreads
    over several tasks.  ``partitions`` defaults to the session's shuffle
    partitions; being explicit, it is not coalesced away.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, "batch_time", "tweet_Id")
    if fmt == "text":
        return rows.select(F.col("line").alias("value"), "batch_time")
    return rows


def write_archive(rows: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None) -> None:
    """Writes archive rows into one folder per ``batch_time``.

    ``fmt`` is ``parquet`` (default), ``csv`` (quoted, so separators, quotes and
    line breaks survive) or ``text`` (the unescaped pipe-delimited record; the
    rows must carry a ``line`` column).  Rewriting a batch replaces its folder.
    """
    out = archive_output(rows, fmt, partitions)
    if fmt != "text" and "line" in out.columns:
        out = out.drop("line")
    writer = _dynamic_overwrite(out, ["batch_time"])
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "text":
        writer.text(path)
    else:
        writer.parquet(path)


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archive folder read back: typed rows, or ``(value, batch_time)`` text lines."""
    if fmt == "text":
        return read_text_archive(spark, path)
    if fmt == "csv":
        return read_or_empty(spark, path, ARCHIVE_BATCH_SCHEMA, "csv", CSV_OPTIONS)
    return read_or_empty(spark, path, ARCHIVE_BATCH_SCHEMA, "parquet")


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(value, batch_time)`` records of a text archive folder.

    Records may span lines, so each file is read whole and its lines are
    regrouped into records by the shape of a record's first line.
    """
    from postpulse.operators.archive import record_texts
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("batch_time", T.TimestampType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    whole = spark.read.schema(schema).text(path, wholetext=True)
    return whole.select(F.explode(record_texts(F.col("value"))).alias("value"), "batch_time")


def archive_with_lines(posts: DataFrame) -> DataFrame:
    """Archive rows plus their text record, for writers that need both."""
    return posts.withColumn("line", delimited_record())


# --- records, snapshots -------------------------------------------------------

def write_records(posts: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Posts as JSON lines; with ``batch_id``, under a folder that a replay replaces."""
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    posts.write.mode("overwrite").option("timestampFormat", JSON_TIME).json(target)


def read_records(spark: SparkSession, path: str, schema: T.StructType = POSTS_SCHEMA) -> DataFrame:
    return read_or_empty(spark, path, schema, "json", {"timestampFormat": JSON_TIME})


def _current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Which of the two copies in ``path`` holds the snapshot."""
    pointer = f"{path}/current"
    return spark.read.text(pointer).first()[0] if path_exists(spark, pointer) else None


def write_snapshot(docs: DataFrame, path: str) -> None:
    """Replaces the snapshot in one fixed folder with these documents, as JSON lines.

    The folder holds two copies and the name of the current one, which changes last: a
    reader sees the old documents or the new ones, and never none.
    """
    spark = docs.sparkSession
    copy = "b" if _current_snapshot(spark, path) == "a" else "a"
    docs.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampFormat", JSON_TIME).json(f"{path}/{copy}")
    swap_file(spark, f"{path}/current", copy)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The current snapshot; empty before the first one."""
    return read_records(spark, f"{path}/{_current_snapshot(spark, path)}", schema)


# --- bulk-load lines ---------------------------------------------------------

BULK_START = '{"index":'


def write_index_documents(docs: DataFrame, path: str, index: str, batch_id: int | None = None,
                          version: str | None = None) -> None:
    """Bulk-load text: an action line ``{"index":{"_index":..,"_id":..}}`` before
    each document line.  Each pair is one record, so the two lines stay together."""
    from postpulse.operators.enrich import bulk_pairs
    pairs = bulk_pairs(docs, index, version)
    lines = pairs.select(F.concat_ws("\n", "action", "source").alias("value"))
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    lines.write.mode("overwrite").text(target)


def read_index_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(index_name, doc_id, source, version)`` per pair of bulk lines, plus
    ``batch_id`` when the folder holds per-batch output.

    Every action line begins with ``{"index":``, which no document does, so files are
    read record by record from there.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "index_name string, doc_id string, source string, version bigint")
    records = spark.read.option("lineSep", BULK_START).text(path).where("value != ''")
    extra = [c for c in records.columns if c != "value"]
    lines = F.split("value", "\n", 3)
    action = F.from_json(F.concat(F.lit(BULK_START), lines[0]), "struct<index:struct<_index:string,_id:string,version:bigint>>")
    return records.select(action["index"]["_index"].alias("index_name"), action["index"]["_id"].alias("doc_id"),
                          lines[1].alias("source"), action["index"]["version"].alias("version"), *extra)


SOURCE_TYPE = ("struct<user:string,created_at:string,location:string,text:string,hashtags:array<string>,"
               "retweet:bigint,language:string,sentiment:string>")


def source_fields(source: str = "source") -> list[Column]:
    """The typed fields of a document line, in document order, without the id."""
    doc = F.from_json(source, SOURCE_TYPE)
    return [doc[c].alias(c) for c in DOC_COLUMNS if c != "id"]


# --- messages ----------------------------------------------------------------

def publish_messages(messages: DataFrame, path: str, fmt: str = "json", batch_id: int | None = None,
                     options: dict | None = None) -> None:
    """One record per message row, with all columns.

    JSON lines keep any text whole.  Another format can be named with its options; one that ends
    records at line breaks, such as ``text``, suits messages of one line.
    """
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    messages.write.mode("overwrite").format(fmt).options(**options or {}).save(target)


def read_messages(spark: SparkSession, path: str, fmt: str = "json", schema: T.StructType | str = "value string",
                  options: dict | None = None) -> DataFrame:
    return read_or_empty(spark, path, schema, fmt, options)


# --- trends ------------------------------------------------------------------

def write_trends(trends: DataFrame, path: str, partitions: int | None = None) -> None:
    """Trend rows into folders by ``window_length`` and ``window_end``; writing a
    window again replaces it, so replays leave one copy.  Rows are
    range-partitioned on the window so each task writes a contiguous run of
    window folders, one file each."""
    cols = [f.name for f in TREND_SCHEMA.fields]
    n = partitions or int(trends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = trends.select(*cols).repartitionByRange(n, "window_length", "window_end")
    _dynamic_overwrite(ranged, ["window_length", "window_end"]).parquet(path)


def read_trends(spark: SparkSession, path: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Saved trend rows with ``start <= window_end < end``; a missing bound leaves that
    side open.  Of a table that is foldered by window, only those folders are read."""
    trends = read_or_empty(spark, path, TREND_SCHEMA, "parquet").select(*TREND_SCHEMA.fieldNames())
    if start is not None:
        trends = trends.where(F.col("window_end") >= F.lit(start))
    if end is not None:
        trends = trends.where(F.col("window_end") < F.lit(end))
    return trends
