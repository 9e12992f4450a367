"""Streaming jobs run over a stored table as a finite stream.

Each function starts its job with an ``availableNow`` trigger over the data
folder's table, waits until every landed file is processed (closing windows
with a final watermark step), and returns what the job's sinks hold, read back
with Spark.  Output and checkpoints go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import enrich as enrich_ops
from postpulse.operators import posts as post_ops
from postpulse.operators.language import profile_rows
from postpulse.schema import ARCHIVE_COLUMNS, POSTS_SCHEMA, REPORT_SCHEMA
from postpulse.session import new_run_dir, read_table, table_path
from postpulse.sinks import files
from postpulse.streaming import jobs


def _models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (profile_rows(read_table(spark, data_dir, "profile_files")),
            read_table(spark, data_dir, "lexicon"))


def _trend_run(spark: SparkSession, data_dir: str, name: str, lengths: Sequence[int], slide: int,
               k: int, delay: int, terms: Sequence[str], header_lengths: Sequence[int] = ()) -> str:
    run = new_run_dir(spark, name)
    q = jobs.start_trends(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/trends",
                          lengths=lengths, slide=slide, k=k, delay=delay, terms=terms,
                          print_reports=False, header_lengths=header_lengths, available_now=True)
    q.awaitTermination()
    return run


def trending_topics(spark: SparkSession, data_dir: str, terms: Sequence[str] = ()) -> DataFrame:
    """Top 10 hashtags over 30 s and 10 s windows sliding by 2 s, per closed window."""
    run = _trend_run(spark, data_dir, "trending_topics", (30, 10), 2, 10, 10, terms)
    return files.read_trends(spark, f"{run}/trends")


def live_trend_reports(spark: SparkSession, data_dir: str, terms: Sequence[str] = ()) -> DataFrame:
    """The lines of the final trend reports over 30 s and 10 s, every 2 s, quiet windows included."""
    run = new_run_dir(spark, "live_trend_reports")
    jobs.start_trends(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/trends", terms=terms,
                      print_reports=False, all_posts_tell_time=True, available_now=True).awaitTermination()
    return files.read_or_empty(spark, f"{run}/reports", REPORT_SCHEMA).select("window_length", "window_end", "line_no", "line")


def sliding_trends_stream(spark: SparkSession, data_dir: str, length: int = 60, slide: int = 2,
                          k: int = 5, delay: int = 10) -> DataFrame:
    """General streaming top-k of hashtags over one sliding window length."""
    run = _trend_run(spark, data_dir, "sliding_trends", (length,), slide, k, delay, ())
    return files.read_trends(spark, f"{run}/trends").drop("window_length")


def topic_monitor(spark: SparkSession, data_dir: str, terms: Sequence[str] = ()) -> DataFrame:
    """Top 5 over 60 s and 10 s windows, with post, author and position listings
    and the 10 s report header published as a message."""
    run = _trend_run(spark, data_dir, "topic_monitor", (60, 10), 2, 5, 10, terms, header_lengths=(10,))
    listing = jobs.start_listings(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/listings",
                                  terms=terms, available_now=True)
    listing.awaitTermination()
    return files.read_trends(spark, f"{run}/trends")


def archive_posts(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                  terms: Sequence[str] = post_ops.HEALTH_TERMS) -> DataFrame:
    """Archive of posts matching the health terms, in 5 s arrival batches."""
    run = new_run_dir(spark, "archive_posts")
    queries = jobs.start_archive(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints",
                                 terms=terms, fmt=fmt, preview=False, available_now=True)
    jobs.await_all(queries)
    out = files.read_archive(spark, f"{run}/archive", fmt)
    return out if fmt == "text" else out.select(*ARCHIVE_COLUMNS, "batch_time")


def write_archive(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Archive rows written by batch time and read back unchanged."""
    posts = read_table(spark, data_dir, "posts", POSTS_SCHEMA)
    rows = jobs.archive_stream(posts)
    run = new_run_dir(spark, "write_archive")
    files.write_archive(rows, f"{run}/archive", fmt)
    out = files.read_archive(spark, f"{run}/archive", fmt)
    return out if fmt == "text" else out.select(*ARCHIVE_COLUMNS, "batch_time")


def index_posts(spark: SparkSession, data_dir: str, terms: Sequence[str] = (), index: str = "posts") -> DataFrame:
    """Final content of the search index after the enrichment stream: one
    document per post id."""
    bulk = _index_run(spark, data_dir, "index_posts", index, terms)
    return jobs.read_index(spark, bulk).select(F.col("doc_id").cast("bigint").alias("id"), *files.source_fields())


def _index_run(spark: SparkSession, data_dir: str, name: str, index: str, terms: Sequence[str],
               every_delivery: bool = False) -> str:
    """Runs the enrichment stream and returns its folder of bulk-load lines."""
    profiles, lexicon = _models(spark, data_dir)
    run = new_run_dir(spark, name)
    q = jobs.start_index(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/index", profiles, lexicon,
                         index=index, terms=terms, every_delivery=every_delivery, available_now=True)
    q.awaitTermination()
    return f"{run}/bulk"


def index_posts_with_versions(spark: SparkSession, data_dir: str, terms: Sequence[str] = (),
                              index: str = "posts") -> DataFrame:
    """The bulk-load lines of every delivery, versioned by delivery time in microseconds.

    Loaded in any order and any number of times, the greatest version of an id stays.
    """
    bulk = _index_run(spark, data_dir, "index_posts_with_versions", index, terms, every_delivery=True)
    return files.read_index_documents(spark, bulk).select("doc_id", "version", *files.source_fields())


def sentiment_feed(spark: SparkSession, data_dir: str, terms: Sequence[str] = ()) -> DataFrame:
    """Messages published by the enrichment stream, one per kept post row."""
    profiles, lexicon = _models(spark, data_dir)
    run = new_run_dir(spark, "sentiment_feed")
    q = jobs.start_sentiment_feed(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/feed",
                                  profiles, lexicon, terms=terms, available_now=True)
    q.awaitTermination()
    return files.read_messages(spark, f"{run}/messages",
                               schema="id bigint, value string").select("id", "value")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot folder after the enrichment stream: the last batch's documents."""
    profiles, lexicon = _models(spark, data_dir)
    run = new_run_dir(spark, "write_snapshot")
    q = jobs.start_sentiment_feed(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/feed",
                                  profiles, lexicon, available_now=True)
    q.awaitTermination()
    schema = "id bigint, user string, created_at string, location string, text string, " \
             "hashtags array<string>, retweet bigint, language string, sentiment string"
    return files.read_snapshot(spark, f"{run}/snapshot", schema)


def write_index_documents(spark: SparkSession, data_dir: str, index: str = "posts") -> DataFrame:
    """Documents written as bulk-load pairs and read back: ``(index_name, doc_id, source)``."""
    profiles, lexicon = _models(spark, data_dir)
    posts = read_table(spark, data_dir, "posts", POSTS_SCHEMA)
    docs = enrich_ops.enrich_posts(posts, profiles, lexicon)
    run = new_run_dir(spark, "write_index_documents")
    files.write_index_documents(docs, f"{run}/bulk", index)
    return files.read_index_documents(spark, f"{run}/bulk").select("index_name", "doc_id", "source")


def publish_messages(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Enrichment messages sent to a file-backed message sink and read back."""
    profiles, lexicon = _models(spark, data_dir)
    posts = read_table(spark, data_dir, "posts", POSTS_SCHEMA)
    messages = enrich_ops.enrichment_messages(enrich_ops.enrich_posts(posts, profiles, lexicon))
    run = new_run_dir(spark, "publish_messages")
    files.publish_messages(messages.select("value"), f"{run}/messages", fmt=fmt)
    return files.read_messages(spark, f"{run}/messages", fmt=fmt).select("value")


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post appended as a JSON record by the stream, read back typed."""
    run = new_run_dir(spark, "write_records")
    q = jobs.start_records(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/records",
                           available_now=True)
    q.awaitTermination()
    return files.read_records(spark, f"{run}/records")


def preview_batches(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of each micro-batch, as shown on the console."""
    run = new_run_dir(spark, "preview_batches")
    q = jobs.start_preview(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/preview",
                           rows=rows, available_now=True)
    q.awaitTermination()
    return files.read_or_empty(spark, f"{run}/preview", POSTS_SCHEMA)


def write_trends(spark: SparkSession, data_dir: str, replay_seconds: int = 60) -> DataFrame:
    """Trend rows saved by window; the windows of the last ``replay_seconds``
    are then written again, as a replayed micro-batch would, and the folder
    still holds one copy of each."""
    trends = trending_topics(spark, data_dir)
    run = new_run_dir(spark, "write_trends")
    files.write_trends(trends, f"{run}/trends")
    last_end = trends.agg(F.max("window_end")).first()[0]
    if last_end is not None:
        replay = trends.where(F.col("window_end") > F.lit(last_end) - F.expr(f"INTERVAL {replay_seconds} SECONDS"))
        files.write_trends(replay, f"{run}/trends")
    return files.read_trends(spark, f"{run}/trends")


def trends_by_window_table(spark: SparkSession, data_dir: str,
                           start: dt.datetime | None = dt.datetime(2026, 3, 2, 12, 15, tzinfo=dt.timezone.utc),
                           end: dt.datetime | None = dt.datetime(2026, 3, 2, 12, 45, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The trend table saved by window, read back for windows that end in ``[start, end)``."""
    run = new_run_dir(spark, "trends_by_window")
    files.write_trends(trending_topics(spark, data_dir), f"{run}/trends")
    return files.read_trends(spark, f"{run}/trends", start, end)


def sentiment_by_minute_stream(spark: SparkSession, data_dir: str, delay: int = 10) -> DataFrame:
    """Label counts per closed minute of arrival, from the stream."""
    _, lexicon = _models(spark, data_dir)
    run = new_run_dir(spark, "sentiment_minutes")
    q = jobs.start_sentiment_minutes(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/minutes",
                                     lexicon, delay=delay, available_now=True)
    q.awaitTermination()
    return files.read_or_empty(spark, f"{run}/minutes",
                               "minute_start timestamp, sentiment string, posts bigint")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts parsed by the ingestion stream from raw feed messages."""
    run = new_run_dir(spark, "ingest_feed")
    q = jobs.start_ingest(spark, table_path(data_dir, "feed_messages"), run, f"{run}/_checkpoints/ingest",
                          available_now=True)
    q.awaitTermination()
    from postpulse.operators.feed import parse_posts
    from postpulse.operators.feed import classify_messages
    schema = parse_posts(classify_messages(
        spark.createDataFrame([], jobs.MESSAGES_SCHEMA))).schema
    return files.read_or_empty(spark, f"{run}/posts", schema).drop("batch_id")


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-posts table after upserting every delivery from the stream."""
    run = new_run_dir(spark, "current_posts")
    q = jobs.start_current_posts(spark, table_path(data_dir, "posts"), f"{run}/current",
                                 f"{run}/_checkpoints/current", available_now=True)
    q.awaitTermination()
    return jobs.read_current_posts(spark, f"{run}/current")


def fan_out_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream feeding trend lengths, listings and messages; returns each
    output's folder and row count."""
    profiles, lexicon = _models(spark, data_dir)
    posts_path = table_path(data_dir, "posts")
    run = new_run_dir(spark, "fan_out")
    jobs.start_listings(spark, posts_path, run, f"{run}/_checkpoints/listings", messages=True, trend_lengths=(30, 10),
                        profiles=profiles, lexicon=lexicon, available_now=True).awaitTermination()
    outputs = [
        ("trends", files.read_trends(spark, f"{run}/trends")),
        ("records", files.read_records(spark, f"{run}/records")),
        ("authors", files.read_or_empty(spark, f"{run}/authors", "id bigint, line string")),
        ("geo", files.read_or_empty(spark, f"{run}/geo", "id bigint, latitude double, longitude double")),
        ("messages", files.read_messages(spark, f"{run}/messages", schema="id bigint, value string")),
    ]
    counts = None
    for name, df in outputs:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def feed_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of a job that serves archive, search index, messages and trends from one read."""
    run = new_run_dir(spark, "feed_hub")
    jobs.start_hub(spark, table_path(data_dir, "posts"), run, f"{run}/_checkpoints/hub", *_models(spark, data_dir),
                   available_now=True).awaitTermination()
    return jobs.read_ledger(spark, run)


FEED_HUB_SQL = """
WITH rows AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 5000000 + 1) * 5000000) AS batch_time, id,
         coalesce(len(list_filter(string_split(text, ' '), lambda p: starts_with(p, '#'))), 0) AS tags,
         coalesce(list_has_any(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}_]+'),
                               ['food', 'nutrition', 'diet', 'healthy', 'diseasefree', 'physician']), false) AS kept
  FROM posts
)
SELECT batch_time, count(*) AS posts, count(DISTINCT id) AS documents, count(*) FILTER (kept) AS archived,
       sum(tags)::bigint AS tags
FROM rows GROUP BY batch_time
"""
