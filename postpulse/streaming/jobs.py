"""The streaming jobs: trends, topic monitor, archive, enrichment, sentiment per
minute, feed ingestion, record listing and fan-out.

``max_files`` bounds the landed files that one micro-batch takes, so a backlog is
worked off in several batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import formats
from postpulse.functions.text import matches_any_term
from postpulse.functions.time import slot_end
from postpulse.operators import enrich as enrich_ops
from postpulse.operators import feed as feed_ops
from postpulse.operators import posts as post_ops
from postpulse.operators import sentiment as sent_ops
from postpulse.operators.trends import window_lines
from postpulse.schema import POSTS_SCHEMA
from postpulse.sinks import files
from postpulse.session import settings
from postpulse.sources.growing import follow_posts
from postpulse.sources.posts import read_posts_stream, stream_reader
from postpulse.streaming.rings import STATE_STORE, rank_reports, trend_parts
from postpulse.streaming.windows import write_closed_windows


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


# --- trends ------------------------------------------------------------------

def report_lines(trends: DataFrame) -> DataFrame:
    """``(window_length, window_end, line_no, line)`` report lines of trend rows."""
    return trends.select("window_length", "window_end", F.explode(window_lines(F.col("window_length"))).alias("l")).select(
        "window_length", "window_end", "l.*")


def start_trends(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                 lengths: Sequence[int] = (30, 10), slide: int = 2, k: int = 10, delay: int = 10,
                 terms: Sequence[str] = (), print_reports: bool = True, all_posts_tell_time: bool = False,
                 header_lengths: Sequence[int] = (), by_window: bool = False,
                 max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Top-k hashtags over sliding arrival windows.

    Every window is reported as soon as posts reach its end, and finally ``delay``
    seconds later.  Final trend rows are appended to ``<out_dir>/trends`` in a folder per
    batch id (a replayed batch rewrites its own folder); with ``by_window``, they are also saved
    by window through :func:`postpulse.sinks.files.write_trends`.  Report lines, those
    of windows without hashtags included, go to ``<out_dir>/reports``, those of first reports to
    ``<out_dir>/first_reports``.  When asked, the console shows each window once.  The header line of final windows
    whose length is in ``header_lengths`` is published as a message.

    Only posts that match the tracked terms give hashtags.  They alone tell how far time
    has come, too, unless ``all_posts_tell_time``.
    """
    posts = read_posts_stream(spark, posts_path, max_files_per_trigger=max_files)
    if all_posts_tell_time:
        counts = trend_parts(posts, lengths, slide, delay, k, counted=matches_any_term("text", terms))
    else:
        counts = trend_parts(post_ops.track_keywords(posts, terms), lengths, slide, delay, k)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        reports = rank_reports(batch, k).persist()
        final = reports.where("final").drop("final", "again")
        trends = final.where("tag IS NOT NULL")
        trends.write.mode("overwrite").parquet(f"{out_dir}/trends/batch_id={batch_id}")
        if by_window:
            files.write_trends(trends, f"{out_dir}/trends_by_window")
        lines = report_lines(final)
        lines.write.mode("overwrite").parquet(f"{out_dir}/reports/batch_id={batch_id}")
        first = report_lines(reports.where("NOT final"))
        first.write.mode("overwrite").parquet(f"{out_dir}/first_reports/batch_id={batch_id}")
        if print_reports:
            for row in report_lines(reports.where("NOT again")).orderBy("window_end", "window_length", "line_no").toLocalIterator():
                print(row.line)
        if header_lengths:
            headers = lines.where(F.col("line_no") == 0).where(F.col("window_length").isin(*header_lengths))
            files.publish_messages(headers.select(F.col("line").alias("value")), f"{out_dir}/messages", batch_id=batch_id)
        reports.unpersist()

    writer = (counts.writeStream.outputMode("append").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    with settings(spark, STATE_STORE):
        return _trigger(writer, available_now, interval).start()


def start_listings(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                   terms: Sequence[str] = (), messages: bool = False, trend_lengths: Sequence[int] = (), profiles: DataFrame | None = None,
                   lexicon: DataFrame | None = None, max_files: int | None = None, available_now: bool = False,
                   interval: str | None = None) -> StreamingQuery:
    """Stateless outputs of every post, from one read: the JSON record, the
    author line and the position; with ``messages``, the enrichment message; with
    ``trend_lengths``, the top 10 hashtags of windows as they close."""
    posts = post_ops.track_keywords(read_posts_stream(spark, posts_path, max_files_per_trigger=max_files), terms)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files.write_records(batch, f"{out_dir}/records", batch_id)
        post_ops.author_summary(batch).write.mode("overwrite").parquet(
            f"{out_dir}/authors/batch_id={batch_id}")
        post_ops.geo_points(batch).write.mode("overwrite").parquet(f"{out_dir}/geo/batch_id={batch_id}")
        if messages and profiles is not None and lexicon is not None:
            docs = enrich_ops.enrich_posts(batch, profiles, lexicon)
            files.publish_messages(enrich_ops.enrichment_messages(docs), f"{out_dir}/messages",
                                   fmt="json", batch_id=batch_id)
        batch.unpersist()

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# --- archive -----------------------------------------------------------------

def archive_stream(posts: DataFrame, terms: Sequence[str] = post_ops.HEALTH_TERMS,
                   interval: int = 5) -> DataFrame:
    """Archive rows with their 5 s arrival batch, for matching posts."""
    kept = post_ops.track_keywords(posts, terms)
    return kept.select(*formats.archive_values(), slot_end("arrived_at", interval).alias("batch_time"),
                       formats.delimited_record().alias("line"))


def start_archive(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                  terms: Sequence[str] = post_ops.HEALTH_TERMS, fmt: str = "parquet",
                  preview: bool = True, partitions: int | None = None, max_files: int | None = None, available_now: bool = False,
                  interval: str | None = None) -> list[StreamingQuery]:
    """Archives matching posts into ``<out_dir>/archive``, one folder per 5 s batch.

    The file sink's commit log makes only committed batches visible to Spark
    readers and skips a batch that was already committed, so a restart neither
    loses nor repeats one.  With ``preview``, a console query shows the first
    10 records of each batch.
    """
    rows = archive_stream(read_posts_stream(spark, posts_path, max_files_per_trigger=max_files), terms)
    out = files.archive_output(rows, fmt, partitions)
    if fmt != "text":
        out = out.drop("line")
    writer = (out.writeStream.outputMode("append").format("csv" if fmt == "csv" else fmt)
              .partitionBy("batch_time").option("path", f"{out_dir}/archive")
              .option("checkpointLocation", f"{checkpoint}/archive"))
    if fmt == "csv":
        writer = writer.options(**files.CSV_OPTIONS)
    queries = [_trigger(writer, available_now, interval).start()]
    if preview:
        shown = rows.select("line")
        pw = (shown.writeStream.format("console").option("numRows", 10).option("truncate", "false")
              .option("checkpointLocation", f"{checkpoint}/preview"))
        queries.append(_trigger(pw, available_now, interval).start())
    return queries


# --- enrichment --------------------------------------------------------------

def load_models(profiles: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reads the model tables once and caches them; every batch then broadcasts
    the cached copies to the executors."""
    return profiles.persist(), lexicon.persist()


def start_index(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                profiles: DataFrame, lexicon: DataFrame, index: str = "posts",
                terms: Sequence[str] = (), every_delivery: bool = False, max_files: int | None = None,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Enriches posts and writes bulk-load lines per batch, keyed by post id.

    Each batch keeps one document per id (its latest delivery), or with
    ``every_delivery`` one per row, and writes to
    ``<out_dir>/bulk/batch_id=N``; a replayed batch rewrites the same folder.  The
    action lines carry the delivery time as an external version, so neither a
    replay nor an older delivery that lands late replaces a newer document.
    """
    profiles, lexicon = load_models(profiles, lexicon)
    posts = post_ops.track_keywords(read_posts_stream(spark, posts_path, max_files_per_trigger=max_files), terms)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if every_delivery:
            docs = enrich_ops.enrich_deliveries(batch, profiles, lexicon, keep=("arrived_at",))
        else:
            docs = enrich_ops.enrich_posts(post_ops.latest_versions(batch), profiles, lexicon, keep=("arrived_at",))
        files.write_index_documents(docs, f"{out_dir}/bulk", index, batch_id, version="arrived_at")

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_index(spark: SparkSession, bulk_dir: str) -> DataFrame:
    """The index's content after applying every batch's bulk lines, in any order:
    per id, the document with the greatest version, then the most retweets."""
    pairs = files.read_index_documents(spark, bulk_dir)
    order = F.struct("version", F.get_json_object("source", "$.retweet").cast("bigint"))
    return (pairs.groupBy("doc_id")
            .agg(F.max_by(F.struct("index_name", "source"), order).alias("d"))
            .select(F.col("d.index_name").alias("index_name"), "doc_id", F.col("d.source").alias("source")))


def start_sentiment_feed(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                         profiles: DataFrame, lexicon: DataFrame, terms: Sequence[str] = (),
                         max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Enriches posts, publishes one message per post and overwrites a snapshot
    of the batch's documents as JSON lines."""
    profiles, lexicon = load_models(profiles, lexicon)
    posts = post_ops.track_keywords(read_posts_stream(spark, posts_path, max_files_per_trigger=max_files), terms)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        docs = enrich_ops.enrich_posts(batch, profiles, lexicon).persist()
        files.publish_messages(enrich_ops.enrichment_messages(docs), f"{out_dir}/messages", batch_id=batch_id)
        files.write_snapshot(docs, f"{out_dir}/snapshot")
        docs.unpersist()

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# --- all outputs from one read ----------------------------------------------

def start_hub(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str, profiles: DataFrame, lexicon: DataFrame,
              archive_terms: Sequence[str] = post_ops.HEALTH_TERMS, index: str = "posts", max_files: int | None = None,
              available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Serves the archive, the search index, messages, trends and a ledger from one read of the posts.

    Every output of a micro-batch goes to its own ``batch_id`` folder below ``<out_dir>/archive``,
    ``bulk``, ``messages``, ``trends`` and ``ledger``.  A replayed batch rewrites those folders, so
    a restart neither loses nor repeats anything in any of them.
    """
    profiles, lexicon = load_models(profiles, lexicon)
    posts = read_posts_stream(spark, posts_path, max_files_per_trigger=max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files.write_archive(archive_stream(batch, archive_terms).drop("line"), f"{out_dir}/archive/batch_id={batch_id}")
        docs = enrich_ops.enrich_posts(batch, profiles, lexicon, keep=("arrived_at",)).persist()
        files.publish_messages(enrich_ops.enrichment_messages(docs), f"{out_dir}/messages", batch_id=batch_id)
        latest = docs.groupBy("id").agg(F.max_by(F.struct(*docs.columns), F.struct("arrived_at", "retweet")).alias("doc"))
        files.write_index_documents(latest.select("doc.*"), f"{out_dir}/bulk", index, batch_id, version="arrived_at")
        write_closed_windows(batch, batch_id, out_dir)
        post_ops.delivery_ledger(batch, archive_terms).write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")
        docs.unpersist()
        batch.unpersist()

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per 5 s of arrival, what the hub handed to each output."""
    return post_ops.ledger_totals(files.read_or_empty(
        spark, f"{out_dir}/ledger", "batch_time timestamp, id bigint, posts bigint, archived bigint, tags bigint"))


# --- sentiment per minute ----------------------------------------------------

def sentiment_minutes_stream(posts: DataFrame, lexicon: DataFrame, delay: int = 10) -> DataFrame:
    """Label counts per minute of arrival; each row is scored by expressions
    over the inlined lexicon, so the only state is the minute counts."""
    lex = sent_ops.lexicon_map(lexicon)
    scored = posts.select("arrived_at", sent_ops.text_sentiment_expr(F.col("text"), lex)["sentiment"]
                          .alias("sentiment"))
    counts = (scored.withWatermark("arrived_at", f"{delay} seconds")
              .groupBy(F.window("arrived_at", "60 seconds"), "sentiment")
              .agg(F.count(F.lit(1)).alias("posts")))
    return counts.select(F.col("window.start").alias("minute_start"), "sentiment", "posts")


def start_sentiment_minutes(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                            lexicon: DataFrame, delay: int = 10, max_files: int | None = None, available_now: bool = False,
                            interval: str | None = None) -> StreamingQuery:
    counts = sentiment_minutes_stream(read_posts_stream(spark, posts_path, max_files_per_trigger=max_files), lexicon, delay)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/minutes").option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


# --- feed ingestion ----------------------------------------------------------

MESSAGES_SCHEMA = "msg_offset bigint, received_at timestamp, value string"


def start_ingest(spark: SparkSession, messages_path: str, out_dir: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Parses raw messages into ``<out_dir>/posts`` and quarantines the rest in
    ``<out_dir>/quarantine`` with their reason, per batch id."""
    messages = stream_reader(spark, messages_path, MESSAGES_SCHEMA, max_files_per_trigger=max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = feed_ops.classify_messages(batch).persist()
        feed_ops.parse_posts(classified).write.mode("overwrite").parquet(
            f"{out_dir}/posts/batch_id={batch_id}")
        feed_ops.quarantine(classified).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}")
        classified.unpersist()

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# --- records -----------------------------------------------------------------

def start_records(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Appends every post as a JSON record; the file sink's log keeps a restart
    from repeating a record."""
    posts = read_posts_stream(spark, posts_path, max_files_per_trigger=max_files)
    writer = (posts.writeStream.format("json").option("timestampFormat", files.JSON_TIME)
              .option("path", f"{out_dir}/records").option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_following(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, available_now: bool = False,
                    interval: str | None = None) -> StreamingQuery:
    """Appends each post of feed files that keep growing to ``<out_dir>/posts``, stamped with its arrival."""
    writer = (follow_posts(spark, feed_dir).writeStream.format("parquet").option("path", f"{out_dir}/posts")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_preview(spark: SparkSession, posts_path: str, out_dir: str, checkpoint: str, rows: int = 10,
                  max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Shows the first ``rows`` posts of each micro-batch on the console and keeps
    them in ``<out_dir>/preview/batch_id=N``."""
    posts = read_posts_stream(spark, posts_path, max_files_per_trigger=max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.limit(rows).persist()
        first.show(rows, truncate=80)
        first.write.mode("overwrite").parquet(f"{out_dir}/preview/batch_id={batch_id}")
        first.unpersist()

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# --- current posts -----------------------------------------------------------

def start_current_posts(spark: SparkSession, posts_path: str, table_dir: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Upserts the latest delivery of each post id into a current-posts table.

    The table is merged on read: each batch writes its own latest deliveries
    to ``<table_dir>/batch_id=N`` (a replay rewrites that folder), and
    :func:`read_current_posts` keeps, per id, the delivery with the greatest
    arrival time and retweet count.  A replayed or older delivery therefore
    changes nothing.  :func:`compact_current_posts` folds the batches into one
    folder when they pile up.
    """
    posts = read_posts_stream(spark, posts_path, max_files_per_trigger=max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        post_ops.latest_versions(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-posts table: one row per id, its latest delivery."""
    rows = files.read_or_empty(spark, table_dir, POSTS_SCHEMA)
    return post_ops.latest_versions(rows.select(*POSTS_SCHEMA.fieldNames()))


def compact_current_posts(spark: SparkSession, table_dir: str, target_dir: str) -> None:
    """Writes the merged current posts to ``target_dir`` as one folder."""
    read_current_posts(spark, table_dir).write.mode("overwrite").parquet(f"{target_dir}/batch_id=0")
