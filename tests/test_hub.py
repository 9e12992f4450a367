"""The hub's outputs equal those of the single jobs, batch by batch and after a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from postpulse.operators import trends as T
from postpulse.plans.streams import _models
from postpulse.schema import ARCHIVE_COLUMNS, POSTS_SCHEMA
from postpulse.sinks import files
from postpulse.streaming import jobs
from postpulse.streaming.windows import write_closed_windows
from tests.test_streams import land


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def expected_trends(posts, k=10):
    top = posts.agg(F.max("arrived_at")).first()[0] - dt.timedelta(seconds=10)
    both = [T.trends(posts, length, 2, k).where(F.col("window_end") <= F.lit(top)).select(F.lit(length).alias("window_length"), "*")
            for length in (30, 10)]
    return both[0].unionByName(both[1])


def test_hub_equals_the_single_jobs(spark, sf0001, tmp_path):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf0001}/posts.parquet")
    cuts = [0, *posts.select(F.percentile_approx(F.unix_micros("arrived_at"), [0.3, 0.6])).first()[0], 1 << 62]
    landing, out, models = str(tmp_path / "landing"), str(tmp_path / "hub"), _models(spark, sf0001)
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        at = F.unix_micros("arrived_at")
        land(spark, posts.where((at > low) & (at <= high)), landing, f"part{k}")
        jobs.start_hub(spark, landing, out, f"{out}/ck", *models, available_now=True).awaitTermination()

    once = dict(max_files=1, available_now=True)
    single = str(tmp_path / "single")
    jobs.await_all(jobs.start_archive(spark, landing, single, f"{single}/ck-archive", preview=False, **once))
    jobs.start_index(spark, landing, single, f"{single}/ck-index", *models, **once).awaitTermination()
    jobs.start_sentiment_feed(spark, landing, single, f"{single}/ck-feed", *models, **once).awaitTermination()

    columns = [*ARCHIVE_COLUMNS, "batch_time"]
    assert same(files.read_archive(spark, f"{out}/archive").select(columns), files.read_archive(spark, f"{single}/archive").select(columns))
    assert same(jobs.read_index(spark, f"{out}/bulk"), jobs.read_index(spark, f"{single}/bulk"))
    schema = "id bigint, value string"
    assert same(*(files.read_messages(spark, f"{folder}/messages", schema=schema).select("id", "value") for folder in (out, single)))
    assert same(files.read_trends(spark, f"{out}/trends"), expected_trends(posts))
    totals = jobs.read_ledger(spark, out).agg(F.sum("posts"), F.sum("tags"), F.sum("archived")).first()
    assert tuple(totals) == (posts.count(), T.hashtag_tokens(posts).count(), files.read_archive(spark, f"{single}/archive").count())


def test_a_repeated_batch_closes_the_same_windows(spark, sf0001, tmp_path):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf0001}/posts.parquet")
    middle = posts.select(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    halves = [posts.where(F.unix_micros("arrived_at") <= middle), posts.where(F.unix_micros("arrived_at") > middle)]
    out = str(tmp_path)
    for batch_id in (0, 0, 1, 1):
        write_closed_windows(halves[batch_id], batch_id, out)
    write_closed_windows(posts.limit(0), 2, out)
    assert same(files.read_trends(spark, os.path.join(out, "trends")), expected_trends(posts))


def test_a_count_beyond_int_reaches_every_output(spark, sf0001, tmp_path):
    """The post is made up for the test: retweeted more often than an int can count."""
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf0001}/posts.parquet").limit(1)
    posts = posts.withColumns({"text": F.lit("healthy #food"), "retweet_count": F.lit(3_000_000_000)})
    landing, out = str(tmp_path / "landing"), str(tmp_path / "hub")
    land(spark, posts, landing, "part0")
    jobs.start_hub(spark, landing, out, f"{out}/ck", *_models(spark, sf0001), available_now=True).awaitTermination()
    assert [r.tweet_RetweetCount for r in files.read_archive(spark, f"{out}/archive").collect()] == [None]
    assert [r.retweet for r in jobs.read_index(spark, f"{out}/bulk").select(*files.source_fields()).collect()] == [3_000_000_000]
    assert [tuple(r)[1:] for r in jobs.read_ledger(spark, out).collect()] == [(1, 1, 1, 1)]
