"""Streams equal batch results, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from postpulse.operators import trends as T
from postpulse.schema import POSTS_SCHEMA
from postpulse.sinks import files
from postpulse.sources.profiles import read_language_profiles, save_language_profiles
from postpulse.operators.language import fit_profiles
from postpulse.streaming import jobs
from postpulse.streaming.rings import best_per_window


def land(spark, posts, folder, name):
    """Writes one parquet file and places it directly in the watched folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    posts.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(os.path.join(staging, "out")):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staging, "out", f), os.path.join(folder, f"{name}.parquet"))


def test_trend_stream_survives_restart(spark, sf001):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf001}/posts.parquet")
    ordered = posts.orderBy("arrived_at")
    middle = ordered.select(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    first = posts.where(F.unix_micros("arrived_at") <= middle)
    second = posts.where(F.unix_micros("arrived_at") > middle)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    land(spark, first, landing, "part1")
    jobs.start_trends(spark, landing, out, ck, lengths=(30, 10), k=10, print_reports=False,
                      available_now=True).awaitTermination()
    land(spark, second, landing, "part2")
    jobs.start_trends(spark, landing, out, ck, lengths=(30, 10), k=10, print_reports=False,
                      available_now=True).awaitTermination()
    jobs.start_trends(spark, landing, out, ck, lengths=(30, 10), k=10, print_reports=False,
                      available_now=True).awaitTermination()
    got = files.read_trends(spark, os.path.join(out, "trends"))
    top = posts.agg(F.max("arrived_at")).first()[0] - dt.timedelta(seconds=10)
    expected = None
    for length in (30, 10):
        e = (T.trends(posts, length, 2, 10).where(F.col("window_end") <= F.lit(top))
             .select(F.lit(length).alias("window_length"), "*"))
        expected = e if expected is None else expected.unionByName(e)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_minute_stream_counts_closed_minutes(spark, sf001):
    posts_path = f"{sf001}/posts.parquet"
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    work = tempfile.mkdtemp(prefix="minutes-")
    jobs.start_sentiment_minutes(spark, posts_path, work, os.path.join(work, "ck"), lexicon,
                                 available_now=True).awaitTermination()
    got = spark.read.parquet(os.path.join(work, "minutes"))
    posts = spark.read.schema(POSTS_SCHEMA).parquet(posts_path)
    limit = posts.agg(F.max("arrived_at")).first()[0] - dt.timedelta(seconds=10)
    closed = posts.where(F.col("arrived_at") < F.lit(limit.replace(second=0, microsecond=0)))
    assert got.agg(F.sum("posts")).first()[0] == closed.count()
    labels = {"NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"}
    assert {r.sentiment for r in got.collect()} <= labels


def test_profile_files_round_trip(spark, sf001):
    fitted = fit_profiles(spark.read.parquet(f"{sf001}/lang_samples.parquet"))
    work = tempfile.mkdtemp(prefix="profiles-")
    save_language_profiles(fitted, os.path.join(work, "p"), fmt="json")
    back = read_language_profiles(spark, os.path.join(work, "p"), fmt="json")
    assert back.exceptAll(fitted.select(*back.columns)).count() == 0
    assert fitted.select(*back.columns).exceptAll(back).count() == 0


def invented(spark, rows):
    """Posts made up for the test: (id, seconds after 12:00, text)."""
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    data = [(i, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s), t, None, 0, None, None, None,
             None, None, None, None) for i, s, t in rows]
    return spark.createDataFrame(data, POSTS_SCHEMA)


def test_late_row_does_not_reopen_windows(spark):
    work = tempfile.mkdtemp(prefix="late-")
    landing, out, ck = (os.path.join(work, p) for p in ("landing", "out", "ck"))
    early = invented(spark, [(i, i * 2, "#a #b" if i % 3 else "#b") for i in range(50)])
    land(spark, early, landing, "part1")
    jobs.start_trends(spark, landing, out, ck, lengths=(10,), k=5, print_reports=False,
                      available_now=True).awaitTermination()
    first = files.read_trends(spark, os.path.join(out, "trends"))
    before = first.count()
    land(spark, invented(spark, [(100, 5, "#late"), (101, 300, "#z")]), landing, "part2")
    jobs.start_trends(spark, landing, out, ck, lengths=(10,), k=5, print_reports=False,
                      available_now=True).awaitTermination()
    after = files.read_trends(spark, os.path.join(out, "trends"))
    assert after.where("tag = '#late'").count() == 0
    assert after.groupBy("window_length", "window_start", "rank").count().where("count > 1").count() == 0
    assert after.where(F.col("window_end") <= dt.datetime(2026, 3, 2, 12, 1, 28)).count() == before
    expected = T.trends(early, 10, 2, 5).where(F.col("window_end") <= dt.datetime(2026, 3, 2, 12, 1, 28))
    assert first.drop("window_length").exceptAll(expected).count() == 0
    assert expected.exceptAll(first.drop("window_length")).count() == 0


def test_quiet_windows_are_reported_and_first_reports_come_early(spark, tmp_path):
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))

    def report(rows, name):
        land(spark, invented(spark, rows), landing, name)
        jobs.start_trends(spark, landing, out, ck, lengths=(4,), k=2, terms=["food"], print_reports=False,
                          all_posts_tell_time=True, available_now=True).awaitTermination()

    def lines(kind):
        rows = spark.read.parquet(os.path.join(out, kind)).orderBy("window_end", "line_no").collect()
        return [(r.window_end.minute * 60 + r.window_end.second, r.line.strip()) for r in rows]

    def header(total):
        return f"Popular topics in last 4 seconds ({total} total):"

    # The last post has no tracked term: its tag does not count, but it tells the time.
    report([(1, 1, "food #a #b"), (2, 3, "food #a"), (3, 9, "#other")], "part1")
    early = [(2, header(2)), (2, "#a (1 tweets)"), (2, "#b (1 tweets)"), (4, header(2)), (4, "#a (2 tweets)"), (4, "#b (1 tweets)"),
             (6, header(1)), (6, "#a (1 tweets)"), (8, header(0))]
    assert lines("first_reports") == early
    assert spark.read.parquet(os.path.join(out, "reports")).count() == 0
    # A late post still counts in the final reports; the restarted stream repeats none.
    report([(4, 7, "food #late"), (5, 17, "quiet")], "part2")
    report([(6, 18, None)], "part3")
    assert lines("reports") == early[:-1] + [(8, header(1)), (8, "#late (1 tweets)")]
    assert spark.read.parquet(os.path.join(out, "trends")).where("tag IS NULL").count() == 0


def test_rings_count_as_windows_do():
    draw = random.Random(8)
    rows = [(f"#{draw.randint(0, 12)}", draw.randrange(0, 60, 2), draw.randint(1, 3)) for _ in range(120)]
    tags, slots, n = (np.array(c) for c in zip(*rows))
    for k in (None, 1, 3):
        for end, found, counts, topics in best_per_window(tags, slots, n, range(-4, 90, 2), 10, k):
            held = {}
            for tag, slot, some in rows:
                if end - 10 <= slot < end:
                    held[tag] = held.get(tag, 0) + some
            best = sorted(held.items(), key=lambda c: (-c[1], c[0]))[:k]
            assert (dict(zip(found, counts)), topics) == (dict(best), len(held))
