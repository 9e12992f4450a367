"""Approximate queries stay inside their error bounds against exact answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from postpulse.operators import trends as T
from postpulse.plans import posts as P
from postpulse.plans import trends as TP
from postpulse.schema import POSTS_SCHEMA


def test_heavy_hitters_bounds(spark, sf001):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf001}/posts.parquet")
    exact = {r.tag: r["count"] for r in T.hashtag_tokens(posts).groupBy("tag").count().collect()}
    n = sum(exact.values())
    got = {r.tag: r.approx_n for r in P.heavy_hitter_tags(spark, sf001).collect()}
    assert all(tag in got for tag, c in exact.items() if c >= 0.01 * n)
    assert all(exact[tag] >= 0.005 * n for tag in got)
    assert all(abs(got[tag] - exact[tag]) <= 0.001 * n for tag in got)


def test_approx_topic_totals_within_five_percent(spark, sf001):
    exact = {(r.window_start, r.window_end): r.total_topics for r in TP.window_topic_totals(spark, sf001).collect()}
    got = {(r.window_start, r.window_end): r.approx_topics for r in TP.approx_topic_totals(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_authors_within_five_percent(spark, sf001):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf001}/posts.parquet")
    us = F.unix_micros("arrived_at")
    exact = {r.w: r.a for r in posts.groupBy(F.timestamp_micros(us - F.pmod(us, F.lit(600_000_000))).alias("w"))
             .agg(F.count_distinct("author.id").alias("a")).collect()}
    got = {r.window_start: r.approx_authors for r in P.approx_distinct_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_delay_quantiles_are_ranked_delays(spark, sf001):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{sf001}/posts.parquet").collect()
    by_minute = {}
    for r in posts:
        minute = r.created_at.replace(second=0, microsecond=0)
        delay = (r.arrived_at - r.created_at) / dt.timedelta(seconds=1)
        by_minute.setdefault(minute, []).append(delay)
    for row in P.arrival_delay_quantiles(spark, sf001).collect():
        delays = sorted(by_minute[row.minute_start])
        n = len(delays)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, d in enumerate(delays) if math.isclose(d, value, abs_tol=1e-6)]
            assert ranks, (row.minute_start, q, value)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
