"""Sliding-window semantics of the trend operators on small invented posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import trends as T

EPOCH = dt.datetime(1970, 1, 1)


def posts_at(spark, rows):
    """Posts with (id, seconds after an epoch-aligned minute, text)."""
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    data = [(i, base + dt.timedelta(seconds=s), t) for i, s, t in rows]
    return spark.createDataFrame(data, "id bigint, arrived_at timestamp, text string")


def test_occurrence_falls_in_length_over_slide_windows(spark):
    posts = posts_at(spark, [(1, 0, "#a"), (2, 10, "#b")])
    counts = T.windowed_tag_counts(T.hashtag_tokens(posts), 10, 2)
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    a_ends = sorted(r.window_end for r in counts.where("tag = '#a'").collect())
    assert a_ends == [base + dt.timedelta(seconds=s) for s in (2, 4, 6, 8, 10)]
    b_ends = [r.window_end for r in counts.where("tag = '#b'").collect()]
    assert base + dt.timedelta(seconds=10) not in b_ends
    assert counts.agg(F.sum("n")).first()[0] == 2 * 10 // 2


def test_ties_break_by_tag_and_top_k_cuts(spark):
    posts = posts_at(spark, [(1, 1, "#b #a #c #c"), (2, 1, "#d")])
    top = T.trends(posts, 10, 2, 2).where(F.col("window_end") == dt.datetime(2026, 3, 2, 12, 0, 2))
    rows = [(r.rank, r.tag, r.n, r.total_topics) for r in top.orderBy("rank").collect()]
    assert rows == [(1, "#c", 2, 4), (2, "#a", 1, 4)]


def test_fewer_tags_than_k_and_gaps(spark):
    posts = posts_at(spark, [(1, 0, "#x"), (2, 100, "#y")])
    top = T.trends(posts, 10, 2, 5)
    assert top.where("tag = '#x'").count() == 5
    assert top.groupBy("window_start").count().where("count > 1").count() == 0
    assert top.count() == 10


def test_uneven_slide_matches_direct_expansion(spark):
    posts = posts_at(spark, [(1, 1, "#p"), (2, 3, "#p #q"), (3, 7, "#q")])
    fast = T.windowed_tag_counts(T.hashtag_tokens(posts), 9, 3)
    direct = (T.hashtag_tokens(posts)
              .groupBy(F.window("arrived_at", "9 seconds", "3 seconds"), "tag").count()
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "tag", F.col("count").alias("n")))
    assert sorted(fast.collect()) == sorted(direct.collect())


def test_report_lines(spark):
    posts = posts_at(spark, [(1, 1, "#a #a #b")])
    top = T.trends(posts, 10, 2, 5).where(F.col("window_end") == dt.datetime(2026, 3, 2, 12, 0, 2))
    lines = T.trend_report(top, 10).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["\nPopular topics in last 10 seconds (2 total):", "#a (2 tweets)",
                                       "#b (1 tweets)"]
