"""Streams and operators over a few posts made up for these tests, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import enrich, feed, language, sentiment, trends
from postpulse.schema import POSTS_SCHEMA
from postpulse.session import checked_broadcast
from postpulse.streaming import jobs

START = dt.datetime(2026, 3, 2, 12, 0, 0)


def post(id, seconds, text, retweets=0):
    at = START + dt.timedelta(seconds=seconds)
    row = dict.fromkeys(POSTS_SCHEMA.fieldNames())
    author = {"id": 1, "screen_name": "made_up", "name": "Made Up"}
    return row | {"id": id, "created_at": START, "arrived_at": at, "text": text, "retweet_count": retweets, "author": author}


def land(spark, folder, *files):
    for rows in files:
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


@pytest.fixture(scope="module")
def models(spark):
    profiles = language.fit_profiles(spark.createDataFrame([(1, "en", "the good food"), (2, "es", "la comida buena")],
                                                           "sample_id bigint, lang string, text string"))
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    return profiles, lexicon


def test_last_post_without_hashtag_closes_windows(spark, tmp_path):
    path = land(spark, tmp_path / "posts", [post(1, 0, "#a #b"), post(2, 3, "#a"), post(3, 30, None)])
    jobs.start_trends(spark, path, str(tmp_path / "out"), str(tmp_path / "ck"), lengths=(10,), slide=10,
                      print_reports=False, available_now=True).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out/trends")).select("rank", "tag", "n", "total_topics").collect()
    assert sorted(map(tuple, rows)) == [(1, "#a", 2, 2), (2, "#b", 1, 2)]


def test_console_report_shows_every_line(spark, tmp_path, capfd):
    tags = " ".join(f"#t{k}" for k in range(10))
    path = land(spark, tmp_path / "posts", [post(1, 0, tags), post(2, 10, tags), post(3, 60, "x")])
    jobs.start_trends(spark, path, str(tmp_path / "out"), str(tmp_path / "ck"), lengths=(10,), slide=10,
                      available_now=True).awaitTermination()
    assert capfd.readouterr().out.count("#t") == 20


def test_older_delivery_in_a_later_batch_does_not_win(spark, tmp_path, models):
    newer, older = [post(1, 60, "new text", 5)], [post(1, 10, "old text")]
    path = land(spark, tmp_path / "posts", newer, older)
    jobs.start_index(spark, path, str(tmp_path / "out"), str(tmp_path / "ck"), *models, max_files=1,
                     available_now=True).awaitTermination()
    assert len(list((tmp_path / "out/bulk").glob("batch_id=*"))) == 2
    rows = jobs.read_index(spark, str(tmp_path / "out/bulk")).select(F.get_json_object("source", "$.text")).collect()
    assert [r[0] for r in rows] == ["new text"]


def test_lexicon_of_a_thousand_words(spark, tmp_path):
    lexicon = spark.createDataFrame([(f"word{k}", k % 5 - 2) for k in range(1000)], "word string, polarity int")
    posts = [post(1, 0, "word4 word999."), post(2, 1, "word0 word5"), post(3, 2, "other"), post(4, 100, "")]
    path = land(spark, tmp_path / "posts", posts)
    labels = sentiment.detect_sentiment(spark.read.parquet(path), lexicon).select("id", "sentiment").collect()
    # Classes 4, 1, 2 and none.
    assert dict(map(tuple, labels)) == {1: "VERY_POSITIVE", 2: "NEGATIVE", 3: "NEUTRAL", 4: "NOT_UNDERSTOOD"}
    jobs.start_sentiment_minutes(spark, path, str(tmp_path / "out"), str(tmp_path / "ck"), lexicon,
                                 available_now=True).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out/minutes")).select("sentiment", "posts").collect()
    assert dict(map(tuple, rows)) == {"VERY_POSITIVE": 1, "NEGATIVE": 1, "NEUTRAL": 1}


def test_tied_deliveries_take_the_greatest_text(spark, models):
    posts = spark.createDataFrame([post(1, 0, "bad"), post(1, 0, "good")], POSTS_SCHEMA)
    docs = enrich.enrich_posts(posts, *models).select("text", "sentiment").collect()
    assert sorted(map(tuple, docs)) == [("bad", "POSITIVE"), ("good", "POSITIVE")]


def test_feed_takes_one_object_with_fitting_texts(spark):
    # Corrupted on purpose.
    good = '{"id":1,"created_at":"2026-03-02T12:00:01Z","text":"x"}'
    values = [good, good + good, good + " {}", good.replace('"x"', "5"), good.replace('"x"', '{"a":1}'), good.replace('"x"', "null"), good[:-5]]
    messages = spark.createDataFrame([(k, START, v) for k, v in enumerate(values)], jobs.MESSAGES_SCHEMA)
    reasons = feed.classify_messages(messages).orderBy("msg_offset").select("reason").collect()
    assert [r[0] for r in reasons] == [None, "malformed", "malformed", "invalid", "invalid", None, "malformed"]


def test_grams_are_whole_characters(spark):
    grams = spark.range(1).select(F.explode(language.gram_array(F.lit(" a\U00020000b "))).alias("g")).collect()
    assert sorted(g[0] for g in grams) == sorted(
        ["a", "\U00020000", "b", " a", "a\U00020000", "\U00020000b", "b ", " a\U00020000", "a\U00020000b", "\U00020000b "])


def test_top_tags_of_a_window_with_many_tags(spark):
    counts = spark.range(500).select(F.lit(START).alias("window_start"), F.concat(F.lit("#"), F.lpad("id", 3, "0")).alias("tag"),
                                     (F.col("id") % 100).alias("n"))
    rows = trends.top_topics(counts, k=7).orderBy("rank").select("rank", "tag", "n", "total_topics").collect()
    assert [tuple(r) for r in rows] == [(1, "#099", 99, 500), (2, "#199", 99, 500), (3, "#299", 99, 500), (4, "#399", 99, 500),
                                        (5, "#499", 99, 500), (6, "#098", 98, 500), (7, "#198", 98, 500)]


def test_models_are_broadcast_by_size(spark):
    assert "broadcast" in checked_broadcast(spark.range(3))._jdf.queryExecution().logical().toString()
    assert "broadcast" not in checked_broadcast(spark.range(3), 8 * 53, 2_000_000)._jdf.queryExecution().logical().toString()
