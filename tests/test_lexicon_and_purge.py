"""Learned words, removed posts and snapshots, over rows made up for the tests unless a table is named."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import feed, purge, sentiment
from postpulse.operators.lexicon import extend_lexicon
from postpulse.sinks import files


def test_hidden_words_get_their_sign_back(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/../sf0.1/labelled_sentences.parquet").where("sentence_id % 2 = 0")
    lexicon = sentiment.normalize_lexicon(spark.read.parquet(f"{sf001}/lexicon.parquet"))
    hidden = F.pmod(F.xxhash64("word"), F.lit(3)) == 0
    learned = {r.word: r.polarity for r in extend_lexicon(lexicon.where(~hidden), labelled).where("origin = 'learned'").collect()}
    found = [(r.polarity, learned[r.word]) for r in lexicon.where(hidden & (F.col("polarity") != 0)).collect() if r.word in learned]
    assert len(found) >= 5 and sum(a * b > 0 for a, b in found) >= 0.9 * len(found)


def test_the_extended_lexicon_classifies_held_out_sentences_better(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/../sf0.1/labelled_sentences.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    extended = extend_lexicon(lexicon, labelled.where("sentence_id % 2 = 0")).persist()
    odd = labelled.where("sentence_id % 2 = 1")
    before, after = (sentiment.class_accuracy(odd, words).where("label = 'all'").first().accuracy for words in (lexicon, extended))
    assert after >= before + 0.05
    assert extended.groupBy("word").count().where("count > 1").count() == 0
    assert extend_lexicon(lexicon, labelled.limit(0)).where("origin = 'learned'").count() == 0


def test_deleted_posts_are_counted_and_removed(spark):
    t = dt.datetime(2026, 3, 2, 12)
    values = ['{"delete":{"status":{"id":1,"user_id":5}}}', '﻿{"delete":{"status":{"id":1}}}', '{"delete":{"status":{"id":9}}}',
              '{"delete":{"status":{"id":"2"}}}', '{"delete":{"status":{"id":99999999999999999999}}}', '{"delete":{}}', '{"limit":{}}',
              '{"id":3,"delete":{"status":{"id":3}}}', '{"delete":{"status":{"id":4}}} x', '{"delete":{"status":{"id":5.0}}}']
    messages = spark.createDataFrame([(k, t + dt.timedelta(seconds=-k), v) for k, v in enumerate(values)],
                                     "msg_offset bigint, received_at timestamp, value string")
    deleted = purge.deletions(feed.classify_messages(messages))
    assert {tuple(r) for r in deleted.collect()} == {(1, t - dt.timedelta(seconds=1)), (9, t - dt.timedelta(seconds=2))}
    posts = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint")
    report = purge.removal_report(deleted, posts_rows=posts, feed_rows=posts.limit(0)).select("id", "posts_rows", "feed_rows")
    assert sorted(map(tuple, report.collect())) == [(1, 2, 0), (9, 0, 0)]
    assert sorted(str(r.id) for r in purge.without_deleted(posts, deleted).collect()) == ["2", "None"]
    assert purge.delete_lines(deleted.where("id = 1"), "posts").first().value == '{"delete":{"_index":"posts","_id":"1"}}'


def test_a_failed_snapshot_leaves_the_old_one(spark, tmp_path):
    path, schema = str(tmp_path / "snapshot"), "id bigint"
    assert files.read_snapshot(spark, path, schema).count() == 0
    for k in range(4):
        files.write_snapshot(spark.createDataFrame([(k,)], schema), path)
        assert [r.id for r in files.read_snapshot(spark, path, schema).collect()] == [k]
    failing = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id"))
    try:
        files.write_snapshot(failing, path)
    except Exception as err:
        assert "made to fail" in str(err)
    assert [r.id for r in files.read_snapshot(spark, path, schema).collect()] == [3]
