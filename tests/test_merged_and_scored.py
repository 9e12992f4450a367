"""Merged history, archived documents, influence, versions and learned classes, over a
few rows made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import classifier, history, influence, search, sentiment
from postpulse.schema import POSTS_SCHEMA, TREND_SCHEMA
from postpulse.sinks import files
from postpulse.streaming import jobs
from tests.test_small_posts import START, land, models, post

RECORD = "7|old_name|1|2|3|en||n|{id}|Mon Mar 02 06:00:21 CST 2026|{geo}|-1||4||||{text}|\n"


def record(id, text="", geo=""):
    return RECORD.format(id=id, text=text, geo=geo)


def test_every_delivery_is_indexed_with_its_version_and_own_text(spark, tmp_path, models):
    path = land(spark, tmp_path / "posts", [post(1, 1, "good"), post(1, 1, "good")], [post(1, 0, "bad")])
    jobs.start_index(spark, path, str(tmp_path / "out"), str(tmp_path / "ck"), *models, every_delivery=True, max_files=1,
                     available_now=True).awaitTermination()
    lines = files.read_index_documents(spark, str(tmp_path / "out/bulk")).select("doc_id", "version", *files.source_fields())
    first = lines.agg(F.min("version")).first()[0]
    assert sorted(map(tuple, lines.select("doc_id", F.col("version") - first, "text", "sentiment").collect())) == [
        ("1", 0, "bad", "NEGATIVE"), ("1", 1_000_000, "good", "POSITIVE"), ("1", 1_000_000, "good", "POSITIVE")]


def test_trends_of_a_time_range_read_only_its_folders(spark, tmp_path):
    def at(seconds):
        return START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    saved = spark.createDataFrame([(10, at(s - 10), at(s), 1, "#a", 1, 1) for s in (10, 20, 30, 40)], TREND_SCHEMA)
    path = str(tmp_path / "trends")
    files.write_trends(saved, path)

    def ends(*bounds):
        return sorted(int(r[0]) - int(START.replace(tzinfo=dt.timezone.utc).timestamp()) for r in files.read_trends(
            spark, path, *bounds).select(F.unix_timestamp("window_end")).collect())

    assert ends() == [10, 20, 30, 40]
    assert ends(at(20), at(40)) == [20, 30]
    assert ends(None, at(20)) + ends(at(20), None) == [10, 20, 30, 40]
    assert ends(at(50), None) == []
    plan = files.read_trends(spark, path, at(20), at(40))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_end" in plan


def solved(links, people, damping=0.85):
    """Scores by plain repetition, until nothing changes."""
    scores = dict.fromkeys(people, 1 / len(people))
    for _ in range(500):
        idle = sum(s for a, s in scores.items() if not any(x == a for x, _ in links))
        new = dict.fromkeys(people, (1 - damping + damping * idle) / len(people))
        for (a, b), w in links.items():
            new[b] += damping * scores[a] * w / sum(v for (x, _), v in links.items() if x == a)
        scores = new
    return scores


def told(id, author, retweets=None, answers=None):
    row = post(id, 0, "x") | {"in_reply_to_user_id": answers}
    row["author"] = {"id": author, "screen_name": "made_up"}
    return row | ({"retweeted_status": {"id": 1, "author_id": retweets}} if retweets else {})


@pytest.mark.parametrize("answers", [
    [(1, 2), (1, 3), (2, 1), (3, 1)],                             # two people who both talk with a third
    [(1, 2), (1, 3), (2, 1), (3, 1), (4, 5), (5, 6), (6, 4), (7, 4)],  # and a circle of three with a listener
])
def test_influence_settles_in_conversations(spark, answers):
    posts = [told(k, a, answers=b) for k, (a, b) in enumerate(answers)]
    got = dict(map(tuple, influence.influence_scores(spark.createDataFrame(posts, POSTS_SCHEMA)).collect()))
    assert got == pytest.approx(solved(dict.fromkeys(answers, 1), sorted({a for pair in answers for a in pair})), rel=1e-3)


def test_influence_equals_the_plain_solution(spark):
    posts = [told(1, 1, 2), told(1, 1, 2), told(2, 1, 3, 3), told(3, 1, 3), told(4, 2, 1), told(5, 3, 4), told(6, 5), told(7, 6, 6), told(8, 5, 1, 2)]
    links = {(1, 2): 1, (1, 3): 2, (2, 1): 1, (3, 4): 1, (5, 1): 1, (5, 2): 1}
    got = dict(map(tuple, influence.influence_scores(spark.createDataFrame(posts, POSTS_SCHEMA)).collect()))
    assert got == pytest.approx(solved(links, [1, 2, 3, 4, 5, 6]), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_without_posts_or_links(spark):
    assert influence.influence_scores(spark.createDataFrame([], POSTS_SCHEMA)).count() == 0
    alone = spark.createDataFrame([post(1, 0, "x")], POSTS_SCHEMA)
    assert [tuple(r) for r in influence.influence_scores(alone).collect()] == [(1, 1.0)]


def test_search_ranks_ties_by_id_and_skips_posts_without_the_words(spark):
    posts = spark.createDataFrame([post(1, 0, "Food!"), post(2, 0, "food"), post(3, 0, "a food"), post(4, 0, None), post(5, 0, "other")], POSTS_SCHEMA)
    rows = search.search_posts(posts, ["food", "missing", "FOOD a"], k=2).select("query", "rank", "id").collect()
    assert sorted(map(tuple, rows)) == [("FOOD a", 1, 3), ("FOOD a", 2, 2), ("food", 1, 2), ("food", 2, 1)]


def test_lexicon_accuracy_per_label(spark):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    rows = [(1, "good", 3), (2, "GOOD", 3), (3, "bad. good.", 2), (4, "bad", 3), (5, " \n", 3), (6, None, 3), (7, "good", None), (8, "good", 5)]
    labelled = spark.createDataFrame(rows, "sentence_id bigint, sentence string, label int")
    got = sentiment.class_accuracy(labelled, lexicon).collect()
    assert sorted(map(tuple, got)) == [("2", 1, 1, 1.0), ("3", 3, 2, 2 / 3), ("all", 4, 3, 0.75)]
    assert sentiment.class_accuracy(labelled.limit(0), lexicon).count() == 0


def test_learned_classes_beat_the_commonest_label(spark, sf001):
    labelled = sentiment.usable_labels(spark.read.parquet(f"{sf001}/labelled_sentences.parquet"))
    model = classifier.fit_classifier(labelled.where("sentence_id % 2 = 0"))
    held_out = classifier.classify(labelled.where("sentence_id % 2 = 1"), model, "predicted")
    right = held_out.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    commonest = held_out.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right >= commonest + 0.1
    shouted = held_out.withColumn("sentence", F.concat(F.lit(" "), F.upper("sentence"), F.lit("\n"))).drop("predicted")
    assert classifier.classify(shouted, model, "again").join(held_out, "sentence_id").where("again != predicted").count() == 0
