"""Sentence scoring, roll-ups and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import sentiment as S

# A small lexicon made up for these tests.
LEXICON = [("nice", 1), ("good", 1), ("sad", -1), ("frustrated", -1), ("bad", -1), ("awful", -2),
           ("boring", -1), ("lovely", 1), ("fine", 0), ("Great ", 2), ("great", 2), ("meh", None)]

# Invented texts and the label each must get.
CASES = [
    ("", "NOT_UNDERSTOOD"),
    ("I am feeling very sad and frustrated.", "NEGATIVE"),
    ("I'm watching a movie", "NEUTRAL"),
    ("It was a nice experience.", "POSITIVE"),
    ("It was a very nice experience.", "VERY_POSITIVE"),
    ("  The plot was not good at all.\nMost scenes were bad and boring, a few were fine.\n"
     "The music was awful but the ending was lovely.  ", "NEGATIVE"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, polarity int")


def posts_of(spark, texts):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame([(i, base, 0, t) for i, t in enumerate(texts)],
                                 "id bigint, arrived_at timestamp, retweet_count bigint, text string")


def test_labels_of_example_texts(spark, lexicon):
    posts = posts_of(spark, [t for t, _ in CASES])
    got = {r.id: r.sentiment for r in S.detect_sentiment(posts, lexicon).collect()}
    assert [got[i] for i in range(len(CASES))] == [e for _, e in CASES]


def test_sentence_scorers_agree(spark, lexicon, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("id", "arrived_at", "retweet_count", "text")
    sentences = S.split_sentences(S.latest_texts(posts))
    a = S.score_sentences(sentences, lexicon)
    b = S.score_sentences_by_join(sentences, lexicon)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sentence_classes(spark, lexicon):
    texts = ["Not good.", "Really awful. It is bad.", "not not good", "not bad but good", "fine"]
    sentences = S.split_sentences(S.latest_texts(posts_of(spark, texts)))
    scores = {(r.id, r.pos): r.score for r in S.score_sentences(sentences, lexicon).collect()}
    assert scores[(0, 0)] == 1
    assert scores[(1, 0)] == 0 and scores[(1, 1)] == 1
    assert scores[(2, 0)] == 3
    assert scores[(3, 0)] == 3
    assert scores[(4, 0)] == 2


def test_split_sentences_positions_and_utf16_sizes(spark):
    texts = ["  It was nice.  Really awful!\nOk ", "one 🍎. two", None, "   "]
    rows = S.split_sentences(S.latest_texts(posts_of(spark, texts))).orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.sentence, r.size) for r in rows] == [
        (0, 0, "It was nice.", 12), (0, 1, "Really awful!", 13), (0, 2, "Ok", 2),
        (1, 0, "one 🍎.", 7), (1, 1, "two", 3)]


# (score, size) pairs per id, and the expected mean, weighted, main, label.
ROLLUPS = [
    ([], (-1, -1, -1, "NOT_UNDERSTOOD")),
    ([(0, 10)], (0, 0, 0, "NOT_UNDERSTOOD")),
    ([(0, 10), (1, 10)], (0.5, 0.5, 0, "VERY_NEGATIVE")),
    ([(1, 10)], (1, 1, 1, "NEGATIVE")),
    ([(4, 10), (1, 30)], (2.5, 1.75, 1, "NEGATIVE")),
    ([(3, 10), (1, 10)], (2, 2, 3, "NEUTRAL")),
    ([(3, 10)], (3, 3, 3, "POSITIVE")),
    ([(4, 90), (3, 10)], (3.5, 3.9, 4, "POSITIVE")),
    ([(4, 10)], (4, 4, 4, "VERY_POSITIVE")),
]


def test_rollups(spark):
    rows = []
    for i, (pairs, _) in enumerate(ROLLUPS):
        if not pairs:
            rows.append((i, 0, "x", 5, None))
        for pos, (score, size) in enumerate(pairs):
            rows.append((i, pos, "s", size, score))
            rows.append((i, pos, "s", size, score))
    scores = spark.createDataFrame(rows, "id bigint, pos int, sentence string, size int, score int")
    got = {r.id: (r.mean, r.weighted, r.main, r.sentiment) for r in S.rollup_scores(scores).collect()}
    for i, (_, expected) in enumerate(ROLLUPS):
        mean, weighted, main, label = got[i]
        assert (round(mean, 9), round(weighted, 9), main, label) == expected, i


def test_label_boundaries(spark):
    values = [-1.0, 0.0, 0.5, 1.0, 1.99, 2.0, 3.0, 4.0, 4.99, 5.0, 7.0, float("nan"), None]
    expected = ["NOT_UNDERSTOOD", "NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEGATIVE", "NEUTRAL",
                "POSITIVE", "VERY_POSITIVE", "VERY_POSITIVE", "NOT_UNDERSTOOD", "NOT_UNDERSTOOD",
                "NOT_UNDERSTOOD", "NOT_UNDERSTOOD"]
    df = spark.createDataFrame([(v,) for v in values], "w double")
    assert [r.s for r in df.select(S.sentiment_label(F.col("w")).alias("s")).collect()] == expected


def test_expression_scorer_equals_join_scorer(spark, lexicon, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("id", "arrived_at", "retweet_count", "text")
    lex = S.lexicon_map(lexicon)
    by_expr = (S.latest_texts(posts).select("id", S.text_sentiment_expr(F.col("text"), lex).alias("s"))
               .select("id", "s.*"))
    by_join = S.post_sentiment_by_join(posts, lexicon)
    assert by_expr.exceptAll(by_join).count() == 0
    assert by_join.exceptAll(by_expr).count() == 0


def test_repeated_rows_share_their_id_values(spark, lexicon):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(1, base, 0, "It was nice."), (1, base, 0, "It was nice."),
            (1, base + dt.timedelta(seconds=5), 3, "It was awful."), (2, base, 0, None)]
    posts = spark.createDataFrame(rows, "id bigint, arrived_at timestamp, retweet_count bigint, text string")
    got = S.detect_sentiment(posts, lexicon).select("id", "sentiment", "weighted").collect()
    assert len(got) == 4
    assert {r.sentiment for r in got if r.id == 1} == {"NEGATIVE"}
    assert [(r.sentiment, r.weighted) for r in got if r.id == 2] == [("NOT_UNDERSTOOD", -1.0)]
