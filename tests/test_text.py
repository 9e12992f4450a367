"""Token rules: space-split hashtags, the text fallback, the ASCII word filter, keywords."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as tx

# (text, space-split tags, fallback tags, ASCII words)
TOKEN_CASES = [
    ("a #x #X #x", ["#x", "#X", "#x"], ["x", "X", "x"], "a"),
    ("#a, b #", ["#a,", "#"], ["a"], "b"),
    ("one\n#two", [], ["two"], ""),
    ("#a\nb c", ["#a\nb"], ["a"], "c"),
    ("#a#b (#c)", ["#a#b"], ["a", "c"], ""),
    ("#1 #é x#y http://a.b/#z", ["#1", "#é"], ["é"], ""),
    ("Hello, big  world", [], [], "big world"),
    ("café ok\n 42", [], [], "42"),
    ("", [], [], ""),
    ("ok #word", ["#word"], ["word"], "ok"),
    ("ok http://google.com", [], [], "ok"),
]


@pytest.fixture(scope="module")
def token_rows(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TOKEN_CASES], "text string")
    return df.select("text", tx.space_hashtags("text").alias("tags"),
                     tx.text_hashtags("text").alias("fallback"),
                     tx.only_words("text").alias("words")).collect()


def test_space_split_hashtags(token_rows):
    for row, (_, tags, _, _) in zip(token_rows, TOKEN_CASES):
        assert row.tags == tags, row.text


def test_text_fallback_hashtags(token_rows):
    for row, (_, _, fallback, _) in zip(token_rows, TOKEN_CASES):
        assert row.fallback == fallback, row.text


def test_only_words(token_rows):
    for row, (_, _, _, words) in zip(token_rows, TOKEN_CASES):
        assert row.words == words, row.text


def test_only_words_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([("a b! c\td 9",), (None,), ("x  y",)], "text string")
    once = df.select(tx.only_words("text").alias("t"))
    twice = once.select(tx.only_words("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]
    assert once.collect()[1].t is None


def test_entities_win_over_text(spark):
    df = spark.createDataFrame(
        [(["Food", "x"], "#other"), ([], "#other"), (None, "#other #b"), (None, None)],
        "ents array<string>, text string")
    df = df.select(F.transform("ents", lambda e: F.struct(e.alias("text"))).alias("hashtag_entities"), "text")
    got = [r.h for r in df.select(tx.post_hashtags().alias("h")).collect()]
    assert got == [["Food", "x"], [], ["other", "b"], []]


def test_keyword_matching(spark):
    rows = [("FOOD",), ("#food",), ("food!",), ("seafood",), ("healthy eating and food",),
            ("food is healthy",), ("healthy",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    one = [r.text for r in df.where(tx.matches_any_term("text", ["food"])).collect()]
    assert one == ["FOOD", "#food", "food!", "healthy eating and food", "food is healthy"]
    two = [r.text for r in df.where(tx.matches_any_term("text", ["healthy food"])).collect()]
    assert two == ["healthy eating and food", "food is healthy"]
    assert df.where(tx.matches_any_term("text", [])).count() == len(rows)
