"""Terms matched all at once equal terms tracked one by one, over texts made up for the test."""

from __future__ import annotations

import random

from postpulse.operators.alerts import match_terms
from postpulse.operators.posts import track_keywords


def test_terms_match_as_tracked_alone(spark):
    draw = random.Random(9)
    words = ["Ann", "lee", "food", "über", "x_1", "the"]
    texts = [(k, draw.choice([" ", ".", "@", " - "]).join(draw.choices(words, k=draw.randint(1, 4)))) for k in range(60)]
    posts = spark.createDataFrame([*texts, texts[0], (98, None), (99, "")], "id int, text string")
    terms = ["ann.lee", "Lee Ann", "FOOD", "food", "Über", "x_1 the", "missing", "the missing", "...", "", "the the"]
    got = match_terms(posts, spark.createDataFrame([(t,) for t in [*terms, None]], "term string")).collect()
    expected = {(t.lower(), r.id) for t in terms if t.strip(".") for r in track_keywords(posts, [t]).collect()}
    assert sorted(map(tuple, got)) == sorted(expected)


def test_ten_thousand_terms_of_several_words(spark):
    posts = spark.createDataFrame([(k, f"w{k % 100} v{k % 97} food") for k in range(1000)], "id int, text string")
    terms = [(f"V{b} food w{a}",) for a in range(100) for b in range(100)]
    got = match_terms(posts, spark.createDataFrame(terms, "term string")).collect()
    assert {(r.term, r.id) for r in got} == {(f"v{k % 97} food w{k % 100}", k) for k in range(1000)}
