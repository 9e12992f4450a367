"""Ranks over tables and groups that no single task holds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postpulse.operators.ranking import with_position
from postpulse.operators.trends import rank_topics


def test_positions_follow_the_order(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice([None, 1, 2, 3])) for k in range(500)]
    found = with_position(spark.createDataFrame(rows, "id int, value int").repartition(7),
                          [F.col("value").desc_nulls_last(), F.col("id").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.value) for r in sorted(found, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in found) == list(range(1, 501))


def test_no_rows_have_no_positions(spark):
    empty = spark.createDataFrame([], "id int")
    assert with_position(empty, [F.col("id")]).collect() == []


def test_a_window_with_nearly_all_tags_is_ranked_exactly(spark):
    draw = random.Random(6)
    counts = [(0 if k % 50 else k, f"#t{k}", draw.randint(1, 9)) for k in range(3000)]
    ranked = rank_topics(spark.createDataFrame(counts, "window_start int, tag string, n int")).collect()
    expected, last = {}, {}
    for start, tag, n in sorted(counts, key=lambda r: (r[0], -r[2], r[1])):
        last[start] = expected[start, tag] = last.get(start, 0) + 1
    assert {(r.window_start, r.tag): r["rank"] for r in ranked} == expected
