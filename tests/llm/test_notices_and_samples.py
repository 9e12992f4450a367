"""License notices, whitening and resampling against plain versions, over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import licenses, queries, resampling, whitening

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The last columns clash with names that the operators use inside.
DOCS = "doc_id bigint, text string, notices string, weight string, id string, rank int, place string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def documents(spark, texts, tmp_path):
    spark.createDataFrame([(k, t, "x", "y", "z", 0, None) for k, t in enumerate(texts)], DOCS).write.parquet(
        f"{tmp_path}/documents.parquet")
    return str(tmp_path)


# Made-up texts around real notice names.
NOTICE_TEXTS = [
    "Released under the MIT License.", "MIT-License; mit\nlicense (MIT license)", "the apache licence and an Apache  License",
    "GNU General Public License, and the general publik license", "emit license", "mit licenses", "a permit license", None, "", "?! ",
    "apache license apache license general public license", "MİT license é mit license",
    "Permission is herby granted, free of charge, to any person obtaning a copy", "mit license " * 3000, "no notice here " * 5000,
]


def test_notices_match_a_plain_search(spark, tmp_path):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    draw = random.Random(1)
    words = ["mit", "license", "apache", "general", "public", "Licence", "the", "é", "7"]
    texts = NOTICE_TEXTS + [draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(200)]
    got = {r.doc_id: r for r in queries.license_notices(spark, documents(spark, texts, tmp_path)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        found = re.findall(WORD, lower(text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(found))
                  if found[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        row = got[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))
        assert {b for _, b in places} <= set(row["labels"].split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row["labels"])


def test_notices_report_edits_and_spans():
    finder = licenses.NoticeFinder()
    text = "so: permission is herby granted, free of charge, to any person obtaning a copy!"
    _, (notice,) = finder.find(text)
    assert (notice["label"], notice["edits"], notice["first_word"]) == ("mit", 2, 1)
    assert text[notice["start"]:notice["end"]] == text[4:-1]
    assert finder.find("an apache licence")[1][0]["edits"] == 1
    assert finder.find("emit license, mit licenses and a permit license")[1] == []


def test_every_notice_within_its_edits_is_found():
    """Random edits up to the bound never hide a notice: one seed piece always stays."""
    draw = random.Random(2)
    finder = licenses.NoticeFinder()
    for label, notice in licenses.NOTICES:
        for _ in range(40):
            text = notice
            for _ in range(draw.randint(0, len(notice) // licenses.CHARS_PER_EDIT)):
                # Inside words only: a lost one-letter word would take a space along, a second edit.
                at = draw.choice([k for k in range(1, len(text) - 1) if text[k - 1:k + 2].isalnum()])
                text = text[:at] + draw.choice(["", "q", text[at] + "q"]) + text[at + 1:]
            assert label in {n["label"] for n in finder.find(f"x1 {text} x2")[1]}, text


def embeddings(spark, rows, tmp_path):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, whitened string, deviation int").repartition(3) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_whitening_matches_exact_covariances(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * [1, 1, 1, 1, 1, 40]).astype(np.float32).tolist()
    vectors += vectors[:20]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], []]
    rows = [(k, v, 1, "w", 0) for k, v in enumerate(vectors + odd)]
    got = queries.whitened_embeddings(spark, embeddings(spark, rows, tmp_path)).collect()

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = [[Fraction(n * a - s, n) for a, s in zip(row, sums)] for row in x]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(6)] for i in range(6)])
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    expected = np.array(centred, float) @ components / np.sqrt(variances)

    assert len(got) == n * 6 and {r.n for r in got} == {n}
    assert got[0].identity_error < 1e-9
    table = np.zeros((n, 6))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
    signs = np.sign((table * expected).sum(axis=0))
    np.testing.assert_allclose(table * signs, expected, atol=1e-8)


def test_dimensions_without_spread_give_no_component(spark, tmp_path):
    rows = [(k, [float(k % 5), 1.0, float(k % 5)], 1, "w", 0) for k in range(50)]
    got = queries.whitened_embeddings(spark, embeddings(spark, rows, tmp_path)).collect()
    assert {r.component for r in got} == {1} and got[0].explained == pytest.approx(1)


def test_no_vectors_give_no_rows(spark, tmp_path):
    assert queries.whitened_embeddings(spark, embeddings(spark, [(1, None, 1, "w", 0)], tmp_path)).collect() == []
    alike = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id bigint, embedding array<double>")
    model = whitening.fit_whitening(alike)
    assert [r.whitened for r in whitening.whiten(alike, model).collect()] == [[]] * 4


def test_the_draw_matches_a_plain_version(spark, tmp_path):
    draw = random.Random(4)
    words = ["alpha", "Beta", "gamma", "über", "7up", "x"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(150)]
    texts += [texts[0]] * 5 + [None, "", "--", "a\x00b " * 30, "long " * 30_000]
    goal = ["alpha alpha über"] * 20 + [None]
    folder = documents(spark, texts, tmp_path)
    spark.createDataFrame([(k, t) for k, t in enumerate(goal)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    def buckets(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(WORD, lower(text))]

    corpus, target = (np.bincount(sum(map(buckets, t), []), minlength=10_000).tolist() for t in (texts, goal))
    total, total_target = sum(corpus), sum(target)
    gain = [math.floor(1000 * math.log((t + 1) * (total + 10_000) / ((s + 1) * (total_target + 10_000)))) for s, t in zip(corpus, target)]
    expected = {}
    for k, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets(text))
        expected[k] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    open_ = sorted((k for k in expected if expected[k][0] >= 20), key=lambda k: (-expected[k][2], k))
    for rank, k in enumerate(open_[:10 * len(open_) // 100], 1):
        expected[k][3] = rank
    got = queries.target_sample(spark, folder).collect()
    assert {r.doc_id: [*r][1:] for r in got} == expected

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = resampling.resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in expected if expected[k][3]}


def test_runs_of_words_stay_within_their_text():
    n_words, owner, bucket = resampling.hashed_runs([b"a b c", b"", b"d E", b"f"], longest=3)
    runs = [(0, "a"), (0, "b"), (0, "c"), (2, "d"), (2, "e"), (3, "f"), (0, "a b"), (0, "b c"), (2, "d e"), (0, "a b c")]
    assert n_words.tolist() == [3, 0, 2, 1]
    assert list(zip(owner.tolist(), bucket.tolist())) == [(o, zlib.crc32(r.encode()) % 10_000) for o, r in runs]


def test_empty_tables_are_drawn_from(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.draw_documents(empty, empty).collect() == []
    assert licenses.find_notices(empty).collect() == []
    twice = spark.createDataFrame([(None, "w " * 30), (None, "w " * 30), (1, "w " * 30)], empty.schema)
    drawn = resampling.draw_documents(twice, twice, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]
