"""The training-data operators over small rows made up for these tests, odd ones included."""

from __future__ import annotations

import io
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from postpulse.llm import (components, embeddings, language, lines, packing, scoring, search, simhash,
                           storage, token_counts, tokens, warc)

# Made-up words; the last columns clash with names that the operators use inside.
DOCS = "doc_id bigint, text string, lang string, source string, row string, size string, id string"


def documents(spark, texts, langs=None):
    draw = random.Random(1)
    return spark.createDataFrame(
        [(k, t, (langs or {}).get(k), draw.choice(["a", "b", None]), "x", "y", "z") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(0)
    words = ["alpha", "beta", "gamma", "delta", "omega", "über", "niño", "4", "!?"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)]
    return [*made, made[0], made[0], None, "", " \n\t ", "one", "long " * 40_000]


def test_components_match_a_search(spark):
    draw = random.Random(2)
    edges = [(draw.randint(0, 80), draw.randint(0, 80)) for _ in range(60)] + [(100, k) for k in range(101, 140)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {n: root[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_covering_masks_avoid_any_two_bits():
    masks = simhash.covering_masks()
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in itertools.combinations(range(64), 2))


def test_fingerprint_links_match_all_pairs(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for base in list(prints)[:10]:
        for _ in range(6):
            base ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(base)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"))
    roots = dict(map(tuple, components.connected_components(links).collect()))
    expected = {p: p for p in signed}
    pairs = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    for _ in signed:
        for a, b in pairs:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert {p: roots.get(p, p) for p in signed} == expected


def test_near_copies_keep_one_document(spark, texts):
    kept = simhash.drop_near_copies(documents(spark, texts))
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 0 in ids and 40 not in ids and 41 not in ids
    assert [i for i in ids if i in (42, 43, 44)] == [42]
    assert simhash.drop_near_copies(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_with_null_and_repeated_ids_keep_one_row(spark):
    rows = [(None, "one two three four"), (7, "one two three four"), (7, "one two three four"), (None, "five"), (None, "five")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(7, "one two three four"), (None, "five")]


def test_batch_size_of_the_session_stays(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.newSession()
    own.conf.set(key, "77")
    storage.short_batches(own.range(1))
    assert own.conf.get(key) == "77"
    fresh = spark.newSession()
    storage.short_batches(fresh.range(1))
    assert fresh.conf.get(key) == str(storage.BATCH_ROWS)


def test_vectors_link_by_cosine(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.01], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], 1), (5, [0.0, 1.0], 0),
            (6, None, 0), (7, [0.0, 0.0], 0), (8, [1.0, None], 0), (9, [float("nan"), 1.0], 0), (10, [1.0, 0.0], None), (11, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.similar_vectors(vectors).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {k: (0, k, True) for k in range(4, 12)}
    assert embeddings.similar_vectors(vectors.limit(0)).count() == 0


def test_links_over_several_cells_and_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 25)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(12)
    centres = draw.normal(size=(40, 5))
    vectors = (centres[draw.integers(0, 40, 400)] + draw.normal(size=(400, 5)) * 0.12).round(3)
    labels = draw.integers(0, 2, 400)
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= embeddings.THRESHOLD) & (labels[:, None] == labels) & ~np.eye(400, dtype=bool)
    root = np.arange(400)
    while True:
        lower = np.minimum(root, np.where(linked, root, 400).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    got = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (int(linked[k].sum()), int(root[k])) for k in range(400)}


def test_repeated_passages_stay_once(spark):
    passage = "".join(f"shared line {k}\n" for k in range(30))
    docs = documents(spark, [passage + "own end", "own start\n" + passage, None, "", "a single line", "a single line"])
    out = {r.doc_id: r.text for r in lines.remove_repeated_chunks(docs).collect()}
    assert out[0] == passage + "own end"
    assert out[1] == "own start\n"
    assert [out[k] for k in range(2, 6)] == [None, "", "a single line", "a single line"]


@pytest.mark.parametrize("n_lines", [1, 2, 3])
def test_short_runs_of_long_lines_stay_once(spark, n_lines):
    draw = random.Random(n_lines)
    made = lambda n: " ".join("".join(draw.choices("abcdefg", k=6)) for _ in range(n))
    passages = ["".join(made(60 // n_lines) + "\n" for _ in range(n_lines)) for _ in range(8)]
    own = [made(9) + "\n" for _ in range(32)]
    docs = documents(spark, [own[2 * k] + passages[k % 8] + own[2 * k + 1] for k in range(16)])
    out = {r.doc_id: r.text for r in lines.remove_repeated_chunks(docs).collect()}
    assert out == {k: own[2 * k] + (passages[k] if k < 8 else "") + own[2 * k + 1] for k in range(16)}


def test_no_repeated_passage_is_left(spark):
    """Against all runs of sentences with over 50 words, of texts made from shared and own sentences."""
    draw = random.Random(21)
    sentence = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(draw.randint(1, 25))) + "."
    shared = [[sentence() for _ in range(draw.randint(3, 12))] for _ in range(6)]
    made = [[s for _ in range(3) for s in [sentence(), *draw.choice(shared), sentence()]] for _ in range(30)]
    docs = documents(spark, [draw.choice([" ", "\n"]).join(t) for t in made]).withColumn("removed_chunks", F.lit("clash"))
    out = lines.remove_repeated_chunks(docs)
    assert out.columns.count("removed_chunks") == 1
    seen, kept = set(), Counter()
    for text in (r.text for r in out.orderBy("doc_id").collect()):
        left = text.split(".")[:-1]
        kept.update(s.strip() for s in left)
        runs = {text_run for a in range(len(left)) for b in range(a + 1, len(left) + 1)
                if len((text_run := ".".join(left[a:b])).split()) > 50}
        assert not runs & seen
        seen |= runs
    # Nothing is lost: every sentence still stands somewhere, and own ones stay.
    assert set(kept) == {s[:-1] for t in made for s in t}


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://x/\n", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é" * 9)],
                                  "page_id bigint, url string, html string")
    index = warc.write_bundles(warc.mark_revisits(pages), str(tmp_path), "2026-01-01T00:00:00Z", frame_bytes=300)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_bundles(index, str(tmp_path)).collect()}
    assert found == {1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 18)}
    for bundle in tmp_path.glob("*.warc.zst"):
        with pa.OSFile(str(bundle)) as file:
            frames = warc.read_seek_table(file)
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle.read_bytes()), read_across_frames=True).read()
        assert len(whole) == sum(full for _, _, full in frames)


def test_packed_windows_hold_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path()
    rows = packing.pack_documents(documents(spark, [*texts, "a  b\n\n c<|endoftext|> "]), path).collect()
    plain = Tokenizer.from_file(path)
    for k, text in enumerate([*texts, "a  b\n\n c<|endoftext|> "]):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert list(itertools.chain(*(r.ids for r in own))) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    windows = {r.sequence_id: r.window for r in rows}
    filled = {w: sum(r.length for r in rows if r.sequence_id == w) for w in windows}
    assert all(filled[w] <= windows[w] for w in windows) and sum(windows[w] - filled[w] for w in windows) < 128 * 8


def test_mixed_language_text_is_labelled_by_word(spark):
    draw = random.Random(4)
    syllables = {"xx": ["ka", "to", "ri"], "yy": ["blem", "sprot", "gund"]}
    made = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(n))
    tagger = language.fit_tagger([(lang, made(lang, 30)) for lang in syllables for _ in range(40)])
    docs = documents(spark, [made("xx", 50), made("yy", 600), made("xx", 60) + " " + made("yy", 30), None, "123 !"])
    out = {r.doc_id: r for r in language.identify(docs, tagger).collect()}
    assert [out[k].lang_pred for k in range(5)] == ["xx", "yy", "xx", "und", "und"]
    assert out[2].switches == 1 and out[2].score == pytest.approx(2 / 3, abs=0.05)
    assert language.keep_identified(docs, tagger).count() == 3


def test_texts_in_three_languages_are_kept(spark):
    draw = random.Random(5)
    syllables = {"xx": ["ka", "to", "ri"], "yy": ["blem", "sprot", "gund"], "zz": ["yuv", "wiz", "quj"]}
    made = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(n))
    tagger = language.fit_tagger([(lang, made(lang, 30)) for lang in syllables for _ in range(40)])
    docs = documents(spark, [" ".join(made(lang, 40) for lang in syllables), "123 !"])
    assert [r.doc_id for r in language.keep_identified(docs, tagger).collect()] == [0]
    assert language.keep_identified(docs, language.fit_tagger([])).count() == 2


def test_language_of_long_texts_without_spaces_is_learned(spark):
    draw = random.Random(6)
    made = {"zh": lambda: "".join(draw.choices("的一是不了人我在有他", k=5_000)), "en": lambda: " ".join(draw.choices(["the", "of", "and"], k=50))}
    texts = [made[lang]() for lang in ("zh", "en") * 20]
    docs = documents(spark, texts, {k: ("zh", "en")[k % 2] for k in range(38)})
    samples = language.sample_stretches(docs)
    assert Counter(lang for lang, _ in samples) == {"zh": 19, "en": 19}
    assert max(len(part) for _, part in samples) == language.FIT_CHARS
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit_tagger(samples)).collect()}
    assert (found[38], found[39]) == ("zh", "en")


def test_repeated_batches_count_once(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, n_tokens bigint")
    folder = str(tmp_path / "totals")
    token_counts.commit_batch(token_counts.signed_changes(rows(("a", None, "v1", 5), ("a", None, "v1", 7), ("b", "en", "v1", 1))), folder, "one")
    revised = token_counts.signed_changes(rows(("a", None, "v1", 9)), rows(("a", None, "v1", 7), ("b", "en", "v1", 1)))
    for _ in range(2):
        token_counts.commit_batch(revised, folder, "two")
    assert [tuple(r) for r in token_counts.read_totals(spark, folder).collect()] == [("a", None, "v1", 2, 14)]


def test_scores_are_probabilities(spark, texts):
    docs = documents(spark, texts)
    rows = scoring.score_texts(docs, F.col("doc_id") != 5).collect()
    assert len(rows) == len(texts) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    repeated = next(r for r in rows if r.doc_id == len(texts) - 1)
    assert repeated.bits_per_byte < 0.1
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_what_tasks_hold(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    scores = lambda: {r.doc_id: r.score for r in scoring.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    whole = scores()
    monkeypatch.setattr(scoring, "MODEL_GRAMS", 100)
    assert scores() == pytest.approx(whole)
    counts = scoring.tally(docs.where("doc_id % 3 != 0").select("text")).where(F.col("kind") == scoring.GRAM)
    nodes = scoring.weigh_contexts(counts).toPandas()
    tree = scoring.ContextTree(*(nodes[c].to_numpy() for c in ("key", "stop", "one")))
    for k in (0, 1, 3):
        assert whole[k] == pytest.approx(tree.log_probability(scoring._grams(scoring._words([texts[k]]))[0]).sum())


@pytest.mark.parametrize("distinct", [9, 80])
def test_search_equals_scoring_every_document(spark, texts, distinct):
    if distinct > 9:
        draw = random.Random(distinct)
        texts = [" ".join(draw.choices([f"w{k}" for k in range(distinct)], k=draw.randint(40, 150))) for _ in range(42)] + [None]
    docs = documents(spark, texts)
    asked = docs.where("doc_id = 41 or text is null").select(F.col("doc_id").alias("query_id"), "text")
    found = [(r.doc_id, round(r.score, 6)) for r in search.top_documents(docs, asked, k=5).orderBy("rank").collect()]
    counts = [Counter((t or "").lower().split()) for t in texts]
    mean, expected = sum(c.total() for c in counts) / len(counts), []
    for k, c in enumerate(counts):
        score = 0.0
        for word in counts[41]:
            df = sum(word in other for other in counts)
            norm = search.K1 * (1 - search.B + search.B * c.total() / mean)
            score += math.log1p((len(texts) - df + 0.5) / (df + 0.5)) * c[word] * (search.K1 + 1) / (c[word] + norm)
        expected.append((k, round(score, 6)))
    assert found == sorted(expected, key=lambda x: (-x[1], x[0]))[:5]


def test_search_over_many_shards_finds_what_one_shard_finds(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choices([f"w{k}" for k in range(60)], k=draw.randint(1, 30))) for _ in range(150)]
    docs = documents(spark, texts + texts[:20] + ["", None]).repartition(3)
    asked = docs.select(F.col("doc_id").alias("query_id"), "text")
    found = lambda: {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9)) for r in search.top_documents(docs, asked, k=4).collect()}
    monkeypatch.setattr(search, "SHARD_BYTES", 1 << 30)
    whole = found()
    assert {q for q, _ in whole} == set(range(170)) and [whole[3, n] for n in (1, 2)] == [whole[153, n] for n in (1, 2)]
    monkeypatch.setattr(search, "SHARD_BYTES", 1)
    monkeypatch.setattr(search, "QUERY_BLOCK", 500)
    assert found() == whole
    assert search.top_documents(docs, asked.limit(0)).count() == search.top_documents(docs.limit(0), asked).count() == 0


def test_search_asks_more_of_later_shards(spark, monkeypatch):
    """Texts are made up for the test."""
    draw = random.Random(6)
    texts = [" ".join(draw.choices([f"w{k}" for k in range(90)], k=draw.randint(20, 40))) for _ in range(400)]
    docs = documents(spark, texts).repartition(16)
    asked = docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    known, searcher = [], search._searcher
    monkeypatch.setattr(search, "_searcher", lambda queries, least, *rest: known.append(least.copy()) or searcher(queries, least, *rest))
    found = search.top_documents(docs, asked, k=4)
    assert found.count() == 80
    # The last shards are searched for more than the first one alone could tell.
    assert (known[-1] > known[1]).mean() > 0.5 and (known[-1] >= known[1]).all()


def test_search_reads_few_postings_of_common_words(monkeypatch):
    """Words are made up for the test: common ones, and rare ones that a dozen documents share."""
    draw = np.random.default_rng(3)
    words = [[*draw.choice(200, 40, replace=False), *range(200 + k // 12 * 20, 220 + k // 12 * 20)] for k in range(3000)]
    texts = [" ".join(f"w{w}" for w in text) for text in words]
    row = search._posting_lists([search._count_terms(pa.record_batch({"id": range(3000), "text": texts}))])
    row = {name: row.column(name)[0].values for name in row.schema.names}
    terms, df = np.asarray(row["terms"]), np.asarray(row["sizes"])
    shard = search.Shard(row, terms, np.log1p((3000 - df + 0.5) / (df + 0.5)), 60)
    read = []
    count = np.bincount
    monkeypatch.setattr(search.np, "bincount", lambda docs, *rest: read.append(len(docs)) or count(docs, *rest))
    for text in texts[:50]:
        query = np.searchsorted(terms, np.sort(search._count_terms(pa.record_batch({"id": [0], "text": [text]}))[2]))
        docs, scores = shard.top(query, 10, 0.0)
        again, same = shard.top(query, 10, scores[-1])
        assert (docs.tolist(), scores.tolist()) == (again.tolist(), same.tolist())
    assert sum(read[1::2]) < 0.5 * sum(read[::2])


@pytest.mark.parametrize("cells", [3_000_000, 90_000, 1])
def test_search_reads_no_postings_of_common_words_for_a_low_score(monkeypatch, cells):
    """Words are made up for the test: 100 common ones, and rare ones that a dozen documents share."""
    monkeypatch.setattr(search, "MATRIX_CELLS", cells)
    draw = np.random.default_rng(4)
    words = [[*draw.choice(100, 40, replace=False), *range(100 + k // 12 * 5, 105 + k // 12 * 5)] for k in range(3000)]
    row = search._posting_lists([search._count_terms(pa.record_batch({"id": range(3000), "text": [" ".join(f"w{w}" for w in text) for text in words]}))])
    row = {name: row.column(name)[0].values for name in row.schema.names}
    terms, df = np.asarray(row["terms"]), np.asarray(row["sizes"])
    shard = search.Shard(row, terms, np.log1p((3000 - df + 0.5) / (df + 0.5)), 45)
    read = []
    count = np.bincount
    monkeypatch.setattr(search.np, "bincount", lambda docs, *rest: read.append(len(docs)) or count(docs, *rest))
    for text in words[:50]:
        query = np.flatnonzero(np.isin(terms, search._count_terms(pa.record_batch({"id": [0], "text": [" ".join(f"w{w}" for w in text)]}))[2]))
        docs, scores = shard.top(query, 10, 0.0)
        again, same = shard.top(query, 10, scores[-1] / 4)
        assert (docs.tolist(), scores.tolist()) == (again.tolist(), same.tolist())
    if cells == 3_000_000:
        assert max(read[1::2]) <= 5 * 12 < min(read[::2])


def test_places_that_overlap_in_both_texts_become_one():
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("first_doc", pa.int64()), ("first_start", pa.int32())]))
    draw = random.Random(2)
    rows = [[(s := draw.randint(0, 90), draw.randint(1, 9), draw.choice([-5, 7]), s + draw.choice([0, 0, 4])) for _ in range(n)] for n in (0, 1, 40, 0, 15)]
    expected = []
    for places in rows:
        covered, joined = {}, set()
        for start, length, doc, other in places:
            # Spans that only touch are joined too.
            covered.setdefault((doc, other - start), set()).update(range(2 * start, 2 * (start + length) + 1))
        for (doc, shift), points in covered.items():
            for low in (p for p in points if p - 1 not in points):
                high = next(p for p in range(low, 1000) if p + 1 not in points)
                joined.add((low // 2, (high - low) // 2, doc, low // 2 + shift))
        expected.append(joined)
    names = ("start", "length", "first_doc", "first_start")
    found = lines.join_places(pa.array([[dict(zip(names, p)) for p in places] for places in rows], kind))
    assert [{tuple(p.values()) for p in places} for places in found.to_pylist()] == expected
    assert len(lines.join_places(pa.array([], kind))) == 0
