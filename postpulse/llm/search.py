"""Exact top-k search by BM25 over a sharded inverted index with block-max pruning.

A shard is a block of documents with its posting lists and, per term, the greatest score
that the term adds to one of them.  Shards are searched in growing rounds: the score that the k best
documents so far reach is the least that counts in the next round, so few results of a shard are put aside later.
What common words add is first reckoned roughly, by a matrix product for many queries at a time, and then
exactly for the few documents that come near that score.
Scores use global statistics, so shards' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import small_batches
from postpulse.session import new_run_dir, saved, settings

K1, B = 1.2, 0.75
# Parts of scores are multiples of this, so that their sums are exact and equal texts score the same in any order.
SCORE_STEP = 2.0 ** -36
# Terms of a shard, at most, whose parts are also kept by document.
COMMON_TERMS = 512
# Numbers, about, that a matrix of documents by common terms, or by queries, holds.
MATRIX_CELLS = 3_000_000
# Greatest share by which a rough sum of that many parts in single precision can be too small.
ROUGH_ERROR = 1e-4
SHARD_BYTES = 16 << 20
# Text whose words are held apart at a time.
BATCH_BYTES = 1 << 20
# Terms of queries, about, that are sent to all shards at a time.
QUERY_BLOCK = 4_000_000
# How many times the shards searched so far the next round takes.
ROUND_GROWTH = 3
# Results that a task hands on at a time.
RESULT_ROWS = 100_000

INDEX = "ids array<bigint>, lengths array<int>, terms array<bigint>, sizes array<int>, docs array<int>, counts array<int>"
QUERIES = "query_id bigint, terms array<bigint>"
FOUND = "terms_key bigint, doc_id bigint, score double"


def _count_terms(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and lengths of a batch's documents; and term, document and count for each term of each one."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in batch.column(1).to_pylist()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    terms = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)
    width = max(1, len(terms))
    pairs, n = np.unique(np.repeat(np.arange(len(words)), lengths) * width + np.asarray(coded.indices, np.int64), return_counts=True)
    return batch.column(0).cast(pa.int64()), lengths, terms[pairs % width], (pairs // width).astype(np.int32), n.astype(np.int32)


def _posting_lists(counted: list[tuple]) -> pa.RecordBatch:
    """A shard's index row, from its batches' terms."""
    ids, lengths, terms, places, n = zip(*counted)
    firsts = np.cumsum([0, *map(len, ids)])
    ids, lengths, terms, n = pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(terms), np.concatenate(n)
    order = np.asarray(pc.array_sort_indices(ids), np.int64)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    places = place[np.concatenate([p + first for p, first in zip(places, firsts)])]
    by_term = np.lexsort((places, terms))
    terms, places, n = terms[by_term], places[by_term], n[by_term]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    columns = {"ids": ids.take(pa.array(order)), "lengths": pa.array(lengths[order].astype(np.int32)), "terms": pa.array(terms[starts]),
               "sizes": pa.array(np.diff(starts, append=len(terms)).astype(np.int32)),
               "docs": pa.array(places), "counts": pa.array(n)}
    return pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in columns.items()})


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard of documents, each in a file of its own: their ``ids``, in order, and ``lengths``; and the
    ``terms`` with the ``sizes`` of their posting lists, which lie end to end in ``docs`` (places in the shard) and ``counts``.

    Terms are hashes of words; A-Z is lower-cased.  A null text has no terms.
    """
    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, size = [], 0
        for batch in small_batches(batches, 1, BATCH_BYTES):
            counted.append(_count_terms(batch))
            size += batch.nbytes
            if size >= SHARD_BYTES:
                yield _posting_lists(counted)
                counted, size = [], 0
        if counted:
            yield _posting_lists(counted)

    with settings(docs.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}):
        return saved(short_batches(docs).select(F.col(id_col).cast("bigint"), text_col).mapInArrow(invert, INDEX), "search-index")


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id, terms, terms_key``: the distinct terms of each of ``queries (query_id, text)``, in order, and their hash."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, BATCH_BYTES):
            ids, lengths, terms, places, _ = _count_terms(batch)
            terms = terms[np.lexsort((terms, places))]
            bounds = np.searchsorted(places, np.arange(len(lengths) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms))], ["query_id", "terms"])

    asked = short_batches(queries).where("query_id is not null").select(F.col("query_id").cast("bigint"), "text")
    return asked.mapInArrow(distinct, QUERIES).where(F.size("terms") > 0).withColumn("terms_key", F.xxhash64("terms"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """One shard's posting lists for the terms that are asked for, and the greatest score, ``most``, that each list can add.

    The parts of scores that the longest lists add also lie in rows by document, ``common``, to be looked up there,
    and in single precision in rows by term, ``rough``, to be added up for many queries at a time.
    """

    def __init__(self, row: dict[str, pa.Array], asked: np.ndarray, idf: np.ndarray, mean_length: float):
        self.ids = row["ids"]
        lengths, terms, sizes, docs, counts = (np.asarray(row[name]) for name in ("lengths", "terms", "sizes", "docs", "counts"))
        code = np.searchsorted(asked, terms)
        wanted = code < len(asked)
        wanted[wanted] = asked[code[wanted]] == terms[wanted]
        places, code, sizes = np.repeat(wanted, sizes), code[wanted], sizes[wanted].astype(np.int64)
        self.docs, counts = docs[places], counts[places]
        # In place, because these are the longest arrays.
        self.parts = (K1 * (1 - B + B * lengths / mean_length))[self.docs]
        self.parts += counts
        np.divide(counts, self.parts, out=self.parts)
        self.parts *= np.repeat(idf[code] * (K1 + 1) / SCORE_STEP, sizes)
        np.rint(self.parts, out=self.parts)
        self.parts *= SCORE_STEP
        ends = np.cumsum(sizes)
        self.starts, self.ends = np.zeros((2, len(asked)), np.int32)
        self.starts[code], self.ends[code] = ends - sizes, ends
        self.most = np.zeros(len(asked))
        self.most[code] = np.maximum.reduceat(self.parts, ends - sizes) if len(sizes) else 0
        longest = np.argsort(-sizes, kind="stable")[:min(COMMON_TERMS, MATRIX_CELLS // max(1, len(self.ids)))]
        self.column = np.full(len(asked), -1, np.int16)
        self.column[code[longest]] = np.arange(len(longest))
        self.common = np.zeros((len(self.ids), len(longest)))
        held = _ranges(ends[longest] - sizes[longest], sizes[longest])
        self.common[self.docs[held], np.repeat(np.arange(len(longest)), sizes[longest])] = self.parts[held]
        self.rough = np.ascontiguousarray(self.common.T, np.float32)

    def common_scores(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """About what common terms add to each document, in a row for each query; ``bounds`` part the queries' ``terms``."""
        columns = self.column[terms]
        held = columns >= 0
        wanted = np.zeros((len(bounds) - 1, len(self.rough)), np.float32)
        wanted[np.repeat(np.arange(len(wanted)), np.diff(bounds))[held], columns[held]] = 1
        return wanted @ self.rough

    def top(self, terms: np.ndarray, k: int, least: float, rough: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents that score ``least`` or more; ties go to the smaller id.

        ``rough`` is the query's row of ``common_scores``, if that is known.
        """
        if self.most[terms].sum() < max(least, SCORE_STEP):
            return np.zeros(0, np.int64), np.zeros(0)
        # With no score to reach, every document needs its exact score, so all lists are added up.
        columns = self.column[terms] if least > 0 else np.full(len(terms), -1)
        read, left = terms[columns < 0], columns[columns >= 0]
        starts = self.starts[read]
        postings = _ranges(starts, self.ends[read] - starts)
        scores = np.bincount(self.docs[postings], self.parts[postings], len(self.ids))
        if len(left):
            rough = self.common_scores(terms, np.array([0, len(terms)]))[0] if rough is None else rough
            docs = np.flatnonzero(scores + rough >= least * (1 - ROUGH_ERROR))
            scores = scores[docs] + self.common[docs[:, None], left].sum(1)
        else:
            docs = np.flatnonzero(scores)
            scores = scores[docs]
        good = scores >= max(least, _kth(scores, k))
        docs, scores = docs[good], scores[good]
        found = np.lexsort((docs, -scores))[:k]
        return docs[found], scores[found]


def _kth(scores: np.ndarray, k: int) -> float:
    """The ``k``-th greatest score; 0 if there are fewer."""
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else 0.0


def _searcher(queries: Broadcast, known: np.ndarray, mean_length: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The search of a task's shards for all of ``queries``, whose k-th best documents score ``known`` at least.

    What one shard holds is the least that the next must reach.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bounds, codes, asked, idf = queries.value
        least = known.copy()
        for batch in batches:
            for at in range(len(batch)):
                shard = Shard({name: batch.column(name)[at].values for name in batch.schema.names}, asked, idf, mean_length)
                found, rows = [], 0
                step = max(1, min(len(keys), MATRIX_CELLS // max(1, len(shard.ids))))
                for query in range(len(keys)):
                    if query % step == 0:
                        near = bounds[query:query + step + 1]
                        rough = shard.common_scores(codes[near[0]:near[-1]], near)
                    docs, scores = shard.top(codes[bounds[query]:bounds[query + 1]], k, least[query], rough[query % step])
                    if len(docs) == k:
                        least[query] = scores[-1]
                    if len(docs):
                        found.append((np.full(len(docs), keys[query]), docs, scores))
                        rows += len(docs)
                    if found and (rows >= RESULT_ROWS or query == len(keys) - 1):
                        names, docs, scores = map(np.concatenate, zip(*found))
                        yield pa.RecordBatch.from_arrays([pa.array(names), shard.ids.take(pa.array(docs)), pa.array(scores)],
                                                         ["terms_key", "doc_id", "score"])
                        found, rows = [], 0

    return search


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents for each of ``queries (query_id, text)``.

    A query is all distinct terms of its text; queries with the same terms are searched once.  Documents
    that share none of them are no result; queries without terms have no rows.  Queries that share an id
    but not their terms have rows each.  Repeated documents are results of their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    index = build_index(docs, id_col, text_col)
    sizes = index.select(F.explode("lengths").alias("n")).agg(F.count("*"), F.coalesce(F.avg("n"), F.lit(0.0))).first()
    shards = [row[0] for row in index.select("_metadata.file_name", F.size("ids").alias("n")).orderBy(F.desc("n"), "file_name").collect()]
    n_docs, mean_length = sizes[0], max(float(sizes[1]), 1e-9)
    frequencies = saved(index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("of")).groupBy("of.terms")
                        .agg(F.sum("of.sizes").alias("df")).withColumnRenamed("terms", "term"), "search-frequencies")
    asked = saved(query_terms(queries), "search-queries")
    distinct = saved(asked.dropDuplicates(["terms_key"]).select("terms_key", "terms"), "search-distinct-queries")
    blocks = (distinct.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_BLOCK + 1
    best = Window.partitionBy("terms_key").orderBy(F.desc("score"), "doc_id")
    results = new_run_dir(spark, "search-results")
    for block in range(blocks):
        part = distinct.where(F.pmod("terms_key", F.lit(blocks)) == block)
        known = frequencies.join(part.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi").toArrow().sort_by("term")
        names, df = known.column("term").to_numpy(), known.column("df").to_numpy()
        rows = part.toArrow().combine_chunks()
        terms = rows.column("terms").combine_chunks()
        held = pc.is_in(terms.flatten(), pa.array(names)).to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(held))[np.asarray(terms.offsets) - terms.offsets[0].as_py()] if len(rows) else np.zeros(1, np.int64)
        codes = np.searchsorted(names, np.asarray(terms.flatten())[held]).astype(np.int32)
        keys = rows.column("terms_key").to_numpy()
        shared = spark.sparkContext.broadcast((keys, bounds, codes, names, np.log1p((n_docs - df + 0.5) / (df + 0.5))))
        least, order = np.zeros(len(keys)), np.argsort(keys)
        so_far, end = None, 0
        while True:
            start, end = end, max(1, (1 + ROUND_GROWTH) * end)
            found = index.where(F.col("_metadata.file_name").isin(shards[start:end])).mapInArrow(_searcher(shared, least, mean_length, k), FOUND)
            found = found if so_far is None else found.union(so_far)
            found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            if end >= len(shards):
                found.write.mode("append").parquet(results)
                break
            found = saved(found, "search-best")
            reached = found.where(F.col("rank") == k).select("terms_key", "score").toArrow()
            least[order[np.searchsorted(keys, reached.column("terms_key").to_numpy(), sorter=order)]] = reached.column("score").to_numpy()
            so_far = found.drop("rank")
        shared.unpersist()
    found = spark.read.schema(f"{FOUND}, rank int").parquet(results)
    return (asked.select("query_id", "terms_key").distinct().join(found, "terms_key")
            .select("query_id", "rank", F.col("doc_id").alias(id_col), "score"))
