"""Resamples a corpus towards a target: documents are drawn by how much likelier their words are there.

Words and runs of words fall into hashed buckets.  A bucket's gain is the logarithm of its
share in the target over its share in the corpus, and a document weighs the sum of its
gains.  Adding Gumbel noise to the weights and taking the greatest sums draws without
replacement in proportion to the weights' exponentials.

Tasks join a batch's texts into one string and find all its words in one pass; the
documents' offsets then tell which words, and which runs of words, belong to whom.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import small_batches
from postpulse.operators.ranking import with_position
from postpulse.session import saved

BUCKETS = 10_000
# Words of lower-cased UTF-8: digits, a to z, and characters outside ASCII, whose bytes are all 0x80 or more.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Stands between texts and in no word.
_SENTINEL = b"\x00"
_BATCH_BYTES = 1 << 20


def hashed_runs(texts: Sequence[bytes], longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and text and bucket of every run of 1 to ``longest`` words."""
    joined = _SENTINEL.join(texts).lower()
    ends = np.cumsum([len(t) + 1 for t in texts])
    found = [(m.start(), m[0]) for m in WORD.finditer(joined)]
    words = [word for _, word in found]
    owner = np.searchsorted(ends, np.array([start for start, _ in found], np.int64), side="right")
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    owners, hashed = [owner], [hashes]
    for more in range(1, longest):
        # A run's hash continues that of the run one word shorter; runs that reach into the next text go.
        hashes = np.fromiter((crc32(b" " + word, start) for word, start in zip(words[more:], hashes.tolist())),
                             np.int64, max(0, len(words) - more))
        whole = owner[:len(hashes)] == owner[more:]
        owners.append(owner[:len(hashes)][whole])
        hashed.append(hashes[whole])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(hashed) % buckets


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).to_pylist()]


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, 0, _BATCH_BYTES):
            totals += np.bincount(hashed_runs(_texts(batch, 0), longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = (short_batches(docs).select(F.col(text_col).cast("string").cast("binary"))
               .mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down, with one run added to every bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Noise in thousandths from a hash of the id, so that reruns draw alike."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("bigint")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded
    down: those of the greatest scores, ties to the smaller id.  The others have no
    rank.  Null and empty texts have no features and weigh 0; repeated rows are drawn one by
    one; a null id counts as the empty one and ranks first among ties.  The columns in
    ``keep`` come along as the struct ``kept``; no others are read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, _BATCH_BYTES):
            n_words, owner, bucket = hashed_runs(_texts(batch, 0), longest, buckets)
            # Sums of whole numbers are exact in doubles below 2 ** 53.
            weight = np.bincount(owner, weights=gains[bucket], minlength=len(batch)).astype(np.int64)
            n_features = np.bincount(owner, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(n_words), pa.array(n_features), pa.array(weight)],
                [*batch.schema.names[1:], "n_words", "n_features", "weight"])

    rows = short_batches(docs).select(F.col(text_col).cast("string").cast("binary").alias("text"), F.col(id_col).alias("id"),
                                      *([F.struct(*keep).alias("kept")] if keep else []))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    weighed = (rows.mapInArrow(weigh, f"{types}, n_words bigint, n_features bigint, weight bigint")
               .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
               .withColumn("open", F.col("n_words") >= least_words))
    # Sorting reads the rows twice, first for the bounds of its ranges.
    placed = with_position(saved(weighed, "weighed-documents"),
                           [F.col("open").desc(), F.col("score").desc(), F.col("id").asc_nulls_first()], "place")
    drawn = placed.agg(F.count_if("open")).first()[0] * percent // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"), *(["kept"] if keep else []))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; ``options`` as for :func:`draw_documents`."""
    return draw_documents(docs, target, keep=docs.columns, **options).where("rank IS NOT NULL").select("kept.*")
