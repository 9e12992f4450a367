"""Code lengths of texts under a context-tree-weighting model of bytes.

A byte is coded as eight binary decisions.  Each decision has a node in the tree of
preceding bytes at every depth from none to ``DEPTH``; a node estimates its bit from its
counts (Krichevsky-Trofimov) and is mixed with the deeper nodes by how well each has
described the training texts.  Counts and weights are summed over all training texts by
Spark jobs, which also work out every distinct byte in context of the scored texts under
all nodes.  Tasks hold the commonest of these results in memory and join the others.

Texts are scored as their words: A-Z lower-cased, one space between words, one end
byte.  A smoothed word-frequency model of the same words gives ``base_score``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import small_batches
from postpulse.session import saved

DEPTH = 5
# The rarest bytes in context, and rarest words, beyond these numbers are left out of what
# tasks hold in memory.  They are looked up by a join instead.
MODEL_GRAMS = 1 << 21
MODEL_WORDS = 1 << 20
SMOOTHING = 0.1
END = b"\n"
_CACHE_BITS = 21
_SLICE_BYTES = 1 << 20

# Nodes of at least this depth are worked with apart by their last bytes; there are few others.
SPLIT_DEPTH = 2
SPLITS = 1_024

TALLY = "kind int, key bigint, n bigint"
WORD, GRAM = 0, 1


def _words(texts: list[str | None]) -> list[list[bytes]]:
    return [[*(t or "").encode("utf-8", "surrogatepass").lower().split(), END] for t in texts]


def _word_keys(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words, and each word's place among them."""
    coded = pa.array(chain.from_iterable(documents), pa.binary()).dictionary_encode()
    keys = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)
    return keys, np.asarray(coded.indices)


def _grams(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` bytes before it, and the number of bytes per document.

    Before a document stand end bytes, so its first bytes have a context too.
    """
    texts = [b" ".join(words[:-1]) + END for words in documents]
    data = np.frombuffer(END * DEPTH + (END * (DEPTH - 1)).join(texts), np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | data[k:len(data) - DEPTH + k]
    sizes = np.array([len(t) for t in texts])
    spare = np.zeros(len(grams), bool)  # the end bytes put between documents
    starts = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    for k in range(DEPTH - 1):
        spare[(starts + sizes + k)[:-1]] = True
    return grams[~spare], sizes


def tally(texts: DataFrame) -> DataFrame:
    """Occurrences of every word and of every byte with its context, in ``texts (text)``."""
    schema = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, _SLICE_BYTES):
            documents = _words(batch.column(0).to_pylist())
            keys, codes = _word_keys(documents)
            grams, n = np.unique(_grams(documents)[0], return_counts=True)
            for kind, key, counts in ((WORD, keys, np.bincount(codes, minlength=len(keys))), (GRAM, grams.view(np.int64), n)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(counts)], schema=schema)

    return texts.mapInArrow(count, TALLY).groupBy("kind", "key").agg(F.sum("n").alias("n"))


@F.pandas_udf(DoubleType())
def _log_estimate(zeros: pd.Series, ones: pd.Series) -> pd.Series:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return pd.Series([math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
                      for a, b in zip(zeros, ones)], dtype=float)


def _node_key(depth: int, context: Column | np.ndarray, path: Column | np.ndarray):
    return (context * 256 + path) * 8 + depth


def weigh_contexts(grams: DataFrame) -> DataFrame:
    """``key, n, stop, one`` of every node, from ``grams (key, n)``.

    ``one`` is the node's probability of a 1 and ``stop`` the weight of its own
    estimate against those of the nodes below it, computed from the deepest level up.
    """
    bit = F.expr("shiftright(key & 255, 7 - k) & 1")
    nodes = (grams.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7))))
             .select(F.shiftright("key", 8).alias("context"), F.expr("shiftleft(1, k) + shiftright(key & 255, 8 - k)").alias("path"),
                     (F.col("n") * (1 - bit)).alias("zeros"), (F.col("n") * bit).alias("ones"))
             .groupBy("context", "path").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.lit(None).cast("double").alias("below")))
    levels = []
    for depth in range(DEPTH, -1, -1):
        own, below = F.col("own"), F.col("below")
        mixed = F.greatest(own, below) + F.log1p(F.exp(-F.abs(own - below))) - math.log(2)
        level = saved(nodes.withColumn("own", _log_estimate("zeros", "ones")).withColumn("total", F.coalesce(mixed, own)), "context-level")
        levels.append(level.select(
            _node_key(depth, F.col("context"), F.col("path")).cast("bigint").alias("key"), (F.col("zeros") + F.col("ones")).alias("n"),
            F.when(below.isNull(), 1.0).otherwise(F.exp(own - math.log(2) - F.col("total"))).alias("stop"),
            ((F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).alias("one")))
        if depth:
            shorter = F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1)
            nodes = level.groupBy(shorter.alias("context"), "path").agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("below"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def most_frequent(rows: DataFrame, most: int) -> DataFrame:
    """The rows of the highest ``n``, at most ``most`` of them: all, or those above a power of two."""
    sizes = {r.size: r["count"] for r in rows.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()}
    kept, least = 0, 64
    for size in sorted(sizes, reverse=True):
        kept += sizes[size]
        if kept > most:
            break
        least = size
    return rows.where(F.floor(F.log2("n")) >= least)


class ContextTree:
    """Nodes of the model as sorted arrays."""

    def __init__(self, keys: np.ndarray, stop: np.ndarray, one: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.stop, self.one = keys[order], stop[order], one[order]

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte after its context.

        Contexts that training never saw are passed over: the longest one seen speaks for them.
        """
        grams = grams.astype(np.int64)
        byte, context, total = grams & 255, grams >> 8, np.zeros(len(grams))
        for k in range(8):
            path, bit = (1 << k) + (byte >> (8 - k)), (byte >> (7 - k)) & 1
            p = np.full(len(grams), np.nan)
            for depth in range(DEPTH, -1, -1):
                key = _node_key(depth, context & ((1 << 8 * depth) - 1), path)
                at = np.minimum(np.searchsorted(self.keys, key), max(0, len(self.keys) - 1))
                seen = self.keys[at] == key if len(self.keys) else np.zeros(len(key), bool)
                at = at[seen]
                own = np.where(bit[seen] == 1, self.one[at], 1 - self.one[at])
                p[seen] = np.where(np.isnan(p[seen]), own, self.stop[at] * own + (1 - self.stop[at]) * p[seen])
            total += np.log10(np.where(np.isnan(p), 0.5, p))
        return total


def score_grams(grams: DataFrame, nodes: DataFrame) -> DataFrame:
    """``key, n, log`` of ``grams (key, n)``: the log10 probability of the byte after its context, under all ``nodes``."""
    depth, columns = F.col("key").bitwiseAND(7), ["key", "stop", "one"]
    top = nodes.where(depth < SPLIT_DEPTH).select(columns).toPandas()
    shared = nodes.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in columns])
    split = lambda context: F.pmod(F.xxhash64(context.bitwiseAND((1 << 8 * SPLIT_DEPTH) - 1)), F.lit(SPLITS)).alias("split")

    def score(grams: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        tree = ContextTree(*(np.concatenate([own, nodes[c].to_numpy(own.dtype)]) for c, own in zip(columns, shared.value)))
        return pd.DataFrame({"key": grams["key"], "n": grams["n"], "log": tree.log_probability(grams["key"].to_numpy(np.int64))})

    asked = grams.select(split(F.shiftright("key", 8)), "key", "n").groupBy("split")
    return asked.cogroup(nodes.where(depth >= SPLIT_DEPTH).select(split(F.shiftright("key", 11)), *columns).groupBy("split")).applyInPandas(
        score, "key bigint, n bigint, log double")


class GramScores:
    """Log probabilities by byte in context, with a cache of those looked up last."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = keys, logs
        self._cache: tuple[np.ndarray, np.ndarray] | None = None

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each of ``grams``; NaN if it is not held."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, np.iinfo(np.uint64).max), np.zeros(1 << _CACHE_BITS)
        known, values = self._cache
        slot = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        out, missing = values[slot], np.flatnonzero(known[slot] != grams)
        if len(missing):
            new = grams[missing].astype(np.int64)
            at = np.minimum(np.searchsorted(self.keys, new), max(0, len(self.keys) - 1))
            out[missing] = np.where(self.keys[at] == new, self.logs[at], np.nan) if len(self.keys) else np.nan
            known[slot[missing]] = grams[missing]
            values[slot[missing]] = out[missing]
        return out


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's log10 probability under models of the documents where ``training`` holds.

    ``score`` is the context tree's, ``base_score`` the word frequencies';
    ``bits_per_byte`` is the code length.  ``n_tokens`` counts words and the end,
    ``n_known`` those seen in training, ``train_tokens`` all of training.  A null text is
    empty; repeated rows are scored, and counted, as often as they come.  Without training
    texts every bit has probability one half.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = short_batches(docs)
    counts = saved(tally(docs.where(training).select(text_col)), "score-tally")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trained = counts.where(F.col("kind") == GRAM).select("key", "n")
    others = tally(docs.where(~F.coalesce(training, F.lit(False))).select(text_col)).where(F.col("kind") == GRAM).select("key", "n")
    asked = trained.unionByName(others).groupBy("key").agg(F.sum("n").alias("n"))
    grams = saved(score_grams(asked, saved(weigh_contexts(trained), "score-nodes")), "score-grams")
    model = most_frequent(grams, MODEL_GRAMS).select("key", "log").toArrow().sort_by("key")
    common = most_frequent(words, MODEL_WORDS).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((
        GramScores(model.column("key").to_numpy(), model.column("log").to_numpy()),
        common.column("key").to_numpy(), common.column("n").to_numpy()))
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("logs", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64())),
                        ("rare_grams", pa.list_(pa.int64()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, n = shared.value
        for batch in small_batches(batches, 2, _SLICE_BYTES):
            documents = _words(batch.column(2).to_pylist())
            keys, codes = _word_keys(documents)
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            logs = np.zeros(len(keys))
            logs[found] = np.log10(n[at[found]] + SMOOTHING)
            sizes = np.array([len(d) for d in documents])
            starts = np.cumsum(sizes) - sizes
            rare = ~found[codes]
            grams, n_bytes = _grams(documents)
            scores, firsts = held.find(grams), np.cumsum(n_bytes) - n_bytes
            left = np.isnan(scores)
            scores = np.add.reduceat(np.where(left, 0, scores), firsts)
            left_ends = np.cumsum(np.append(0, np.add.reduceat(left, firsts, dtype=np.int64)))
            rare_sizes = np.add.reduceat(rare, starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(n_bytes), pa.array(sizes), pa.array(sizes - rare_sizes),
                pa.array(np.add.reduceat(logs[codes], starts)), pa.array(scores),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare_sizes)]).astype(np.int32), keys[codes[rare]]),
                pa.ListArray.from_arrays(left_ends.astype(np.int32), grams[left].view(np.int64))], schema=schema)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), text_col)
    scored = saved(rows.mapInArrow(score, "row bigint, id bigint, n_bytes bigint, n_tokens bigint, n_known bigint, logs double, "
                                          "score double, rare array<bigint>, rare_grams array<bigint>"), "score-documents")
    # Words outside the tasks' table: each has a count in training, or none.
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"), F.count("n").alias("rare_known")))
    rare_grams = (scored.select("row", F.explode("rare_grams").alias("key")).join(grams, "key").groupBy("row")
                  .agg(F.sum("log").alias("rare_score")))
    whole = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    room = math.log10(train_tokens + SMOOTHING * (vocabulary + 1))
    return scored.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_grams, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * room).alias("base_score"), whole.alias("score"),
        (-whole / F.lit(math.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))
