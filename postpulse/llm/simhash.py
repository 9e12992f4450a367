"""SimHash near-duplicates by covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Texts link when their fingerprints differ in at most ``RADIUS``
bits.  Candidates come from a *covering* family of bit masks: every pair within
the radius agrees on all bits of at least one mask, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.storage import short_batches
from postpulse.session import saved

RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
# Shingle hashes whose bits are counted at a time, so that a very long text
# needs no more memory than a short one.
_COUNTED_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``; 0 for a text without words.

    A-Z is lower-cased; words are separated by ASCII white space; a text with
    fewer words than a shingle is hashed as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1:] or [len(joined)]
    counts, total = np.zeros(BITS, np.int64), len(ends)
    for at in range(0, total, _COUNTED_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:], ends[at:at + _COUNTED_AT_ONCE])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as bigint (the same 64 bits, signed)."""
    @F.pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(prints.view(np.int64))

    return hashed(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """``2^(radius+1) - 1`` masks of which one avoids any given ``radius`` bits.

    Bit ``i`` gets a nonzero vector of ``radius + 1`` binary digits, and mask
    ``v`` holds the bits whose vector has odd inner product with ``v``.  The
    vectors of ``radius`` differing bits cannot span the space, so some nonzero
    ``v`` is orthogonal to all of them, and its mask holds none of the bits.
    """
    size = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if bin((i % size + 1) & v).count("1") % 2) for v in range(1, size + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join exactly the fingerprints of ``prints (fp)``
    connected by steps of at most two differing bits.

    Fingerprints alone in all their buckets drop out.  The others meet at
    midpoints: two fingerprints differ in at most two bits exactly if some
    value is at most one bit from each.  Within a bucket only bits outside its
    mask can differ, so each fingerprint lists itself and its flips of those
    bits.  Everything listed at a midpoint belongs together, and links to the
    smallest there; no bucket is compared pair by pair, however full.
    """
    masks = covering_masks()
    tables = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(masks)])
    flips = F.array(*[
        F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
        for m in masks])
    keyed = prints.select("fp", F.explode(tables).alias("t")).select(
        "fp", F.col("t.k").alias("k"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("bucket"))
    shared = (keyed.groupBy("k", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    candidates = saved(keyed.join(shared, ["k", "bucket"], "left_semi").select("fp", "k"), "simhash-candidates")
    listed = (candidates.select("fp", F.explode(F.element_at(flips, F.col("k") + 1)).alias("flip"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle")).distinct())
    # At most 65 fingerprints lie within one bit of a midpoint.
    met = listed.groupBy("middle").agg(F.collect_set("fp").alias("met")).where(F.size("met") > 1)
    return (met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b").distinct())


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fp`` (bigint) and ``component_id``, the
    smallest id that links of fingerprints reach.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated
    rows and ids stay as they are.  Null ids never name a component: its id is
    null only if all its ids are.  Other columns are not read.
    """
    prints = saved(short_batches(docs).select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fp")),
                   "simhash-fingerprints")
    return prints.join(_fingerprint_groups(prints), "fp").select(F.col("id").alias(id_col), "fp", "root", "component_id")


def _fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``fp, root, component_id`` for each distinct fingerprint of ``prints (id, fp)``."""
    distinct = saved(prints.groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    placed = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    placed = saved(placed, "simhash-roots")
    named = saved(placed.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-names")
    return saved(placed.join(named, "root").select("fp", "root", "component_id"), "simhash-groups")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-copies: that with the
    smallest id (of equal ids or null ids, one row)."""
    rows = saved(short_batches(docs).withColumn("__fp", simhash(F.col(text_col), shingle_words))
                 .withColumn("__row", F.monotonically_increasing_id()), "simhash-documents")
    prints = rows.select(F.col(id_col).alias("id"), F.col("__fp").alias("fp"), F.col("__row").alias("row"))
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row"))
    kept = prints.join(_fingerprint_groups(prints), "fp").groupBy("root").agg(first["row"].alias("__row"))
    return rows.join(kept.hint("merge"), "__row", "left_semi").select(*docs.columns)
