"""Dedup of repeated passages of lines.

A text is cut into lines and sentences, long ones further at words chosen by hash, so
that a passage is cut alike wherever it stands.  From each piece on, the shortest chunk of at
least ``PASSAGE_WORDS`` words is looked up by a rolling hash over its pieces' hashes.  The
first piece of any passage with as many words starts such a chunk, so no repeated one
is missed.  All but the first occurrence are removed, after their bytes have been compared
with it and the match has been extended over the pieces that follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from postpulse.llm.storage import short_batches
from postpulse.llm.tokens import small_batches
from postpulse.session import saved

# A passage has over 50 words.
PASSAGE_WORDS = 51
# Sentences as long as a passage are cut after one word in this many.
DIVISOR = 8
# Any odd number and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_STOP = re.compile(r"[.!?。！？\r\n](?:(?<=[。！？\r\n])\s*|\s+)")
_WORD = re.compile(r"\S+\s*")
_REST = re.compile(rf"\s*(?:\S+\s*){{0,{PASSAGE_WORDS}}}")
# Scripts without spaces between words; two characters count as a word.
_UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿]")

PLACES = "array<struct<start: int, length: int, first_doc: bigint, first_start: int>>"
BODIES = PLACES.replace(">>", ", body: string, rest: string>>")


def _pieces(text: str) -> tuple[list[int], list[int]]:
    """Where each piece of ``text`` starts, then the text's end; and each piece's number of words."""
    start = len(text) - len(text.lstrip())
    unspaced = not text.isascii() and _UNSPACED.search(text)
    starts, words = [], []
    for end in [*(m.end() for m in _STOP.finditer(text, start)), len(text)]:
        piece = text[start:end]
        n = len(piece.split())
        if n >= PASSAGE_WORDS:
            at = held = 0
            for word in _WORD.finditer(piece):
                held += 1
                if word.end() == len(piece) or xxhash.xxh32_intdigest(word[0].rstrip().encode("utf-8", "surrogatepass")) % DIVISOR == 0:
                    starts.append(start + at)
                    words.append(held)
                    at, held = word.end(), 0
        elif n:
            starts.append(start)
            words.append(n + len(_UNSPACED.findall(piece)) // 2 if unspaced else n)
        start = end
    return [*starts, len(text)], words


def _hash(piece: str) -> int:
    return xxhash.xxh64_intdigest(piece.encode("utf-8", "surrogatepass"))


# White space between pieces is nearly always one of a few strings.
_gap_hash = lru_cache(maxsize=1024)(_hash)


def shortest_chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and digest of the shortest chunk from each piece on, in characters.

    A chunk's last piece counts without the white space after it.
    """
    owners, starts, ends, words, bare, gaps = [], [], [], [], [], []
    for owner, text in enumerate(texts):
        cuts, counts = _pieces(text or "")
        if sum(counts) < PASSAGE_WORDS:
            continue
        words += counts
        owners += [owner] * len(counts)
        starts += cuts[:-1]
        trimmed = [text[start:end].rstrip() for start, end in zip(cuts, cuts[1:])]
        held = [start + len(piece) for start, piece in zip(cuts, trimmed)]
        ends += held
        bare += map(_hash, trimmed)
        gaps += [_gap_hash(text[start:end]) for start, end in zip(held, cuts[1:])]
    owners, starts, ends, bare, gaps = (np.array(c, t) for c, t in zip(
        (owners, starts, ends, bare, gaps), (np.int64, np.int32, np.int32, np.uint64, np.uint64)))
    before = np.cumsum([0, *words])
    last = np.searchsorted(before, before[:-1] + PASSAGE_WORDS) - 1
    first = np.flatnonzero(last < len(owners))
    first = first[owners[last[first]] == owners[first]]
    last = last[first]
    # Piece k weighs BASE ** k, so a sum of neighbours times BASE ** -first is the same at any place.
    power, inverse = (np.cumprod(np.array([1, *[b] * len(owners)], np.uint64)) for b in (_BASE, _INVERSE))
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum((bare + gaps) * power[:-1], dtype=np.uint64)])
    digest = (summed[last] - summed[first] + bare[last] * power[last]) * inverse[first]
    return owners[first], starts[first], ends[last] - starts[first], digest.view(np.int64)


def _chunks(texts: DataFrame) -> DataFrame:
    """``id, doc, start, length, digest`` of the shortest chunks of ``texts (id, doc, text)``."""
    schema = StructType([texts.schema["id"], StructField("doc", LongType()), StructField("start", IntegerType()),
                         StructField("length", IntegerType()), StructField("digest", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            owner, *found = shortest_chunks(batch.column(2).to_pylist())
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, found)],
                                             names=schema.names)

    return texts.select("id", "doc", "text").mapInArrow(cut, schema)


def _joined(places: Column) -> Column:
    """``places``, those that overlap in both texts made one."""
    @F.arrow_udf(PLACES)
    def join(places: pa.Array) -> pa.Array:
        return join_places(places)

    return join(places)


def join_places(places: pa.ListArray) -> pa.ListArray:
    found = places.flatten()
    start, length, doc, other = (np.asarray(found.field(name)) for name in ("start", "length", "first_doc", "first_start"))
    row = np.repeat(np.arange(len(places)), np.diff(np.asarray(places.offsets)))
    order = np.lexsort((start, start - other, doc, row))
    start, length, doc, other, row = (c[order] for c in (start, length, doc, other, row))
    # Places of one row that match the same document at the same distance; each such group lies beyond the one before it.
    group = np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in (row, doc, start - other)], axis=0)) << 32
    reached = np.maximum.accumulate(group + start + length)
    new = np.flatnonzero(np.append(True, (group + start)[1:] > reached[:-1])[:len(start)])
    ends = (reached - group)[np.append(new[1:], len(start))[:len(new)] - 1]
    joined = pa.StructArray.from_arrays([pa.array(c) for c in (
        start[new], (ends - start[new]).astype(np.int32), doc[new], other[new])], ["start", "length", "first_doc", "first_start"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(len(places) + 1)).astype(np.int32)), joined)


def _bodies(text: Column, places: Column) -> Column:
    """``places`` with the text found there, and the ``rest``: as many words after it as a passage has."""
    @F.pandas_udf(BODIES)
    def read(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[{**p, "body": t[p["start"]:(end := p["start"] + p["length"])], "rest": _REST.match(t, end)[0]} for p in found]
                          for t, found in zip(texts, places)], dtype=object)

    return read(text, places)


def shared_sentences(rest: str, other: str) -> int:
    """Characters of the lines and sentences that two texts have in common from their start."""
    low, high = 0, min(len(rest), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if rest[low:middle] == other[low:middle] else (low, middle - 1)
    if low == len(rest):
        return len(rest.rstrip())
    return max((len(rest[:m.end()].rstrip()) for m in _STOP.finditer(rest, 0, low)), default=0)


def _shared(rest: Column, other: Column) -> Column:
    @F.pandas_udf("int")
    def shared(rests: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series(list(map(shared_sentences, rests, others)), dtype="int32")

    return shared(rest, other)


def _read(texts: DataFrame, places: DataFrame) -> DataFrame:
    """A row per place of ``places (doc, places)``, with the text found there."""
    return (texts.join(places.hint("merge"), "doc").select("doc", F.explode(_bodies(F.col("text"), F.col("places"))).alias("c"))
            .select("doc", "c.*").distinct())


def _without(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans`` of ``(start, length)`` in characters and the white space after them."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for t, spans in zip(texts, removed):
            kept, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]) if spans is not None else ():
                kept.append(t[at:span["start"]])
                at = max(at, span["start"] + span["length"])
                while at < len(t) and t[at].isspace():
                    at += 1
            out.append(t if t is None else "".join([*kept, t[at:]]))
        return pd.Series(out, dtype=object)

    return cut(text, spans)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           count_col: str | None = "removed_chunks") -> DataFrame:
    """``docs`` with repeated passages cut from their texts, and their number as ``count_col`` if named.

    The occurrence that stays is the first by document id, then by place; null ids
    come first.  Rows equal in id and text count as one document and keep the same
    passages.  Null texts stay null; a text of which nothing is left is empty.  Other
    columns stay as they are, save one called ``count_col``, which is replaced.
    """
    named = short_batches(docs).withColumn("__doc", F.xxhash64(id_col, text_col))
    texts = named.select(F.col(id_col).alias("id"), F.col("__doc").alias("doc"), F.col(text_col).alias("text"))
    found = saved(_chunks(texts), "line-chunks")
    # Most chunks stand once.  Counting them needs their digests alone.  What is joined by digest is
    # written first: Spark then splits a passage that very many documents share.
    repeated = saved(found.groupBy("digest").count().where("count > 1").select("digest"), "line-digests")
    again = saved(found.join(repeated, "digest"), "line-repeats")
    first = saved(again.groupBy("digest").agg(F.min(F.struct("id", "doc", "start")).alias("first")).select(
        "digest", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start")), "line-first-places")
    place = F.struct("start", "length", "first_doc", "first_start")
    places = (again.join(first, "digest").where("doc != first_doc or start != first_start")
              .groupBy("doc").agg(F.collect_set(place).alias("places")).select("doc", _joined(F.col("places")).alias("places")))
    bodies = saved(_read(texts, places), "line-bodies")
    # The same stretches of the texts that hold them first.
    wanted = bodies.select(F.col("first_doc").alias("doc"), F.col("first_start").alias("start"), "length", "first_doc", "first_start").distinct()
    firsts = saved(_read(texts, wanted.groupBy("doc").agg(F.collect_list(place).alias("places")))
                   .select("first_doc", "first_start", "length", F.col("body").alias("first_body"), F.col("rest").alias("first_rest")),
                   "line-firsts")
    removed = (bodies.join(firsts, ["first_doc", "first_start", "length"]).where("body = first_body")
               .select("doc", "start", (F.col("length") + _shared(F.col("rest"), F.col("first_rest"))).alias("length")).distinct()
               .groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("__removed")))
    removed = saved(removed.withColumnRenamed("doc", "__doc"), "line-removals")
    joined = named.join(removed.hint("merge"), "__doc", "left")
    count = [] if count_col is None else [F.greatest(F.size("__removed"), F.lit(0)).alias(count_col)]
    return joined.select(*[_without(F.col(text_col), F.col("__removed")).alias(c) if c == text_col else F.col(c)
                           for c in docs.columns if c != count_col], *count)
