"""Sliding trend windows kept as rings of slot counts.

A stream counts hashtags per slot, not per window.  Tags are dealt to a fixed number of
parts, and each part keeps the counts of its tags for as long as the longest window.
Timers fire as event time passes window ends: the count of a tag moves on by adding the newest slot
and taking off the expired one, however many windows overlap.  Each part hands on
its best tags and its number of tags, so a window is ranked from a few rows.

A window is reported twice: first as soon as event time reaches its end, and finally
``delay`` seconds later, when late posts are in.  Windows without a tag are reported too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from postpulse.functions.text import space_hashtags

# Parts are keys of the checkpointed state, so their number stays.
PARTS = 32
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
_OUTPUT = "final boolean, again boolean, window_length int, window_end bigint, tag string, n bigint, part_topics bigint"
_NEVER = -(1 << 62)


def best_per_window(tags: np.ndarray, slots: np.ndarray, n: np.ndarray, ends: range, length: int,
                    k: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """``end, tags, counts, number of tags`` of the windows of ``length`` that end at ``ends``.

    Of each window the ``k`` tags with the greatest counts, ties to the smaller tag; all without ``k``.
    """
    codes, names = pd.factorize(tags, sort=True)
    order = np.argsort(slots, kind="stable")
    codes, slots, n = codes[order], slots[order], n[order]
    counts = np.zeros(len(names), np.int64)
    bounds = np.searchsorted(slots, [np.asarray(ends) - length, np.asarray(ends)])
    oldest = newest = bounds[0, 0] if len(ends) else 0
    for end, low, high in zip(ends, *bounds.tolist()):
        np.add.at(counts, codes[newest:high], n[newest:high])
        np.subtract.at(counts, codes[oldest:low], n[oldest:low])
        oldest, newest = low, high
        held = np.flatnonzero(counts)
        best = held
        if k is not None and len(held) > k:
            least = np.partition(counts[held], -k)[-k]
            above = held[counts[held] > least]
            best = np.concatenate([above, held[counts[held] == least][:k - len(above)]])
        yield end, names[best], counts[best], len(held)


class TrendRings(StatefulProcessor):
    """Keeps the rings of one part of the tags; times are in seconds.

    ``reported`` and ``settled`` are the last window ends that had their first and their final report.
    """

    def __init__(self, lengths: Sequence[int], slide: int, delay: int, k: int | None):
        self._lengths, self._slide, self._delay, self._k = lengths, slide, delay, k

    def init(self, handle) -> None:
        self._handle = handle
        self._state = handle.getValueState("ring", "ring binary, start bigint, reported bigint, settled bigint")

    def _load(self) -> tuple[pd.DataFrame, int, int, int]:
        if not self._state.exists():
            return pd.DataFrame({"tag": pd.Series(dtype=object), "slot": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")}), \
                -_NEVER, _NEVER, _NEVER
        ring, *marks = self._state.get()
        return pa.ipc.open_stream(ring).read_pandas(), *marks

    def _save(self, ring: pd.DataFrame, start: int, reported: int, settled: int) -> None:
        table, sink = pa.Table.from_pandas(ring, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self._state.update((sink.getvalue().to_pybytes(), start, reported, settled))
        self._handle.registerTimer((max(start, reported) + self._slide) * 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ring, start, reported, settled = self._load()
        added = pd.concat(rows)
        start = min(start, int(added["slot"].min()) // self._slide * self._slide)
        ring = (pd.concat([ring, added.loc[added["tag"].notna(), ["tag", "slot", "n"]]])
                .groupby(["tag", "slot"], as_index=False)["n"].sum())
        self._save(ring, start, reported, settled)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ring, start, reported, settled = self._load()
        now = timerValues.getCurrentWatermarkInMs() // 1000
        newest, closed = (max(mark, at // self._slide * self._slide)
                          for mark, at in ((reported, now), (settled, now - self._delay)))
        # Windows reported before, windows that close at once, and windows that stay open.
        bounds = [max(settled, start), max(settled, start, min(closed, reported)), max(start, reported, closed), newest]
        out = [rows for low, high, final, again in ((*bounds[:2], True, True), (bounds[1], closed, True, False), (*bounds[2:], False, False))
               for rows in self._windows(ring, range(low + self._slide, high + 1, self._slide), final, again, key[0] == 0)]
        self._save(ring[ring["slot"] >= closed + self._slide - max(self._lengths)], start, newest, closed)
        return iter(out)

    def _windows(self, ring: pd.DataFrame, ends: range, final: bool, again: bool, mark_quiet: bool) -> Iterator[pd.DataFrame]:
        """Rows of the windows that end at ``ends``; with ``mark_quiet``, one without a tag where there is none."""
        for length in self._lengths if len(ends) else ():
            parts = []
            for end, tags, n, topics in best_per_window(*(ring[c].to_numpy() for c in ("tag", "slot", "n")), ends, length, self._k):
                if topics:
                    parts.append((np.full(len(tags), end), tags, n, np.append(topics, np.zeros(len(tags) - 1, np.int64))))
                elif mark_quiet:
                    parts.append(([end], [None], [0], [0]))
            if parts:
                end, tags, n, topics = (np.concatenate(column) for column in zip(*parts))
                yield pd.DataFrame({"final": final, "again": again, "window_length": np.int32(length),
                                    "window_end": end.astype("int64"), "tag": tags, "n": n.astype("int64"), "part_topics": topics.astype("int64")})


def slot_counts(posts: DataFrame, slot: int, time_col: str, counted: Column | None = None) -> DataFrame:
    """``slot, tag, n, seen``: hashtags per slot, added up within each task's batches.

    ``seen`` is the latest time among the posts behind a row.  A row without a tag tells how far
    each batch's posts reach, those without hashtags included.  Posts for which ``counted`` is not
    true give no tags.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            posts = batch.to_pandas()
            tags = posts.explode("tags").dropna(subset="tags").groupby(["slot", "tags"], as_index=False).agg(
                n=("tags", "size"), seen=("seen", "max")).rename(columns={"tags": "tag"})
            reach = pd.DataFrame({"slot": [posts["slot"].min()], "tag": [None], "n": [0], "seen": [posts["seen"].max()]})
            yield pa.RecordBatch.from_pandas(
                pd.concat([tags, reach]) if len(tags) else reach, preserve_index=False,
                schema=pa.schema([("slot", pa.int64()), ("tag", pa.string()), ("n", pa.int64()), ("seen", pa.int64())]))

    us = F.unix_micros(F.col(time_col))
    tags = space_hashtags("text") if counted is None else F.when(counted, space_hashtags("text"))
    rows = posts.where(F.col(time_col).isNotNull()).select(
        (F.floor(us / F.lit(slot * 1_000_000)) * slot).alias("slot"), tags.alias("tags"), us.alias("seen"))
    return (rows.mapInArrow(add_up, "slot bigint, tag string, n bigint, seen bigint")
            .withColumn("seen", F.timestamp_micros("seen")))


def trend_parts(posts: DataFrame, lengths: Sequence[int], slide: int = 2, delay: int = 10, k: int | None = 10,
                time_col: str = "arrived_at", counted: Column | None = None) -> DataFrame:
    """The stream of every window's best tags by part: ``final, again, window_length, window_end, tag, n,
    part_topics``.

    All rows of a report come in one micro-batch; ``again`` marks those of windows reported before.  Without ``k``, these are the counts of all tags.
    Posts count in each window that is still open when they arrive, however late.
    """
    # Posts are late for Spark only once every window that holds them has had its final report:
    # event time runs ahead by as much as its watermark stays behind.
    behind = F.make_dt_interval(secs=F.lit(max(lengths) + delay))
    part = F.when(F.col("tag").isNull(), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("tag"), F.lit(PARTS)).cast("int")))
    slots = (slot_counts(posts, math.gcd(slide, *lengths), time_col, counted)
             .select((F.col("seen") + behind).alias("until"), "slot", "tag", "n", F.explode(part).alias("part"))
             .withWatermark("until", f"{max(lengths) + delay} seconds"))
    return (slots.groupBy("part").transformWithStateInPandas(TrendRings(lengths, slide, delay, k), _OUTPUT, "append", "eventTime")
            .withColumn("window_end", F.timestamp_seconds("window_end")))


def rank_reports(parts: DataFrame, k: int) -> DataFrame:
    """Reports ranked from the parts of a micro-batch: tags of rank 1 to ``k`` with the window's
    number of tags.  A window without tags keeps one row, without a tag and with a total of 0."""
    window = Window.partitionBy("final", "again", "window_length", "window_end")
    best_first = window.orderBy(F.col("tag").isNull(), F.col("n").desc(), F.col("tag").asc())
    start = F.col("window_end") - F.make_dt_interval(secs=F.col("window_length"))
    return (parts.select("final", "again", "window_length", start.alias("window_start"), "window_end",
                         F.row_number().over(best_first).alias("rank"), "tag", "n",
                         F.sum("part_topics").over(window).alias("total_topics"))
            .where((F.col("rank") <= k) & (F.col("tag").isNotNull() | (F.col("total_topics") == 0))))
