"""Trend windows for jobs that write several outputs from one read of the posts.

The job has no streaming state of its own.  Each micro-batch writes the slot counts that open
windows still need, and the next one goes on from there, so a replayed batch finds
what it found before and writes the same windows again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.trends import counts_in_windows, hashtag_tokens, slot_counts, top_topics
from postpulse.schema import TREND_SCHEMA
from postpulse.sinks.files import read_or_empty

_MICROS = 1_000_000
_RING = "slot_us bigint, tag string, c bigint"


def write_closed_windows(posts: DataFrame, batch_id: int, out_dir: str, lengths: Sequence[int] = (30, 10), slide: int = 2,
                         k: int = 10, delay: int = 10) -> None:
    """Writes the windows that ``posts`` close to ``<out_dir>/trends``, as trend rows of rank 1 to ``k``.

    A window closes once a post arrives ``delay`` seconds after its end.  Posts count in every window
    that is open when they come.  What is carried on lies in ``<out_dir>/slots``; the row
    without a tag says how far the posts have come.
    """
    slot = math.gcd(slide, *lengths)
    before = read_or_empty(posts.sparkSession, f"{out_dir}/slots/batch_id={batch_id - 1}", _RING)
    reach = [table.agg(F.max(latest)).first()[0] for table, latest in (
        (before.where("tag IS NULL"), F.col("slot_us")), (posts, F.unix_micros("arrived_at")))]
    last, now = reach[0], max((r for r in reach if r is not None), default=None)
    counts = (before.where("tag IS NOT NULL").unionByName(slot_counts(hashtag_tokens(posts), "arrived_at", slot))
              .groupBy("slot_us", "tag").agg(F.sum("c").alias("c")).persist())

    def closed(reach: int | None):
        return F.timestamp_micros(F.lit(reach).cast("bigint") - delay * _MICROS)

    windows = reduce(DataFrame.unionByName, [
        counts_in_windows(counts, length, slide, slot).withColumn("window_length", F.lit(length)) for length in lengths])
    windows = windows.where((F.col("window_end") <= closed(now)) & (F.lit(last is None) | (F.col("window_end") > closed(last))))
    trends = top_topics(windows, k, partition_cols=("window_length", "window_start"))
    trends.select(*TREND_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/trends/batch_id={batch_id}")

    needed = F.lit(now).cast("bigint") - (delay + max(lengths)) * _MICROS
    carried = counts.where(F.col("slot_us") >= needed).unionByName(
        posts.sparkSession.createDataFrame([(now, None, 0)] if now is not None else [], _RING))
    carried.write.mode("overwrite").parquet(f"{out_dir}/slots/batch_id={batch_id}")
    counts.unpersist()
