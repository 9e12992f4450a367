"""Trending hashtags over sliding windows.

Tags are the space-split pieces of the text that begin with '#', exactly as the
trend jobs count them.  Windows are ``[s, s + length)`` for every ``s`` that is
a multiple of ``slide`` from the Unix epoch.

For tables, counting does not copy each occurrence into every window: tags are
first counted per slot of ``gcd(length, slide)`` seconds (a map-side combined
aggregate), and only those slot counts are spread over the ``length / slot``
windows that contain them.  A 60 s window sliding by 2 s thus costs one small
expansion per (slot, tag) instead of 30 copies of each occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.formats import report_header, report_line
from postpulse.functions.text import space_pieces
from postpulse.operators.ranking import rank_in_groups

_MICROS = 1_000_000
# Parts in which a window's tags are ranked before the best of each part meet.
_RANK_PARTS = 32


def hashtag_tokens(posts: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """One row per hashtag occurrence: ``(id, <time_col>, pos, tag)``.

    ``pos`` is the 0-based index of the piece in the space split, counting the
    empty pieces that doubled spaces leave.  NULL text yields no rows.
    """
    return (posts
            .select("id", time_col, F.posexplode(space_pieces("text")).alias("pos", "tag"))
            .where(F.col("tag").startswith("#")))


def slot_counts(tags: DataFrame, time_col: str, slot: int) -> DataFrame:
    """``slot_us, tag, c``: occurrences of each tag per slot of ``slot`` seconds."""
    us = F.unix_micros(F.col(time_col))
    slot_us = slot * _MICROS
    return (tags
            .select((us - F.pmod(us, F.lit(slot_us))).alias("slot_us"), "tag")
            .groupBy("slot_us", "tag")
            .agg(F.count(F.lit(1)).alias("c")))


def windowed_tag_counts(tags: DataFrame, length: int = 60, slide: int = 2,
                        time_col: str = "arrived_at") -> DataFrame:
    """Occurrences of each tag in every sliding window that holds it.

    Returns ``(window_start, window_end, tag, n)``; empty windows have no row.
    An occurrence at time t is in every window with ``s <= t < s + length``.
    """
    if length <= 0 or slide <= 0:
        raise ValueError("window length and slide must be positive")
    return counts_in_windows(slot_counts(tags, time_col, math.gcd(length, slide)), length, slide)


def counts_in_windows(counts: DataFrame, length: int, slide: int, slot: int | None = None) -> DataFrame:
    """Adds up ``slot_counts`` for every window that holds them."""
    slot = slot or math.gcd(length, slide)
    # A slot [b, b + slot) lies in window s (a multiple of slide) exactly when
    # s <= b and s + length > b; such starts are b - k*slot, k = 0..length/slot-1,
    # kept when they are multiples of slide.
    k_max = length // slot - 1
    slide_us = slide * _MICROS
    spread = (counts.select(F.explode(F.sequence(F.lit(0), F.lit(k_max))).alias("k"), "slot_us", "tag", "c")
              .select((F.col("slot_us") - F.col("k") * F.lit(slot * _MICROS)).alias("start_us"), "tag", "c")
              .where(F.pmod("start_us", F.lit(slide_us)) == 0))
    return (spread.groupBy("start_us", "tag")
            .agg(F.sum("c").alias("n"))
            .select(F.timestamp_micros("start_us").alias("window_start"),
                    F.timestamp_micros(F.col("start_us") + F.lit(length * _MICROS)).alias("window_end"),
                    "tag", "n"))


def window_topic_totals(counts: DataFrame) -> DataFrame:
    """Number of distinct tags per window, counted before any top-k cut."""
    return (counts.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("total_topics")))


def rank_topics(counts: DataFrame, partition_cols=("window_start",)) -> DataFrame:
    """Rank tags within each window: by ``n`` descending, ties by tag ascending
    (binary order of UTF-8 equals code-point order), ranks 1..m with no gaps.  A window
    with any number of tags spreads over tasks."""
    return rank_in_groups(counts, partition_cols, (F.col("n").desc(), F.col("tag").asc()))


def top_topics(counts: DataFrame, k: int = 5, partition_cols=("window_start",)) -> DataFrame:
    """Tags of rank 1..k per window with the window's distinct-tag total.

    A window's tags are first ranked in parts, by a hash of the tag, so that no task
    sorts them all.  Each part hands on its ``k`` best, the first with the part's
    number of tags, and only those few are ranked per window.
    """
    best_first = (F.col("n").desc(), F.col("tag").asc())
    part = Window.partitionBy(*partition_cols, "_part").orderBy(*best_first)
    whole_part = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_parts = (counts.withColumn("_part", F.pmod(F.xxhash64("tag"), F.lit(_RANK_PARTS)))
                .withColumns({"_rank": F.row_number().over(part), "_tags": F.count(F.lit(1)).over(whole_part)})
                .where(F.col("_rank") <= k))
    window = Window.partitionBy(*partition_cols).orderBy(*best_first)
    whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (in_parts.select(*counts.columns, F.row_number().over(window).alias("rank"),
                            F.sum(F.when(F.col("_rank") == 1, F.col("_tags"))).over(whole).alias("total_topics"))
            .where(F.col("rank") <= k))


def window_lines(length: Column) -> Column:
    """The report lines ``(line_no, line)`` of one trend row; rank 1 brings the header along.
    A row without a tag stands for a window without any and gives the header alone."""
    def line(number: Column, text: Column) -> Column:
        return F.struct(number.cast("int").alias("line_no"), text.alias("line"))

    own = line(F.col("rank"), report_line(F.col("tag"), F.col("n")))
    header = line(F.lit(0), report_header(length, F.col("total_topics")))
    return F.when(F.col("tag").isNull(), F.array(header)).when(F.col("rank") == 1, F.array(header, own)).otherwise(F.array(own))


def trend_report(top: DataFrame, length: int) -> DataFrame:
    """Printed report lines per window: line 0 is the header, line r the tag of rank r."""
    return top.select("window_end", F.explode(window_lines(F.lit(length))).alias("l")).select("window_end", "l.*")


def trend_spikes(tags: DataFrame, minutes: int = 1, min_n: int = 5, factor: float = 2.0,
                 time_col: str = "arrived_at") -> DataFrame:
    """Hashtags bursting from one period to the next.

    Occurrences per tag per epoch-aligned period of ``minutes``; a tag spikes
    in a period when it has at least ``min_n`` occurrences and at least
    ``factor`` times those of the previous period (a missing period counts 0,
    and is treated as 1 for the ratio).  Counts join their own previous period
    on ``(period, tag)``, so a hot tag spreads over its periods.
    """
    seconds = minutes * 60
    us = F.unix_micros(F.col(time_col))
    counts = (tags.select((us - F.pmod(us, F.lit(seconds * _MICROS))).alias("start_us"), "tag")
              .groupBy("start_us", "tag").agg(F.count(F.lit(1)).alias("n")))
    previous = counts.select((F.col("start_us") + F.lit(seconds * _MICROS)).alias("start_us"), "tag",
                             F.col("n").alias("prev_n"))
    joined = counts.join(previous, ["start_us", "tag"], "left").fillna(0, subset=["prev_n"])
    return (joined.where((F.col("n") >= min_n) & (F.col("n") >= F.lit(factor) * F.greatest("prev_n", F.lit(1))))
            .select(F.timestamp_micros("start_us").alias("period_start"), "tag", "n", "prev_n"))


def trend_episodes(top: DataFrame, slide: int = 2) -> DataFrame:
    """When each tag trended: a row for each longest run of windows, ``slide`` seconds apart, that list it.

    Runs are joined within each hour first, then over all hours, so a tag that always
    trends gives one row per hour to the last step.
    """
    def join_runs(runs: DataFrame, *within: str) -> DataFrame:
        in_time = Window.partitionBy("tag", *within).orderBy("first_window_end")
        follows = F.col("first_window_end") == F.lag("last_window_end").over(in_time) + F.make_dt_interval(secs=F.lit(slide))
        return (runs.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_time))
                .groupBy("tag", *within, "_run")
                .agg(F.min("first_window_end").alias("first_window_end"), F.max("last_window_end").alias("last_window_end"),
                     F.sum("windows").alias("windows"), F.min("best_rank").alias("best_rank"), F.max("peak_n").alias("peak_n"))
                .drop("_run"))

    single = top.select("tag", F.col("window_end").alias("first_window_end"), F.col("window_end").alias("last_window_end"),
                        F.lit(1).cast("bigint").alias("windows"), F.col("rank").alias("best_rank"), F.col("n").alias("peak_n"),
                        F.date_trunc("hour", "window_end").alias("_hour"))
    return join_runs(join_runs(single, "_hour").drop("_hour"))


def trends(posts: DataFrame, length: int = 60, slide: int = 2, k: int = 5,
           time_col: str = "arrived_at") -> DataFrame:
    """Top ``k`` tags per sliding window of ``posts``, as trend rows."""
    counts = windowed_tag_counts(hashtag_tokens(posts, time_col), length, slide, time_col)
    return top_topics(counts, k).select("window_start", "window_end", "rank", "tag", "n", "total_topics")
