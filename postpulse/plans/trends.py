"""Trend queries over stored posts: tags, windowed counts, ranks, top-k, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import trends as ops
from postpulse.schema import POSTS_SCHEMA
from postpulse.session import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts", POSTS_SCHEMA)


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence by the space-split rule."""
    return ops.hashtag_tokens(_posts(spark, data_dir)).select("id", "arrived_at", "pos", "tag")


def windowed_tag_counts(spark: SparkSession, data_dir: str, length: int = 60) -> DataFrame:
    """Occurrences of each tag in every 2 s-sliding window of arrival time."""
    posts = _posts(spark, data_dir)
    return ops.windowed_tag_counts(ops.hashtag_tokens(posts), length, 2)


def window_topic_totals(spark: SparkSession, data_dir: str, length: int = 60) -> DataFrame:
    """Distinct tags per sliding window."""
    return ops.window_topic_totals(windowed_tag_counts(spark, data_dir, length))


def rank_topics(spark: SparkSession, data_dir: str, length: int = 60) -> DataFrame:
    """Every tag of every window with its rank."""
    ranked = ops.rank_topics(windowed_tag_counts(spark, data_dir, length))
    return ranked.select("window_start", "window_end", "tag", "n", "rank")


def top_topics(spark: SparkSession, data_dir: str, length: int = 60, k: int = 5) -> DataFrame:
    """Top k tags per sliding window with the window's distinct-tag total."""
    return ops.trends(_posts(spark, data_dir), length, 2, k)


def trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag was among the top 5, for how long, and how high it rose."""
    return ops.trend_episodes(top_topics(spark, data_dir))


def trend_report(spark: SparkSession, data_dir: str, length: int = 60, k: int = 5) -> DataFrame:
    """Printed report lines per window."""
    return ops.trend_report(top_topics(spark, data_dir, length, k), length)


def trends_by_created_at(spark: SparkSession, data_dir: str, length: int = 60, k: int = 5) -> DataFrame:
    """Top k tags per sliding window of creation time, for backfills."""
    return ops.trends(_posts(spark, data_dir), length, 2, k, time_col="created_at")


def trend_spikes(spark: SparkSession, data_dir: str, minutes: int = 1, min_n: int = 5,
                 factor: float = 2.0) -> DataFrame:
    """Hashtags whose count per minute of arrival at least doubles from the
    previous minute, with at least 5 occurrences."""
    return ops.trend_spikes(ops.hashtag_tokens(_posts(spark, data_dir)), minutes, min_n, factor)


def approx_topic_totals(spark: SparkSession, data_dir: str, length: int = 60,
                        rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tags per sliding window with HyperLogLog++ sketches.

    Sketches are built per 2 s slot and merged into each window, so the work
    per window does not grow with its occurrences; ``rsd`` 0.01 keeps estimates
    well inside 5% of the exact count.
    """
    posts = _posts(spark, data_dir)
    tags = ops.hashtag_tokens(posts)
    us = F.unix_micros("arrived_at")
    slot_us = 2 * 1_000_000
    lg = _hll_lg_k(rsd)
    per_slot = (tags.select((us - F.pmod(us, F.lit(slot_us))).alias("slot_us"), "tag")
                .groupBy("slot_us").agg(F.hll_sketch_agg("tag", lg).alias("sk")))
    k_max = length // 2 - 1
    spread = per_slot.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(k_max)),
                              lambda k: F.col("slot_us") - k * F.lit(slot_us))).alias("start_us"), "sk")
    merged = spread.groupBy("start_us").agg(F.hll_union_agg("sk").alias("sk"))
    return merged.select(
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(length * 1_000_000)).alias("window_end"),
        F.hll_sketch_estimate("sk").cast("double").alias("approx_topics"))


def _hll_lg_k(rsd: float) -> int:
    """Smallest sketch size (log2 of buckets) with relative error about ``rsd``."""
    lg = 4
    while 1.04 / (2 ** (lg / 2)) > rsd and lg < 21:
        lg += 1
    return lg


_TOKENS_CTE = """
tok AS (
  SELECT id, arrived_at, created_at, unnest(generate_series(0, len(string_split(text, ' ')) - 1)) AS pos,
         unnest(string_split(text, ' ')) AS tag
  FROM posts WHERE text IS NOT NULL
),
tags AS (SELECT * FROM tok WHERE starts_with(tag, '#'))
"""

HASHTAG_TOKENS_SQL = "WITH " + _TOKENS_CTE + "SELECT id, arrived_at, pos, tag FROM tags"

TREND_SPIKES_SQL = "WITH " + _TOKENS_CTE + """,
c AS (
  SELECT epoch_us(arrived_at) - (epoch_us(arrived_at) % 60000000) AS start_us, tag, count(*) AS n
  FROM tags GROUP BY ALL
)
SELECT make_timestamp(c.start_us) AS period_start, c.tag, c.n, coalesce(p.n, 0) AS prev_n
FROM c LEFT JOIN c p ON p.tag = c.tag AND p.start_us = c.start_us - 60000000
WHERE c.n >= 5 AND c.n >= 2 * greatest(coalesce(p.n, 0), 1)
"""


def _counts_sql(length: int, time_col: str = "arrived_at") -> str:
    return "WITH " + _TOKENS_CTE + f""",
slots AS (
  SELECT epoch_us({time_col}) - (epoch_us({time_col}) % 2000000) AS slot_us, tag FROM tags
),
spread AS (
  SELECT slot_us - k * 2000000 AS start_us, tag
  FROM slots, range(0, {length // 2}) AS r(k)
),
counts AS (
  SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + {length} * 1000000) AS window_end,
         tag, count(*) AS n
  FROM spread GROUP BY ALL
)
"""


WINDOWED_TAG_COUNTS_SQL = _counts_sql(60) + "SELECT * FROM counts"

WINDOW_TOPIC_TOTALS_SQL = _counts_sql(60) + \
    "SELECT window_start, window_end, count(*) AS total_topics FROM counts GROUP BY ALL"

RANK_TOPICS_SQL = _counts_sql(60) + """
SELECT window_start, window_end, tag, n,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag ASC) AS rank
FROM counts
"""


def _top_sql(length: int, k: int, time_col: str = "arrived_at") -> str:
    return _counts_sql(length, time_col) + f"""
, ranked AS (
  SELECT window_start, window_end,
         row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag ASC) AS rank,
         tag, n, count(*) OVER (PARTITION BY window_start) AS total_topics
  FROM counts
)
SELECT * FROM ranked WHERE rank <= {k}
"""


TOP_TOPICS_SQL = _top_sql(60, 5)

TREND_HISTORY_SQL = f"""
SELECT tag, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       min(rank) AS best_rank, max(n) AS peak_n
FROM (SELECT *, epoch_us(window_end) // 2000000 - row_number() OVER (PARTITION BY tag ORDER BY window_end) AS run
      FROM ({TOP_TOPICS_SQL}) t) r
GROUP BY tag, run
"""

TRENDS_BY_CREATED_AT_SQL = _top_sql(60, 5, "created_at")

TREND_REPORT_SQL = _top_sql(60, 5).replace("SELECT * FROM ranked WHERE rank <= 5", """
SELECT window_end, 0 AS line_no,
       chr(10) || 'Popular topics in last 60 seconds (' || total_topics || ' total):' AS line
FROM ranked WHERE rank = 1
UNION ALL
SELECT window_end, rank AS line_no, tag || ' (' || n || ' tweets)' AS line
FROM ranked WHERE rank <= 5
""")


def _closed_windows_sql(lengths, k: int, delay_s: int = 10, with_length: bool = True) -> str:
    """Top-k rows of the windows a stream emits: those ending at most ``delay_s``
    before the last arrival."""
    parts = []
    for length in lengths:
        head = f"{length} AS window_length, " if with_length else ""
        parts.append(f"""
SELECT {head}window_start, window_end, rank, tag, n, total_topics FROM ({_top_sql(length, k)}) t
WHERE epoch_us(window_end) <= (SELECT max(epoch_us(arrived_at)) FROM posts) - {delay_s} * 1000000""")
    return "\nUNION ALL\n".join(parts)


TRENDING_TOPICS_SQL = _closed_windows_sql((30, 10), 10)

TOPIC_MONITOR_SQL = _closed_windows_sql((60, 10), 5)

SLIDING_TRENDS_STREAM_SQL = _closed_windows_sql((60,), 5, with_length=False)

WRITE_TRENDS_SQL = TRENDING_TOPICS_SQL

LIVE_TREND_REPORTS_SQL = "WITH " + _TOKENS_CTE + """,
ends AS (
  SELECT window_length, end_us
  FROM (VALUES (30), (10)) AS l(window_length),
       (SELECT unnest(range((min(epoch_us(arrived_at)) // 2000000 + 1) * 2000000,
                            max(epoch_us(arrived_at)) - 10000000 + 1, 2000000)) AS end_us FROM posts)
),
spread AS (
  SELECT window_length, (epoch_us(arrived_at) // 2000000 + 1 + k) * 2000000 AS end_us, tag
  FROM tags, (VALUES (30), (10)) AS l(window_length), range(0, 15) AS r(k)
  WHERE k < window_length // 2
),
counts AS (SELECT window_length, end_us, tag, count(*) AS n FROM spread GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_length, end_us ORDER BY n DESC, tag ASC) AS rank FROM counts
),
totals AS (
  SELECT e.window_length, e.end_us, count(c.tag) AS total
  FROM ends e LEFT JOIN counts c ON c.window_length = e.window_length AND c.end_us = e.end_us
  GROUP BY ALL
),
lines AS (
  SELECT window_length, end_us, 0 AS line_no,
         chr(10) || 'Popular topics in last ' || window_length || ' seconds (' || total || ' total):' AS line
  FROM totals
  UNION ALL
  SELECT window_length, end_us, rank, tag || ' (' || n || ' tweets)'
  FROM ranked SEMI JOIN ends USING (window_length, end_us) WHERE rank <= 10
)
SELECT window_length, make_timestamp(end_us) AS window_end, line_no, line FROM lines
"""
