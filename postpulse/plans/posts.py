"""Post-level queries: keyword tracking, projections, deliveries, activity, statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import formats, text as tx
from postpulse.operators import influence, search, threads
from postpulse.operators import posts as ops
from postpulse.operators.alerts import match_terms
from postpulse.operators.trends import hashtag_tokens
from postpulse.schema import POSTS_SCHEMA
from postpulse.session import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts", POSTS_SCHEMA)


def track_keywords(spark: SparkSession, data_dir: str,
                   terms: Sequence[str] = ops.HEALTH_TERMS) -> DataFrame:
    """Posts matching any tracked term."""
    return ops.track_keywords(_posts(spark, data_dir), terms)


def hashtag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's hashtag list: feed entities, or the text fallback."""
    return _posts(spark, data_dir).select("id", tx.post_hashtags().alias("hashtags"))


def only_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's text reduced to its ASCII word tokens."""
    return _posts(spark, data_dir).select("id", tx.only_words("text").alias("words"))


def author_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.author_listing(_posts(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.author_summary(_posts(spark, data_dir))


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.geo_points(_posts(spark, data_dir))


def geo_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("id", formats.geo_string().alias("location"))


def iso_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.iso_created(_posts(spark, data_dir))


def archive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.archive_created(_posts(spark, data_dir))


def with_batch_time(spark: SparkSession, data_dir: str, interval: int = 5) -> DataFrame:
    return ops.with_batch_time(_posts(spark, data_dir), interval).select("id", "arrived_at", "batch_time")


def batch_post_counts(spark: SparkSession, data_dir: str, interval: int = 1) -> DataFrame:
    return ops.batch_post_counts(_posts(spark, data_dir), interval)


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_versions(_posts(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_deliveries(_posts(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_arrivals(_posts(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.author_activity(_posts(spark, data_dir))


def retweet_leaders(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    return ops.retweet_leaders(_posts(spark, data_dir), top)


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reply_edges(_posts(spark, data_dir))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversation that each post belongs to, and its place in it."""
    return threads.conversation_threads(_posts(spark, data_dir))


def screen_name_alerts(spark: SparkSession, data_dir: str, terms: DataFrame | None = None) -> DataFrame:
    """Which posts mention which author's screen name, or any other table of terms."""
    posts = _posts(spark, data_dir)
    return match_terms(posts, posts.select(F.col("author.screen_name").alias("term")) if terms is None else terms)


def keyword_volume(spark: SparkSession, data_dir: str,
                   terms: Sequence[str] = ops.HEALTH_TERMS) -> DataFrame:
    return ops.keyword_volume(_posts(spark, data_dir), terms)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tag_cooccurrence(_posts(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.arrival_delay_quantiles(_posts(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_authors(_posts(spark, data_dir))


def heavy_hitter_tags(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return ops.heavy_hitter_tags(hashtag_tokens(_posts(spark, data_dir)), share)


# Keyword words: lower-cased text split on anything but letters, digits and '_'.
_WORDS = r"regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')"

def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors scored by the retweets and answers they get, weighted by who gives them."""
    return influence.influence_scores(_posts(spark, data_dir))


def search_posts(spark: SparkSession, data_dir: str, queries: Sequence[str] = search.PHRASES, k: int = 10) -> DataFrame:
    """The best matching posts for each search phrase."""
    return search.search_posts(_posts(spark, data_dir), queries, k)


SEARCH_POSTS_SQL = r"""
WITH latest AS (
  SELECT id, text FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, retweet_count DESC, text DESC NULLS LAST) = 1
),
docs AS (
  SELECT id, text, list_filter(string_split_regex(lower(coalesce(text, '')), '[^\p{L}\p{N}_]+'), lambda w: w <> '') AS words
  FROM latest
),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM docs),
terms AS (SELECT unnest(['food', 'nutrition', 'diet', 'healthy', 'diseasefree', 'physician']) AS word),
queries AS (SELECT word AS query, word FROM terms
            UNION ALL SELECT 'food nutrition diet healthy diseasefree physician', word FROM terms),
hits AS (
  SELECT id, len(words) AS length, t.word, len(list_filter(words, lambda w: w = t.word)) AS f
  FROM docs, terms t WHERE list_contains(words, t.word)
),
weights AS (SELECT word, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM hits, size GROUP BY word, n),
scores AS (
  SELECT query, id, round(sum(idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM hits JOIN weights USING (word) JOIN queries USING (word), size GROUP BY query, id
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, id DESC)::INTEGER AS rank, id, score, text
FROM scores JOIN docs USING (id) QUALIFY rank <= 10
"""

TRACK_KEYWORDS_SQL = f"""
SELECT * FROM posts
WHERE text IS NOT NULL AND list_has_any({_WORDS},
      ['food', 'nutrition', 'diet', 'healthy', 'diseasefree', 'physician'])
"""

SCREEN_NAME_ALERTS_SQL = f"""
WITH terms AS (SELECT DISTINCT lower(author.screen_name) AS text FROM posts),
needs AS (SELECT text AS term, list_filter({_WORDS}, lambda w: w <> '') AS needs FROM terms),
texts AS (SELECT DISTINCT id, {_WORDS} AS words FROM posts WHERE text IS NOT NULL)
SELECT DISTINCT term, id FROM texts, needs WHERE len(needs) > 0 AND list_has_all(words, needs)
"""

CONVERSATION_THREADS_SQL = """
WITH RECURSIVE latest AS (
  SELECT id, created_at, author.id AS author, in_reply_to_user_id AS reply_to, retweeted_status.id AS retweet_of
  FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, retweet_count DESC, created_at DESC,
    in_reply_to_user_id DESC NULLS LAST, retweeted_status.id DESC NULLS LAST, author.id DESC NULLS LAST) = 1
),
parents AS (
  SELECT c.id, p.id AS parent_id FROM latest c JOIN latest p ON p.id = c.retweet_of
  WHERE (p.created_at, p.id) < (c.created_at, c.id)
  UNION ALL
  SELECT c.id, p.id FROM latest c JOIN latest p ON p.author = c.reply_to
  WHERE c.retweet_of IS NULL AND (p.created_at, p.id) < (c.created_at, c.id)
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.created_at DESC, p.id DESC) = 1
),
threads AS (
  SELECT id, NULL::bigint AS parent_id, id AS root_id, 0 AS depth FROM latest WHERE id NOT IN (SELECT id FROM parents)
  UNION ALL
  SELECT p.id, p.parent_id, t.root_id, t.depth + 1 FROM parents p JOIN threads t ON t.id = p.parent_id
)
SELECT id, parent_id, root_id, depth FROM threads
"""

ONLY_WORDS_SQL = """
SELECT id, CASE WHEN text IS NULL THEN NULL
       ELSE array_to_string(list_filter(string_split(text, ' '), lambda x: regexp_full_match(x, '[a-zA-Z0-9]+')), ' ')
       END AS words
FROM posts
"""

AUTHOR_LISTING_SQL = """
SELECT id, author.id AS author_id, author.screen_name, author.name, author.location, author.lang,
       author.friends_count, author.favourites_count, author.followers_count
FROM posts
"""

AUTHOR_SUMMARY_SQL = """
SELECT id, coalesce(author.name, 'null') || '@' || coalesce(author.location, 'null') || '@' ||
       coalesce(CAST(author.followers_count AS VARCHAR), 'null') || '@' ||
       coalesce(CAST(author.friends_count AS VARCHAR), 'null') || '@' ||
       coalesce(CAST(author.favourites_count AS VARCHAR), 'null') AS line
FROM posts
"""

GEO_POINTS_SQL = "SELECT id, geo.latitude AS latitude, geo.longitude AS longitude FROM posts"

ISO_INSTANT_SQL = "SELECT id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS created FROM posts"

ARCHIVE_DATE_SQL = """
SELECT id, strftime(created_at AT TIME ZONE 'America/Chicago', '%a %b %d %H:%M:%S ') ||
       CASE WHEN (created_at AT TIME ZONE 'America/Chicago') - (created_at AT TIME ZONE 'UTC')
                 = INTERVAL '-5 hours' THEN 'CDT' ELSE 'CST' END ||
       strftime(created_at AT TIME ZONE 'America/Chicago', ' %Y') AS created
FROM posts
"""

WITH_BATCH_TIME_SQL = """
SELECT id, arrived_at, make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 5000000) + 5000000) AS batch_time
FROM posts
"""

BATCH_POST_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 1000000) + 1000000) AS batch_time,
       count(*) AS posts
FROM posts GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM posts)
SELECT p.id, count(*) AS deliveries, (SELECT count(*) FROM v WHERE v.id = p.id) AS versions,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM posts p GROUP BY p.id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT id, created_at, arrived_at, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS delay_seconds,
       CASE WHEN (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 > 10 THEN 'late' ELSE 'early' END AS kind
FROM posts
WHERE (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 > 10 OR arrived_at < created_at
"""

_LATEST_CTE = """
latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, retweet_count DESC) = 1
)
"""

AUTHOR_ACTIVITY_SQL = "WITH " + _LATEST_CTE + """
SELECT author.id AS author_id,
       arg_max_null(author.screen_name, (arrived_at, author.screen_name)) AS screen_name,
       count(*) AS posts, count(retweeted_status) AS retweets, count(in_reply_to_user_id) AS replies,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM latest GROUP BY author.id
"""

RETWEET_LEADERS_SQL = """
WITH c AS (
  SELECT retweeted_status.id AS original_id, max(retweeted_status.author_id) AS original_author_id,
         count(DISTINCT id) AS retweets
  FROM posts WHERE retweeted_status.id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY retweets DESC, original_id) AS rank, original_id, original_author_id, retweets
  FROM c) WHERE rank <= 100
"""

REPLY_EDGES_SQL = """
SELECT author.id AS author_id, in_reply_to_user_id AS reply_to_user_id, count(DISTINCT id) AS replies
FROM posts WHERE in_reply_to_user_id IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_VOLUME_SQL = f"""
WITH t AS (SELECT unnest(['food', 'nutrition', 'diet', 'healthy', 'diseasefree', 'physician']) AS term)
SELECT make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 60000000)) AS minute_start, term,
       count(DISTINCT id) AS posts
FROM posts, t
WHERE text IS NOT NULL AND list_contains({_WORDS}, term)
GROUP BY ALL
"""

# Text fallback for posts whose feed entities are NULL.
_FALLBACK = r"""regexp_extract_all(coalesce(text, ''), '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)', 1)"""

HASHTAG_ENTITIES_SQL = f"""
SELECT id, CASE WHEN hashtag_entities IS NOT NULL THEN list_transform(hashtag_entities, lambda e: e.text)
                ELSE {_FALLBACK} END AS hashtags
FROM posts
"""

TAG_COOCCURRENCE_SQL = "WITH " + _LATEST_CTE + f""",
tags AS (
  SELECT id, list_distinct(list_transform(
           CASE WHEN hashtag_entities IS NOT NULL THEN list_transform(hashtag_entities, lambda e: e.text)
                ELSE {_FALLBACK} END, lambda t: lower(t))) AS tags
  FROM latest
),
one AS (SELECT id, unnest(tags) AS tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM one a JOIN one b ON a.id = b.id AND a.tag < b.tag
GROUP BY ALL
"""

APPROX_DISTINCT_AUTHORS_EXACT_SQL = """
SELECT make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 600000000)) AS window_start,
       count(DISTINCT author.id)::DOUBLE AS approx_authors
FROM posts GROUP BY 1
"""

HEAVY_HITTER_TAGS_EXACT_SQL = """
WITH tok AS (SELECT unnest(string_split(text, ' ')) AS tag FROM posts WHERE text IS NOT NULL),
tags AS (SELECT tag FROM tok WHERE starts_with(tag, '#'))
SELECT tag, count(*) AS approx_n FROM tags GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM tags)
"""
