"""Operators over posts: keyword tracking, projections, deliveries and activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import formats, text as tx
from postpulse.functions.time import floor_time, iso_instant, archive_date, seconds_between, slot_end
from postpulse.schema import POST_COLUMNS

# The health terms the archive and keyword reports track by default.
HEALTH_TERMS = ("food", "nutrition", "diet", "healthy", "diseasefree", "physician")


def track_keywords(posts: DataFrame, terms: Sequence[str] = HEALTH_TERMS) -> DataFrame:
    """Posts whose text matches any term, case-insensitively on whole words; a
    term of several words needs all of them, in any order.  An empty list keeps all."""
    if not terms:
        return posts
    return posts.where(tx.matches_any_term("text", list(terms)))


def with_hashtags(posts: DataFrame) -> DataFrame:
    return posts.withColumn("hashtags", tx.post_hashtags())


def author_listing(posts: DataFrame) -> DataFrame:
    return posts.select("id", F.col("author.id").alias("author_id"), "author.screen_name", "author.name",
                        "author.location", "author.lang", "author.friends_count",
                        "author.favourites_count", "author.followers_count")


def author_summary(posts: DataFrame) -> DataFrame:
    return posts.select("id", formats.author_summary().alias("line"))


def geo_points(posts: DataFrame) -> DataFrame:
    return posts.select("id", F.col("geo.latitude").alias("latitude"), F.col("geo.longitude").alias("longitude"))


def with_batch_time(posts: DataFrame, interval: int = 5) -> DataFrame:
    """Adds ``batch_time``: the end of the epoch-aligned arrival slot."""
    return posts.withColumn("batch_time", slot_end("arrived_at", interval))


def batch_post_counts(posts: DataFrame, interval: int = 1) -> DataFrame:
    return (posts.select(slot_end("arrived_at", interval).alias("batch_time"))
            .groupBy("batch_time").agg(F.count(F.lit(1)).alias("posts")))


def delivery_ledger(posts: DataFrame, archive_terms: Sequence[str] = HEALTH_TERMS, interval: int = 5) -> DataFrame:
    """Per arrival slot and post id: deliveries, those that the archive keeps, and their hashtags."""
    return (posts.select(slot_end("arrived_at", interval).alias("batch_time"), "id", F.coalesce(F.array_size(tx.space_hashtags("text")), F.lit(0)).alias("n"),
                         tx.matches_any_term("text", list(archive_terms)).alias("kept"))
            .groupBy("batch_time", "id")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if("kept").alias("archived"), F.sum("n").alias("tags")))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Totals per arrival slot of ledgers from any number of batches; an id counts as one document."""
    sums = [F.sum(c).alias(c) for c in ("posts", "archived", "tags")]
    return (ledger.groupBy("batch_time", "id").agg(*sums).groupBy("batch_time").agg(F.count(F.lit(1)).alias("documents"), *sums)
            .select("batch_time", "posts", "documents", "archived", "tags"))


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per id: the delivery with the greatest ``arrived_at``, then the
    greatest ``retweet_count``.  ``max_by`` combines map-side, so an id delivered
    many times costs one partial row per task."""
    cols = [c for c in posts.columns if c != "id"]
    order = F.struct("arrived_at", "retweet_count")
    return (posts.groupBy("id")
            .agg(F.max_by(F.struct(*cols), order).alias("_row"))
            .select("id", *[F.col("_row")[c].alias(c) for c in cols]))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Ids delivered more than once, with deliveries, distinct versions and arrival span."""
    cols = [c for c in POST_COLUMNS if c in posts.columns]
    per_version = posts.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return (per_version.groupBy("id")
            .agg(F.sum("c").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
                 F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))
            .where(F.col("deliveries") > 1))


def late_arrivals(posts: DataFrame, max_delay: float = 10.0) -> DataFrame:
    delay = seconds_between("created_at", "arrived_at")
    return (posts.select("id", "created_at", "arrived_at", delay.alias("delay_seconds"))
            .where((F.col("delay_seconds") > max_delay) | (F.col("delay_seconds") < 0))
            .withColumn("kind", F.when(F.col("delay_seconds") > max_delay, "late").otherwise("early")))


def author_activity(posts: DataFrame) -> DataFrame:
    """Per author, over the latest delivery of each post id."""
    latest = latest_versions(posts.select(
        "id", "arrived_at", "retweet_count", "created_at", F.col("author.id").alias("author_id"),
        F.col("author.screen_name").alias("screen_name"), F.isnotnull("retweeted_status").alias("is_retweet"),
        F.isnotnull("in_reply_to_user_id").alias("is_reply")))
    return (latest.groupBy("author_id")
            .agg(F.max_by("screen_name", F.struct("arrived_at", "screen_name")).alias("screen_name"),
                 F.count(F.lit(1)).alias("posts"),
                 F.count_if("is_retweet").alias("retweets"),
                 F.count_if("is_reply").alias("replies"),
                 F.min("created_at").alias("first_created"),
                 F.max("created_at").alias("last_created")))


def retweet_leaders(posts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most retweeted originals; ranks follow retweets, then original id."""
    counts = (posts.where(F.col("retweeted_status.id").isNotNull())
              .select(F.col("retweeted_status.id").alias("original_id"),
                      F.col("retweeted_status.author_id").alias("author_id"), "id")
              .groupBy("original_id")
              .agg(F.max("author_id").alias("original_author_id"),
                   F.count_distinct("id").alias("retweets")))
    best = counts.orderBy(F.col("retweets").desc(), F.col("original_id").asc()).limit(top)
    w = Window.orderBy(F.col("retweets").desc(), F.col("original_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "original_id", "original_author_id", "retweets")


def reply_edges(posts: DataFrame) -> DataFrame:
    return (posts.where(F.col("in_reply_to_user_id").isNotNull())
            .groupBy(F.col("author.id").alias("author_id"), F.col("in_reply_to_user_id").alias("reply_to_user_id"))
            .agg(F.count_distinct("id").alias("replies")))


def keyword_volume(posts: DataFrame, terms: Sequence[str] = HEALTH_TERMS) -> DataFrame:
    """Distinct posts per tracked term per minute of arrival."""
    hits = posts.select("id", floor_time("arrived_at", 60).alias("minute_start"),
                        F.explode(tx.matched_terms("text", list(terms))).alias("term"))
    return hits.groupBy("minute_start", "term").agg(F.count_distinct("id").alias("posts"))


def post_tag_set(posts: DataFrame) -> DataFrame:
    """``(id, tags)``: each post's lower-cased hashtags, once each, sorted."""
    tags = F.array_sort(F.array_distinct(F.transform(tx.post_hashtags(), lambda t: F.lower(t))))
    return posts.select("id", tags.alias("tags"))


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts holding each unordered pair of different tags, over latest deliveries.

    Pairs are made inside each post's own tag list (bounded by its text), and
    counted with a map-side combined aggregate, so a hot pair does not load one task.
    """
    tagged = post_tag_set(latest_versions(posts.select("id", "arrived_at", "retweet_count", "text", "hashtag_entities")))
    n = F.size("tags")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice("tags", i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")))))
    pairs = F.when(n >= 2, pairs)
    return (tagged.select(F.explode(pairs).alias("p"))
            .where(F.col("p.tag_a") != F.col("p.tag_b"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("posts")))


def arrival_delay_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per minute of creation, from
    mergeable quantile sketches (rank error about 1/accuracy)."""
    delay = seconds_between("created_at", "arrived_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy(floor_time("created_at", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("minute_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_authors(posts: DataFrame, minutes: int = 10, rsd: float = 0.01) -> DataFrame:
    return (posts.groupBy(floor_time("arrived_at", minutes * 60).alias("window_start"))
            .agg(F.approx_count_distinct("author.id", rsd).cast("double").alias("approx_authors")))


def heavy_hitter_tags(tags: DataFrame, share: float = 0.01, max_tracked: int = 10_000) -> DataFrame:
    """Tags holding at least ``share`` of all occurrences, from a frequent-items
    sketch in bounded memory.

    One pass computes the total and a mergeable sketch tracking at most
    ``max_tracked`` tags per task, so its count error stays below about
    ``3.5 / max_tracked`` of all occurrences.  Tags whose estimate reaches
    three quarters of the share are kept: every tag at the share is in, and
    none below half of it.
    """
    k = int(2 / share) + 1
    summary = tags.agg(F.count(F.lit(1)).alias("N"),
                       F.expr(f"approx_top_k(tag, {k}, {max_tracked})").alias("top"))
    hits = summary.select("N", F.explode("top").alias("t"))
    return (hits.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("N"))
            .select(F.col("t.item").alias("tag"), F.col("t.count").cast("bigint").alias("approx_n")))


def iso_created(posts: DataFrame) -> DataFrame:
    return posts.select("id", iso_instant("created_at").alias("created"))


def archive_created(posts: DataFrame) -> DataFrame:
    return posts.select("id", archive_date("created_at").alias("created"))
