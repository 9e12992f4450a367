"""One table of posts from every source that delivered them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a delivery says about its post, most telling first: of an id's deliveries the
# greatest row stays.  The origins' names happen to sort by preference.
DELIVERY = ("seen_at", "origin", "retweet_count", "text", "created_at", "author_id", "screen_name")
COLUMNS = ("id", "created_at", "seen_at", "origin", "text", "retweet_count", "author_id", "screen_name", "deliveries")


def _deliveries(rows: DataFrame, origin: str, **columns: str | Column) -> DataFrame:
    named = {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()} | {"origin": F.lit(origin)}
    return rows.select("id", F.struct(*[named[name].alias(name) for name in DELIVERY]).alias("delivery"))


def merge_deliveries(posts: DataFrame, fed: DataFrame, archived: DataFrame) -> DataFrame:
    """One current row per post id and the number of its ``deliveries``.

    ``posts`` and ``fed`` are typed posts, ``archived`` archive records with their
    ``batch_time``, of which clean ones with an id count.  The delivery seen last wins;
    ties prefer posts, then the feed, then the archive.  The maximum combines map-side,
    so an id that was delivered very often costs one row per task.
    """
    typed = dict(seen_at="arrived_at", retweet_count="retweet_count", text="text", created_at="created_at",
                 author_id="author.id", screen_name="author.screen_name")
    records = archived.where("clean AND tweet_Id IS NOT NULL").withColumnRenamed("tweet_Id", "id")
    everything = (_deliveries(posts, "posts", **typed).unionByName(_deliveries(fed, "feed", **typed))
                  .unionByName(_deliveries(
                      records, "archive", seen_at="batch_time", retweet_count=F.col("tweet_RetweetCount").cast("bigint"),
                      text="tweet_Text", created_at="tweet_CreatedAt", author_id="tweet_user_Id",
                      screen_name="tweet_user_ScreenName")))
    merged = everything.groupBy("id").agg(F.max("delivery").alias("d"), F.count(F.lit(1)).alias("deliveries"))
    return merged.select("id", "d.*", "deliveries").select(*COLUMNS)
