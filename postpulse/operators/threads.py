"""Conversations rebuilt from retweets and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import saved

# Posts of an account are searched within slices of this many seconds first, so a very busy one spreads over tasks.
SLICE = 60


def _current(posts: DataFrame) -> DataFrame:
    """One row per id, its latest delivery: ``id, at, author, reply_to, retweet_of``; ``at`` orders posts."""
    told = [F.col("arrived_at"), F.col("retweet_count"), F.col("created_at"), F.col("in_reply_to_user_id").alias("reply_to"),
            F.col("retweeted_status.id").alias("retweet_of"), F.col("author.id").alias("author")]
    latest = posts.groupBy("id").agg(F.max(F.struct(*told)).alias("p"))
    return latest.select("id", F.struct("p.created_at", "id").alias("at"), "p.author", "p.reply_to", "p.retweet_of")


def _last_before(asked: DataFrame, written: DataFrame) -> DataFrame:
    """``id, parent`` of ``asked (id, user, at)``: the last of ``written (user, at)`` by the user before ``at``."""
    nothing = F.lit(None).cast(written.schema["at"].dataType)
    both = (asked.select("user", "at", "id", nothing.alias("post"))
            .unionByName(written.select("user", "at", F.lit(None).cast("bigint").alias("id"), F.col("at").alias("post")))
            .withColumn("slice", F.floor(F.unix_seconds("at.created_at") / SLICE)))
    # A post is no answer to itself: at the same place, the question comes first.
    in_slice = Window.partitionBy("user", "slice").orderBy("at", F.col("id").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("post").over(in_slice)).where("id IS NOT NULL")
    far = both.groupBy("user", "slice").agg(F.max("post").alias("last")).withColumn("far", F.max("last").over(earlier))
    return near.join(far, ["user", "slice"]).select("id", F.coalesce("near", "far")["id"].alias("parent_id"))


def conversation_threads(posts: DataFrame) -> DataFrame:
    """``id, parent_id, root_id, depth`` of every post.

    A retweet belongs to its original, a reply to the last earlier post of the user whom it
    answers.  A post without such a post in the table starts a conversation.  Each step doubles how far
    posts look up, so long exchanges take few steps; posts that have reached their
    root take no further part.
    """
    current = saved(_current(posts), "thread-posts")
    originals = current.select(F.col("id").alias("retweet_of"), F.col("at").alias("original_at"))
    retweets = (current.where("retweet_of IS NOT NULL").join(originals, "retweet_of").where("original_at < at")
                .select("id", F.col("retweet_of").alias("parent_id")))
    replies = _last_before(current.where("retweet_of IS NULL AND reply_to IS NOT NULL").select("id", F.col("reply_to").alias("user"), "at"),
                           current.where("author IS NOT NULL").select(F.col("author").alias("user"), "at"))
    parents = saved(retweets.unionByName(replies.where("parent_id IS NOT NULL")), "thread-parents")
    answers = F.col("parent_id").isNotNull()
    nodes = saved(current.select("id").join(parents, "id", "left").select(
        "id", "parent_id", F.coalesce("parent_id", "id").alias("root_id"), answers.cast("int").alias("depth"), answers.alias("open")),
        "thread-step")
    while not nodes.where("open").isEmpty():
        above = nodes.select(F.col("id").alias("root_id"), F.col("root_id").alias("up"), F.col("depth").alias("more"), F.col("open").alias("up_open"))
        moved = nodes.where("open").join(above, "root_id").select(
            "id", "parent_id", F.col("up").alias("root_id"), (F.col("depth") + F.col("more")).alias("depth"), F.col("up_open").alias("open"))
        nodes = saved(nodes.where("NOT open").unionByName(moved), "thread-step")
    return nodes.drop("open")
