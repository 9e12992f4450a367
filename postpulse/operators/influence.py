"""Influence of authors, from who retweets and answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import saved

DAMPING = 0.85


def attention(posts: DataFrame) -> DataFrame:
    """``(author_id, target_id, weight)``: the distinct posts in which an author retweets
    or answers another one."""
    pairs = posts.select("id", F.col("author.id").alias("author_id"),
                         F.explode(F.array("retweeted_status.author_id", "in_reply_to_user_id")).alias("target_id"))
    return (pairs.where("author_id != target_id").groupBy("author_id", "target_id")
            .agg(F.count_distinct("id").alias("weight")))


def influence_scores(posts: DataFrame, tolerance: float = 4e-4) -> DataFrame:
    """``(author_id, score)`` of everyone who posts, is retweeted or is answered.

    An author passes ``DAMPING`` of the own score on to those pointed at, by weight;
    what else there is goes to all alike, and scores sum to 1.  As every author gets the same
    basic amount, it is set to 1 and scaled at the end.  Each step passes on only what
    the last one brought and is written as a table, so no step repeats an earlier one.

    Two people who answer each other pass the same score to and fro, so a step is compared with
    the one two before it.  If it brings every author between ``low`` and ``high`` times
    as much, so do all later ones, and the rest lies between two multiples of the last two
    steps.  Its middle is added once it is within ``tolerance`` of every score.  Gains
    in larger circles can swing for longer; but every step passes on ``DAMPING`` of the one
    before at most, and once all that can still come is below the tolerance, it is left out.
    """
    people = posts.select(F.explode(F.array("author.id", "retweeted_status.author_id", "in_reply_to_user_id")).alias("author_id"))
    weights = saved(attention(posts), "influence-weights")
    totals = weights.groupBy("author_id").agg(F.sum("weight").alias("total"))
    links = saved(weights.join(totals, "author_id").select(
        "author_id", "target_id", (F.lit(DAMPING) * F.col("weight") / F.col("total")).alias("share")), "influence-links")
    scores = saved(people.where("author_id IS NOT NULL").distinct().select(
        "author_id", *[F.lit(1.0).alias(c) for c in ("score", "gain", "last")]), "influence-step")
    step = 0
    while True:
        step += 1
        received = (links.join(scores.where("gain > 0"), "author_id").groupBy(F.col("target_id").alias("author_id"))
                    .agg(F.sum(F.col("share") * F.col("gain")).alias("received")))
        gain = F.coalesce("received", F.lit(0.0))
        scores = saved(scores.join(received, "author_id", "left").select(
            "author_id", (F.col("score") + gain).alias("score"), gain.alias("gain"), F.col("gain").alias("last"),
            F.col("last").alias("earlier")), "influence-step")
        ratio = F.when(F.col("earlier") > 0, F.col("gain") / F.col("earlier"))
        low, high, part, total, least_score = [x or 0.0 for x in scores.agg(
            F.min(ratio), F.max(ratio), F.max((F.col("gain") + F.col("last")) / F.col("score")), F.sum("gain"), F.min("score")).first()]
        if step > 1 and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if part * (most - least) / 2 <= tolerance:
                break
        if total * DAMPING / (1 - DAMPING) <= tolerance * least_score:
            least = most = 0.0
            break
    final = F.col("score") + (F.col("gain") + F.col("last")) * F.lit((least + most) / 2)
    everyone = scores.agg(F.sum(final)).first()[0] or 1.0
    return scores.select("author_id", (final / F.lit(everyone)).alias("score"))
