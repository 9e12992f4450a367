"""Matching posts against any number of tracked terms at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_words
from postpulse.session import checked_broadcast


def match_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, id)``: each post that holds all words of a lower-cased term, in any order.

    Terms are looked up by their rarest word among the posts, so a word that many
    terms or posts share costs nothing unless a term has no other.  The plan is the same for any
    number of terms.  Null terms, terms without a word and null texts match nothing.
    """
    wanted = (terms.select(F.lower("term").alias("term")).distinct()
              .withColumn("needs", F.array_distinct(keyword_words("term"))))
    texts = posts.where("text IS NOT NULL").select("id", F.array_distinct(keyword_words("text")).alias("words"))
    frequency = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    keys = (wanted.select("term", "needs", F.explode("needs").alias("word")).join(frequency, "word", "left")
            .groupBy("term").agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"),
                                 F.any_value("needs").alias("needs")))
    found = texts.select("id", "words", F.explode("words").alias("word")).join(checked_broadcast(keys, row_bytes=256), "word")
    return found.where(F.size(F.array_except("needs", "words")) == 0).select("term", "id").distinct()
