"""Ranked search of posts by phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_words, term_words
from postpulse.operators.posts import HEALTH_TERMS
from postpulse.operators.sentiment import latest_texts
from postpulse.session import saved

K1, B = 1.2, 0.75
PHRASES = (*HEALTH_TERMS, " ".join(HEALTH_TERMS))


def _occurrences(words: str, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def search_posts(posts: DataFrame, queries: Sequence[str] = PHRASES, k: int = 10) -> DataFrame:
    """``(query, rank, id, score, text)``: the ``k`` posts that match each phrase best, by BM25.

    A post is its latest text.  One pass counts the posts holding each asked word, a
    second scores each post by expressions; only posts with a word of the phrase rank.
    Equal scores, at 6 decimals, go to the greater id.
    """
    asked = {q: list(dict.fromkeys(term_words(q))) for q in queries}
    vocabulary = sorted({w for words in asked.values() for w in words})
    words = F.coalesce(keyword_words("text"), F.array().cast("array<string>"))
    counts = F.array(*[_occurrences("words", w) for w in vocabulary]).cast("array<int>")
    docs = saved(latest_texts(posts).withColumn("words", words).select(
        "id", "text", F.size("words").alias("length"), counts.alias("counts")), "search-posts")
    n, mean, *holding = docs.agg(F.count(F.lit(1)), F.avg("length"), *[
        F.count_if(F.col("counts")[i] > 0) for i in range(len(vocabulary))]).first()
    norm = K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0))
    parts = {}
    for i, (word, d) in enumerate(zip(vocabulary, holding)):
        f = F.col("counts")[i]
        parts[word] = F.log1p(F.lit((n - d + 0.5) / (d + 0.5))) * (K1 + 1) * f / (f + norm)
    scores = F.array(*[F.struct(F.lit(q).alias("query"), sum((parts[w] for w in ws), F.lit(0.0)).alias("score"))
                       for q, ws in asked.items()])
    matches = (docs.select("id", "text", F.explode(scores).alias("s")).where("s.score > 0")
               .select("s.query", "id", F.round("s.score", 6).alias("score"), "text"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.desc("id"))
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score", "text"))
