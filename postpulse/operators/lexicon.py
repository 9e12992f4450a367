"""Learning the polarity of words that a sentiment lexicon lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.sentiment import normalize_lexicon, sentence_class, usable_labels, word_context
from postpulse.session import saved

POLARITIES = (-2, -1, 1, 2)


def _gains(words: DataFrame) -> DataFrame:
    """Per word, the polarity that gets most sentences right, and how many more than without the word."""
    def right(score):
        return (sentence_class(score) == F.col("label")).cast("int")

    gains = words.groupBy("word").agg(F.array(*[
        F.struct(F.sum(right(F.lit(p) * F.col("boost") * F.col("flip")) - right(F.lit(0))).alias("gain"), F.lit(p).alias("polarity"))
        for p in POLARITIES]).alias("tried"), F.count(F.lit(1)).alias("uses"))
    return gains.select("word", "uses", F.array_max("tried").alias("best")).select("word", "uses", "best.*")


def extend_lexicon(lexicon: DataFrame, labelled: DataFrame, least_share: float = 0.2, least_gain: int = 3) -> DataFrame:
    """``(word, polarity, origin)``: the lexicon's words, and those ``learned`` from labelled sentences.

    Only sentences without a word of the lexicon teach.  In each, the word that explains
    labels best wherever it occurs takes the credit, so that words which merely stand
    next to a telling one are not learned.  A word is added if it sets ``least_share`` of its
    sentences right, and ``least_gain`` at least.  Gains add up map-side, so a word in most
    sentences costs one row per task.
    """
    known = normalize_lexicon(lexicon)
    used = usable_labels(labelled).select(
        "sentence_id", "label", F.explode(word_context(F.col("sentence"))).alias("w")).select("sentence_id", "label", "w.*")
    told = used.join(known, "word").select("sentence_id").distinct()
    unknown = saved(used.join(told, "sentence_id", "left_anti"), "lexicon-words")
    rate = _gains(unknown).select("word", (F.col("gain") / (F.col("uses") + least_gain)).alias("rate"))
    credited = (unknown.join(rate, "word").groupBy("sentence_id", "label")
                .agg(F.max(F.struct("rate", "word", "boost", "flip")).alias("w")).select("label", "w.*"))
    uses = unknown.groupBy("word").agg(F.count(F.lit(1)).alias("all_uses"))
    learned = (_gains(credited).join(uses, "word")
               .where((F.col("gain") >= least_gain) & (F.col("gain") >= least_share * F.col("all_uses"))))
    return (known.select("word", F.col("polarity").cast("int").alias("polarity"), F.lit("lexicon").alias("origin"))
            .unionByName(learned.select("word", "polarity", F.lit("learned").alias("origin"))))
