"""Sentence sentiment from a word lexicon, and roll-ups to a per-post label.

Each post's latest text is cut into sentences.  A sentence's words are looked
up in a lexicon of polarities from -2 to 2, which is inlined as a hash table, so
every text is scored by expressions alone, in tables and in streams;
``very`` or ``really`` just before a word doubles it, and each negator (``not``,
``without``, any word ending in ``n't``) flips the words after it up to ``but``
or the sentence end.  The mean matched polarity m gives the class: m <= -3 is 0,
m < 0 is 1, m = 0 or no match is 2, m < 2 is 3, higher is 4.

Roll-ups accept a sentence-score table from any model: the mean class, the
class weighted by sentence length (which decides the label) and the class of
the longest sentence.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import checked_broadcast

# Sentences end at '.', '!' or '?' followed by whitespace.
SENTENCE_BREAK = r"(?U)(?<=[.!?])\s+"

# Words: split on whitespace and on punctuation other than the apostrophe.
WORD_SPLIT = r"(?U)[\s\p{P}&&[^']]+"

INTENSIFIERS = ("very", "really")
NEGATORS = ("not", "without")
SCOPE_END = "but"

# Labels of the length-weighted class, by the lower bound of each bucket.
LABELS = ("NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (characters outside the BMP count twice)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def sentences_of(text: Column) -> Column:
    """Sentences of a text, stripped, empty ones dropped."""
    pieces = F.transform(F.split(text, SENTENCE_BREAK, -1), _strip)
    return F.coalesce(F.filter(pieces, lambda s: s != ""), F.array().cast("array<string>"))


def latest_texts(posts: DataFrame) -> DataFrame:
    """``(id, text)`` of each id's latest delivery: greatest ``arrived_at``, then
    ``retweet_count``, then text."""
    order = F.struct("arrived_at", "retweet_count", "text")
    return posts.groupBy("id").agg(F.max_by("text", order).alias("text"))


def split_sentences(texts: DataFrame) -> DataFrame:
    """``(id, pos, sentence, size)`` from ``(id, text)`` rows."""
    return (texts.select("id", F.posexplode(sentences_of(F.col("text"))).alias("pos", "sentence"))
            .select("id", F.col("pos").cast("int").alias("pos"), "sentence",
                    utf16_length(F.col("sentence")).alias("size")))


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """``(word, polarity)``: words trimmed and lower-cased, NULL polarities and
    repeats dropped."""
    return (lexicon.select(F.lower(_strip(F.col("word"))).alias("word"), "polarity")
            .where(F.col("polarity").isNotNull() & (F.col("word") != ""))
            .groupBy("word").agg(F.max("polarity").alias("polarity")))


def _is_negator(w: Column) -> Column:
    return w.isin(*NEGATORS) | w.endswith("n't")


def word_context(sentence: Column) -> Column:
    """Per word, in one pass: ``struct(word, boost, flip)``, where boost is 2
    right after an intensifier and flip is -1 inside an odd number of negation
    scopes (a scope runs from a negator to ``but`` or the sentence end)."""
    words = F.filter(F.split(F.lower(sentence), WORD_SPLIT, -1), lambda w: w != "")
    empty = F.array().cast("array<struct<word:string,boost:int,flip:int>>")
    init = F.struct(empty.alias("out"), F.lit(1).alias("sign"), F.lit("").alias("prev"))

    def step(acc, w):
        item = F.struct(w.alias("word"),
                        F.when(acc["prev"].isin(*INTENSIFIERS), F.lit(2)).otherwise(F.lit(1)).alias("boost"),
                        acc["sign"].alias("flip"))
        sign = (F.when(w == SCOPE_END, F.lit(1))
                .when(_is_negator(w), -acc["sign"])
                .otherwise(acc["sign"]))
        return F.struct(F.concat(acc["out"], F.array(item)).alias("out"), sign.alias("sign"), w.alias("prev"))

    return F.aggregate(words, init, step, lambda acc: acc["out"])


def sentence_class(mean_polarity: Column) -> Column:
    m = mean_polarity
    return (F.when(m.isNull() | (m == 0), F.lit(2))
            .when(m <= -3, F.lit(0))
            .when(m < 0, F.lit(1))
            .when(m < 2, F.lit(3))
            .otherwise(F.lit(4)))


def score_sentences(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``score``, the class 0..4 of each sentence of ``(id, pos, sentence, size)``.

    :func:`score_sentences_by_join` gives the same classes by a join.
    """
    return sentences.withColumn("score", sentence_class_expr(F.col("sentence"), lexicon_map(lexicon)).cast("int"))


def score_sentences_by_join(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentence classes through a (size-checked broadcast) join of every word
    with the lexicon, for lexicons of any size."""
    lex = checked_broadcast(normalize_lexicon(lexicon))
    keys = ["id", "pos", "sentence", "size"]
    words = sentences.select(*keys, F.explode_outer(word_context(F.col("sentence"))).alias("w"))
    hits = (words.join(lex, F.col("w.word") == lex["word"], "left")
            .select(*keys, (F.col("polarity") * F.col("w.boost") * F.col("w.flip")).alias("p")))
    return (hits.groupBy(*keys).agg(sentence_class(F.avg("p")).cast("int").alias("score"))
            .select(*keys, "score"))


def sentiment_label(weighted: Column) -> Column:
    """Buckets a weighted class downwards: (0,1) very negative ... [4,5) very
    positive; 0 and below, 5 and above, NaN and NULL are not understood."""
    s = weighted
    return (F.when(s.isNull() | F.isnan(s), F.lit(LABELS[0]))
            .when(s <= 0, F.lit(LABELS[0]))
            .when(s < 1, F.lit(LABELS[1]))
            .when(s < 2, F.lit(LABELS[2]))
            .when(s < 3, F.lit(LABELS[3]))
            .when(s < 4, F.lit(LABELS[4]))
            .when(s < 5, F.lit(LABELS[5]))
            .otherwise(F.lit(LABELS[0])))


def rollup_scores(scores: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(id, mean, weighted, main, sentiment)`` from ``(id, pos, size, score)`` rows.

    Identical repeated rows count once and NULL scores are ignored; each
    roll-up is -1 when an id has no scored sentence (weighted also when its
    sizes sum to 0).  Rows are shuffled once, by id: dropping copies and
    aggregating both reuse that partitioning.
    """
    rows = scores.repartition("id").dropDuplicates() if dedupe else scores
    scored = F.col("score").isNotNull()
    agg = rows.groupBy("id").agg(
        F.avg("score").alias("mean"),
        F.try_divide(F.sum(F.col("score") * F.col("size")).cast("double"),
                     F.sum(F.when(scored, F.col("size"))).cast("double")).alias("weighted"),
        F.max_by("score", F.when(scored, F.struct("size", -F.col("pos")))).alias("main"))
    minus_one = F.lit(-1)
    out = agg.select(
        "id",
        F.coalesce("mean", minus_one.cast("double")).alias("mean"),
        F.coalesce("weighted", minus_one.cast("double")).alias("weighted"),
        F.coalesce("main", minus_one).cast("int").alias("main"))
    return out.withColumn("sentiment", sentiment_label(F.col("weighted")))


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct id, from its latest text: ``(id, mean, weighted, main, sentiment)``.
    Ids without a sentence get -1 roll-ups and ``NOT_UNDERSTOOD``."""
    lex = lexicon_map(lexicon)
    texts = latest_texts(posts)
    return texts.select("id", text_sentiment_expr(F.col("text"), lex).alias("s")).select("id", "s.*")


def post_sentiment_by_join(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """:func:`post_sentiment` through sentence rows and a word join."""
    texts = latest_texts(posts)
    scores = score_sentences_by_join(split_sentences(texts), lexicon)
    rolled = rollup_scores(scores, dedupe=False)
    return (texts.select("id").join(rolled, "id", "left")
            .select("id",
                    F.coalesce("mean", F.lit(-1.0)).alias("mean"),
                    F.coalesce("weighted", F.lit(-1.0)).alias("weighted"),
                    F.coalesce("main", F.lit(-1)).cast("int").alias("main"),
                    F.coalesce("sentiment", F.lit(LABELS[0])).alias("sentiment")))


def detect_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``mean, weighted, main, sentiment`` to every row; repeated rows of an
    id carry the values of its latest text."""
    per_id = post_sentiment(posts, lexicon)
    return posts.join(per_id, "id", "left")


def usable_labels(labelled: DataFrame) -> DataFrame:
    """The rows that have a class 0..4 as ``label`` and a sentence that is not blank."""
    return labelled.where(F.col("label").between(0, 4) & (_strip(F.col("sentence")) != ""))


def class_accuracy(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(label, sentences, correct, accuracy)`` of the lexicon's classes against
    readers' labels: one row per label and one for ``all``; none without usable rows.

    A value counts as one sentence, whatever breaks it holds, and each time it occurs.
    """
    hit = sentence_class_expr(F.col("sentence"), lexicon_map(lexicon)) == F.col("label")
    counted = (usable_labels(labelled).select("label", hit.cast("bigint").alias("hit")).rollup("label")
               .agg(F.count(F.lit(1)).alias("sentences"), F.sum("hit").alias("correct")))
    return counted.select(F.coalesce(F.col("label").cast("string"), F.lit("all")).alias("label"),
                          "sentences", "correct", (F.col("correct") / F.col("sentences")).alias("accuracy"))


# Words per bucket of the inlined lexicon; a bucket is searched key by key.
BUCKET_WORDS = 8


def lexicon_map(lexicon: DataFrame) -> Column:
    """The normalized lexicon as a literal hash table: an array of maps from word to
    polarity, in which a word's hash names its map.  A lexicon is a model table of a
    language's words, so it is small enough to travel with the plan."""
    words = normalize_lexicon(lexicon).persist()
    size = words.count() // BUCKET_WORDS + 1
    buckets: list[dict[str, int]] = [{} for _ in range(size)]
    for row in words.select("word", "polarity", F.pmod(F.xxhash64("word"), F.lit(size)).alias("bucket")).collect():
        buckets[row["bucket"]][row["word"]] = int(row["polarity"])
    words.unpersist()
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def polarity(lex: Column, word: Column) -> Column:
    """The word's polarity in a :func:`lexicon_map`, or NULL."""
    return F.try_element_at(F.element_at(lex, (F.pmod(F.xxhash64(word), F.size(lex)) + 1).cast("int")), word)


def sentence_class_expr(sentence: Column, lex: Column) -> Column:
    """The class 0..4 of one sentence, as an expression over a lexicon map."""
    pols = F.filter(
        F.transform(word_context(sentence),
                    lambda c: polarity(lex, c["word"]) * c["boost"] * c["flip"]),
        lambda p: p.isNotNull())
    init = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("hits"))
    return F.aggregate(
        pols, init,
        lambda acc, p: F.struct((acc["total"] + p).alias("total"), (acc["hits"] + 1).alias("hits")),
        lambda acc: sentence_class(F.when(acc["hits"] > 0, acc["total"] / acc["hits"])))


def text_sentiment_expr(text: Column, lex: Column) -> Column:
    """``struct(mean, weighted, main, sentiment)`` of a text, computed per row.

    Sentences are scored once each, then folded in one pass; the longest
    sentence (the first on a tie) gives ``main``.
    """
    per = F.transform(sentences_of(text), lambda s, i: F.struct(
        utf16_length(s).alias("size"), (-i).alias("neg_pos"), sentence_class_expr(s, lex).alias("cls")))
    init = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("cls_sum"),
                    F.lit(0).cast("bigint").alias("w_sum"), F.lit(0).cast("bigint").alias("size_sum"),
                    F.struct(F.lit(-1).alias("size"), F.lit(0).alias("neg_pos"), F.lit(-1).alias("cls"))
                    .alias("best"))

    def step(acc, x):
        return F.struct((acc["n"] + 1).alias("n"),
                        (acc["cls_sum"] + x["cls"]).alias("cls_sum"),
                        (acc["w_sum"] + x["cls"] * x["size"]).alias("w_sum"),
                        (acc["size_sum"] + x["size"]).alias("size_sum"),
                        F.greatest(acc["best"], F.struct(x["size"].alias("size"), x["neg_pos"].alias("neg_pos"),
                                                         x["cls"].alias("cls"))).alias("best"))

    def finish(acc):
        n = acc["n"]
        weighted = F.coalesce(F.try_divide(acc["w_sum"].cast("double"), acc["size_sum"].cast("double")),
                              F.lit(-1.0))
        return F.struct(F.when(n > 0, acc["cls_sum"] / n).otherwise(F.lit(-1.0)).alias("mean"),
                        weighted.alias("weighted"),
                        F.when(n > 0, acc["best"]["cls"]).otherwise(F.lit(-1)).cast("int").alias("main"),
                        sentiment_label(weighted).alias("sentiment"))

    return F.aggregate(per, init, step, finish)
