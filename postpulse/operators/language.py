"""Language detection with character n-gram profiles, as Spark joins.

A profile row ``(lang, n, gram, freq, total)`` says how often a character
gram of length ``n`` occurs in a language's training text.  A text scores
``sum(ln(1 + (freq / total) / 5e-5))`` per language over its gram occurrences
found in that language's profile; the best score wins, ties to the smallest
code, and a text with no known gram is ``unknown``.

Detection runs once per distinct text: texts are exploded into grams, joined
to the (broadcast, size-checked) profile weights, summed per (text, language)
with map-side combining, and the winner is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import ngram_text
from postpulse.session import checked_broadcast

# Smoothing of a gram's relative frequency: its weight is ln(1 + p / SMOOTHING).
SMOOTHING = 5e-5
UNKNOWN = "unknown"


def profile_rows(profile_files: DataFrame) -> DataFrame:
    """One row per entry of each profile file's ``freq`` map.

    ``lang`` is the file's name trimmed and lower-cased; ``total`` is the
    ``n_words`` entry for the gram's length.  Grams longer than 3 characters
    and counts below 1 are left out.
    """
    entries = profile_files.select(F.lower(F.trim("name")).alias("lang"), "n_words",
                                   F.explode("freq").alias("gram", "freq"))
    n = F.length("gram")
    return (entries.where((n >= 1) & (n <= 3) & (F.col("freq") >= 1))
            .select("lang", n.cast("int").alias("n"), "gram", "freq",
                    F.try_element_at("n_words", n).alias("total")))


def gram_array(prepared, max_n: int = 3):
    """All overlapping 1- to ``max_n``-character grams of a prepared text, in
    one array, without grams made only of spaces.  A lookahead regex emits
    every overlapping match, one per whole character, in generated code.  Prepared text
    never holds two spaces in a row, so the only all-space gram is one space."""
    p = F.col(prepared) if isinstance(prepared, str) else prepared
    parts = [F.regexp_extract_all(p, F.lit("(?=(" + "." * n + "))."), 1) for n in range(1, max_n + 1)]
    return F.array_remove(F.concat(*parts), " ")


def sample_grams(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (), max_n: int = 3) -> DataFrame:
    """One row per gram occurrence of each row's prepared text: ``(*keep, n, gram)``."""
    prepared = df.select(*keep, ngram_text(text_col).alias("_p"))
    grams = prepared.select(*keep, F.explode(gram_array("_p", max_n)).alias("gram"))
    return grams.select(*keep, F.length("gram").alias("n"), "gram")


def text_key(text) -> list:
    """A 96-bit key of a text (two independent hashes), so gram rows and joins
    carry 12 bytes instead of the text."""
    c = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(c).alias("_k1"), F.hash(c).alias("_k2")]


def clean_labels(samples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Samples with their label trimmed and lower-cased; unusable rows dropped."""
    label = F.lower(F.trim(lang_col))
    return (samples.withColumn("label", label)
            .where(F.col("label").isNotNull() & (F.col("label") != "")
                   & F.col(text_col).isNotNull() & (F.col(text_col) != "")))


def fit_profiles(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Character 1- to 3-gram profiles ``(lang, n, gram, freq, total)`` from labelled text.

    Repeated texts count again.  ``total`` sums ``freq`` over a language's grams
    of one length.
    """
    labelled = clean_labels(samples, lang_col, text_col)
    grams = sample_grams(labelled, text_col, keep=("label",)).withColumnRenamed("label", "lang")
    counts = grams.groupBy("lang", "n", "gram").agg(F.count(F.lit(1)).alias("freq"))
    per_length = Window.partitionBy("lang", "n")
    return counts.select("lang", F.col("n").cast("int").alias("n"), "gram", "freq",
                         F.sum("freq").over(per_length).alias("total"))


def profile_files_layout(profiles: DataFrame) -> DataFrame:
    """Profiles folded back into one row per language: ``(name, freq, n_words)``."""
    totals = (profiles.groupBy("lang", "n").agg(F.first("total").alias("total"))
              .groupBy("lang")
              .agg(F.map_from_entries(F.collect_list(F.struct("n", "total"))).alias("t")))
    grams = profiles.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("gram", "freq"))).alias("freq"))
    return (grams.join(totals, "lang")
            .select(F.col("lang").alias("name"), "freq",
                    F.array(*[F.coalesce(F.col("t")[i], F.lit(0).cast("bigint")) for i in (1, 2, 3)])
                    .alias("n_words")))


def profile_weights(profiles: DataFrame) -> DataFrame:
    """``(gram, lang, w)``, the score a gram occurrence adds for a language."""
    p = F.try_divide(F.col("freq").cast("double"), F.col("total").cast("double"))
    return (profiles.select("gram", "lang", F.log1p(p / F.lit(SMOOTHING)).alias("w"))
            .where(F.col("w").isNotNull()))


def language_codes(profiles: DataFrame) -> list[str]:
    """The profile's language codes, sorted: a short list, one per language model."""
    return sorted(r["lang"] for r in profiles.select("lang").distinct().collect())


def model_summary(profiles: DataFrame) -> tuple[list[str], int]:
    """Language codes and the number of distinct grams, in one small job."""
    row = profiles.agg(F.sort_array(F.collect_set("lang")).alias("codes"),
                       F.count_distinct("gram").alias("grams")).first()
    return list(row["codes"] or []), int(row["grams"] or 0)


def weight_vectors(weights: DataFrame, codes: list[str]) -> DataFrame:
    """``(gram, wv)``: one row per gram with its weight for every language, in
    ``codes`` order (0 where a language lacks the gram)."""
    return weights.groupBy("gram").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("lang") == c, F.col("w"))), F.lit(0.0)) for c in codes]).alias("wv"))


def text_languages(texts: DataFrame, weights: DataFrame, codes: list[str], text_col: str = "text",
                   grams_in_model: int | None = None) -> DataFrame:
    """``(_k1, _k2, _language)`` per distinct text key having at least one known gram.

    Each gram occurrence joins one weight vector (a 1:1 broadcast join), and a
    single map-side combined aggregate per text sums every language at once;
    the best rounded score wins, ties to the smallest code.
    """
    keyed = texts.select(*text_key(text_col), F.col(text_col).alias("_text"))
    grams = sample_grams(keyed, "_text", keep=("_k1", "_k2"))
    vectors = checked_broadcast(weight_vectors(weights, codes), 64 + 8 * len(codes), grams_in_model)
    joined = grams.join(vectors, "gram")
    scores = joined.groupBy("_k1", "_k2").agg(
        F.array(*[F.sum(F.col("wv")[i]) for i in range(len(codes))]).alias("scores"))
    best = F.array_max(F.transform("scores", lambda s, i: F.struct(F.round(s, 6).alias("s"), (-i).alias("i"))))
    return scores.select("_k1", "_k2", F.element_at(F.array(*[F.lit(c) for c in codes]), -best["i"] + 1)
                         .alias("_language"))


def detect_language(df: DataFrame, profiles: DataFrame, text_col: str = "text",
                    out_col: str = "language") -> DataFrame:
    """Adds the likeliest language of each row's text; ``unknown`` when no gram
    of the text is in any profile, or the text is NULL or empty.

    Each distinct text is scored once and joined back by its key, so repeated
    texts cost nothing extra; a text repeated by a large share of rows is split
    across tasks by adaptive skew-join handling.
    """
    codes, grams_in_model = model_summary(profiles)
    if not codes:
        return df.withColumn(out_col, F.lit(UNKNOWN))
    texts = df.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    langs = text_languages(texts, profile_weights(profiles), codes, "_t", grams_in_model)
    keyed = df.select("*", *text_key(F.col(text_col)))
    joined = keyed.join(langs, ["_k1", "_k2"], "left")
    return (joined.withColumn(out_col, F.when(F.col(text_col).isNotNull(),
                                              F.coalesce(F.col("_language"), F.lit(UNKNOWN)))
                              .otherwise(F.lit(UNKNOWN)))
            .drop("_k1", "_k2", "_language"))


def detection_accuracy(samples: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "sample_id") -> DataFrame:
    """Held-out accuracy: fit on even ids, detect odd ids; one row per test label
    plus ``all``."""
    labelled = clean_labels(samples, lang_col, text_col)
    train = labelled.where(F.pmod(F.col(id_col), F.lit(2)) == 0)
    test = labelled.where(F.pmod(F.col(id_col), F.lit(2)) == 1).select(id_col, "label", text_col)
    profiles = fit_profiles(train.drop("label"), text_col, lang_col)
    predicted = detect_language(test, profiles, text_col)
    hits = predicted.select("label", (F.col("language") == F.col("label")).cast("int").alias("hit"))
    counted = hits.rollup("label").agg(F.count(F.lit(1)).alias("samples"), F.sum("hit").cast("bigint").alias("correct"))
    return counted.select(F.coalesce("label", F.lit("all")).alias("lang"), "samples", "correct",
                          (F.col("correct") / F.col("samples")).alias("accuracy"))
