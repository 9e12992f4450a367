"""Language profiles and detection."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.operators import language as L
from postpulse.functions.text import ngram_text


def test_grams_of_prepared_text(spark):
    df = spark.createDataFrame([("Ab, c! http://x.y/z",)], "text string")
    row = df.select(ngram_text("text").alias("p")).select("p", L.gram_array("p").alias("g")).first()
    assert row.p == " ab c "
    grams = sorted(row.g)
    assert grams == sorted(["a", "b", "c", " a", "ab", "b ", " c", "c ", " ab", "ab ", "b c", " c "])


def test_unknown_for_texts_without_known_grams(spark, sf001):
    profiles = L.profile_rows(spark.read.parquet(f"{sf001}/profile_files.parquet"))
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12345"), (4, "https://t.example/abc"),
                                (5, "The soup is good today and the bread is fresh")], "id bigint, text string")
    got = {r.id: r.language for r in L.detect_language(df, profiles).collect()}
    assert got == {1: "unknown", 2: "unknown", 3: "unknown", 4: "unknown", 5: "en"}


def test_fitted_profiles_round_trip_through_file_layout(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/lang_samples.parquet")
    fitted = L.fit_profiles(samples)
    layout = L.profile_files_layout(fitted)
    again = L.profile_rows(layout)
    assert fitted.exceptAll(again.select(*fitted.columns)).count() == 0
    assert again.exceptAll(fitted.select(*again.columns)).count() == 0


def test_held_out_accuracy_is_high(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/lang_samples.parquet")
    rows = {r.lang: r for r in L.detection_accuracy(samples).collect()}
    assert rows["all"].samples == sum(r.samples for k, r in rows.items() if k != "all")
    assert rows["all"].accuracy >= 0.9


def test_equal_texts_get_equal_languages(spark, sf001):
    profiles = L.profile_rows(spark.read.parquet(f"{sf001}/profile_files.parquet"))
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("id", "text")
    got = L.detect_language(posts, profiles)
    assert got.count() == posts.count()
    assert got.groupBy("text").agg(F.countDistinct("language").alias("k")).where("k > 1").count() == 0
