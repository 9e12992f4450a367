"""Language queries: profiles, fitting, detection, evaluation and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.formats import language_code as code_of
from postpulse.functions.time import floor_time
from postpulse.operators import language as ops
from postpulse.schema import POSTS_SCHEMA
from postpulse.session import new_run_dir, read_table
from postpulse.sources.profiles import read_language_profiles, save_language_profiles


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts", POSTS_SCHEMA)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profile_rows(read_table(spark, data_dir, "profile_files"))


def load_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile files as one row per language and character n-gram."""
    return _profiles(spark, data_dir)


def fit_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character n-gram profiles fitted on every labelled sample, saved one file per language and read back."""
    folder = new_run_dir(spark, "language_profiles")
    save_language_profiles(ops.fit_profiles(read_table(spark, data_dir, "lang_samples")), folder)
    return read_language_profiles(spark, folder)


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeliest language of each post's text."""
    posts = _posts(spark, data_dir).select("id", "text")
    return ops.detect_language(posts, _profiles(spark, data_dir)).select("id", "language")


def language_code(spark: SparkSession, data_dir: str, upper: bool = False) -> DataFrame:
    """Detected language as shown downstream."""
    detected = detect_language(spark, data_dir)
    return detected.select("id", code_of(F.col("language"), upper).alias("code"))


def language_detection_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of profiles fitted on even sample ids, tested on odd ones."""
    return ops.detection_accuracy(read_table(spark, data_dir, "lang_samples"))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per detected language per minute of arrival."""
    posts = _posts(spark, data_dir).select("id", "text", "arrived_at")
    detected = ops.detect_language(posts, _profiles(spark, data_dir))
    return (detected.groupBy(floor_time("arrived_at", 60).alias("minute_start"), "language")
            .agg(F.count_distinct("id").alias("posts")))


LOAD_LANGUAGE_PROFILES_SQL = """
WITH e AS (
  SELECT lower(trim(name)) AS lang, n_words, unnest(map_entries(freq)) AS kv FROM profile_files
)
SELECT lang, length(kv.key)::INTEGER AS n, kv.key AS gram, kv.value AS freq, n_words[length(kv.key)] AS total
FROM e WHERE length(kv.key) BETWEEN 1 AND 3 AND kv.value >= 1
"""

# Text prepared for n-grams, then every 1- to 3-character substring not made only of spaces.
_PREP = r"""
CASE WHEN trim(regexp_replace(regexp_replace(lower({t}), 'https?://\S*', '', 'g'), '[^\p{{L}}\p{{M}}]+', ' ', 'g')) = ''
     THEN ''
     ELSE ' ' || trim(regexp_replace(regexp_replace(lower({t}), 'https?://\S*', '', 'g'), '[^\p{{L}}\p{{M}}]+', ' ', 'g')) || ' '
END"""


def _grams_sql(source: str, keys: str, text: str) -> str:
    prep = _PREP.format(t=text)
    return f"""
SELECT {keys}, n, substr(p, i, n) AS gram
FROM (SELECT {keys}, {prep} AS p FROM {source}) s,
     range(1, 4) AS r(n), range(1, 10000) AS q(i)
WHERE i + n - 1 <= length(p) AND trim(substr(p, i, n)) <> ''
"""


_DETECTED_CTE = f"""
prof AS ({LOAD_LANGUAGE_PROFILES_SQL}),
w AS (SELECT gram, lang, ln(1 + (freq::DOUBLE / total) / 5e-5) AS w FROM prof),
texts AS (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL),
g AS ({_grams_sql('texts', 'text', 'text')}),
scores AS (SELECT text, lang, round(sum(w), 6) AS score FROM g JOIN w USING (gram) GROUP BY ALL),
best AS (SELECT text, arg_min(lang, (-score, lang)) AS language FROM scores GROUP BY text),
detected AS (
  SELECT p.id, p.arrived_at, coalesce(b.language, 'unknown') AS language
  FROM posts p LEFT JOIN best b ON p.text = b.text
)
"""

DETECT_LANGUAGE_SQL = "WITH " + _DETECTED_CTE + "SELECT id, language FROM detected"

LANGUAGE_CODE_SQL = "WITH " + _DETECTED_CTE + "SELECT id, language AS code FROM detected"

LANGUAGE_MIX_SQL = "WITH " + _DETECTED_CTE + """
SELECT make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 60000000)) AS minute_start, language,
       count(DISTINCT id) AS posts
FROM detected GROUP BY ALL
"""

FIT_LANGUAGE_PROFILES_SQL = f"""
WITH s AS (
  SELECT sample_id, lower(trim(lang)) AS label, text FROM lang_samples
  WHERE lang IS NOT NULL AND trim(lang) <> '' AND text IS NOT NULL AND text <> ''
),
g AS ({_grams_sql('s', 'sample_id, label', 'text')}),
c AS (SELECT label AS lang, n::INTEGER AS n, gram, count(*) AS freq FROM g GROUP BY ALL)
SELECT lang, n, gram, freq, sum(freq) OVER (PARTITION BY lang, n) AS total FROM c
"""

LANGUAGE_DETECTION_EVAL_SQL = f"""
WITH s AS (
  SELECT sample_id, lower(trim(lang)) AS label, text FROM lang_samples
  WHERE lang IS NOT NULL AND trim(lang) <> '' AND text IS NOT NULL AND text <> ''
),
train AS (SELECT * FROM s WHERE ((sample_id % 2) + 2) % 2 = 0),
test AS (SELECT * FROM s WHERE ((sample_id % 2) + 2) % 2 = 1),
tg AS ({_grams_sql('train', 'sample_id, label', 'text')}),
c AS (SELECT label AS lang, n, gram, count(*) AS freq FROM tg GROUP BY ALL),
prof AS (SELECT lang, n, gram, freq, sum(freq) OVER (PARTITION BY lang, n) AS total FROM c),
w AS (SELECT gram, lang, ln(1 + (freq::DOUBLE / total) / 5e-5) AS w FROM prof),
texts AS (SELECT DISTINCT text FROM test),
g AS ({_grams_sql('texts', 'text', 'text')}),
scores AS (SELECT text, lang, round(sum(w), 6) AS score FROM g JOIN w USING (gram) GROUP BY ALL),
best AS (SELECT text, arg_min(lang, (-score, lang)) AS language FROM scores GROUP BY text),
pred AS (
  SELECT t.label, coalesce(b.language, 'unknown') AS language FROM test t LEFT JOIN best b ON t.text = b.text
),
per AS (
  SELECT label AS lang, count(*) AS samples,
         sum(CASE WHEN language = label THEN 1 ELSE 0 END)::BIGINT AS correct
  FROM pred GROUP BY label
  UNION ALL
  SELECT 'all', count(*), sum(CASE WHEN language = label THEN 1 ELSE 0 END)::BIGINT FROM pred
)
SELECT lang, samples, correct, correct::DOUBLE / samples AS accuracy FROM per
"""
