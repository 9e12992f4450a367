"""Language profile files: one JSON object per language with its n-gram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.language import profile_files_layout, profile_rows
from postpulse.schema import PROFILE_FILE_SCHEMA


def read_language_profiles(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Profile rows ``(lang, n, gram, freq, total)`` from profile files.

    ``fmt="json"`` reads one JSON object per file (``freq`` map, ``n_words``
    totals, ``name``) against the declared schema; ``parquet`` reads a table
    with the same columns.
    """
    reader = spark.read.schema(PROFILE_FILE_SCHEMA)
    files = reader.json(path, multiLine=True) if fmt == "json" else reader.format(fmt).load(path)
    return profile_rows(files)


def save_language_profiles(profiles: DataFrame, path: str, fmt: str = "json") -> None:
    """Writes fitted profiles in the profile-file layout, one file per language
    under ``<path>/lang=<code>``."""
    layout = profile_files_layout(profiles).withColumn("lang", F.col("name"))
    (layout.repartition("lang").write.mode("overwrite").partitionBy("lang")
     .format(fmt).save(path))
