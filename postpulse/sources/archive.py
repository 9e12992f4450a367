"""Archive text files on disk, exposed as typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.archive import load_archive

# Archive folders are named '<prefix>-<batch end in epoch milliseconds>.data'.
BATCH_FOLDER = r"-(\d+)\.data/"


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, batch_time, content)`` for every file under ``path``: each file
    is read whole, its batch time taken from its folder name."""
    files = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    millis = F.regexp_extract("path", BATCH_FOLDER, 1)
    return files.select("path", F.when(millis != "", F.timestamp_millis(millis.cast("bigint")))
                        .alias("batch_time"), "content")


def read_archive(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Typed archive records from the files under ``path``, damaged records
    flagged; with ``view``, also registered as a temporary view of that name."""
    records = load_archive(read_archive_files(spark, path))
    if view:
        records.createOrReplaceTempView(view)
    return records
