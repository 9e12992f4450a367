"""Reading posts as a table or as a stream, always against the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schema import POSTS_SCHEMA
from postpulse.session import is_file


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Posts as a table.  ``fmt`` is ``parquet`` or ``json`` (JSON lines)."""
    return spark.read.schema(POSTS_SCHEMA).format(fmt).load(path)


def stream_reader(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``.

    A folder is watched for new files.  A single file is read through its
    folder with a glob filter on its name, since file streams watch folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def read_posts_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream of landed files, against the declared schema."""
    return stream_reader(spark, path, POSTS_SCHEMA, fmt, max_files_per_trigger)
