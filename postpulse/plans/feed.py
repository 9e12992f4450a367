"""Feed ingestion queries over stored raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import feed as ops
from postpulse.session import read_table


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts parsed from raw feed messages (redeliveries kept)."""
    posts, _ = ops.ingest(read_table(spark, data_dir, "feed_messages"))
    return posts


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed messages per reason."""
    return ops.quarantine_report(read_table(spark, data_dir, "feed_messages"))
