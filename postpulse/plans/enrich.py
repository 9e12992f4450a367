"""Enrichment queries: search documents, messages and bulk-load lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import enrich as ops
from postpulse.operators.language import profile_rows
from postpulse.schema import POSTS_SCHEMA
from postpulse.session import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts", POSTS_SCHEMA)
    profiles = profile_rows(read_table(spark, data_dir, "profile_files"))
    return ops.enrich_posts(posts, profiles, read_table(spark, data_dir, "lexicon"))


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search document of every post row."""
    return documents(spark, data_dir)


def enrichment_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text message per post row."""
    return ops.enrichment_messages(documents(spark, data_dir))


def language_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, language, sentiment)`` per distinct post id."""
    posts = read_table(spark, data_dir, "posts", POSTS_SCHEMA)
    profiles = profile_rows(read_table(spark, data_dir, "profile_files"))
    return ops.id_enrichment(posts, profiles, read_table(spark, data_dir, "lexicon"))
