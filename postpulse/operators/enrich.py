"""Search documents for posts: author, time, position, text, tags, retweets,
language and sentiment; plus the one-line messages built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import formats
from postpulse.functions.text import post_hashtags, text_hashtags
from postpulse.functions.time import iso_instant
from postpulse.operators import language as lang_ops
from postpulse.operators import sentiment as sent_ops
from postpulse.schema import DOC_COLUMNS


# A position as archive records print it.
ARCHIVE_POSITION = r"\AGeoLocation\{latitude=([^,]+), longitude=([^}]+)\}\z"


def text_enrichment(rows: DataFrame, profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``language`` and ``sentiment`` of each row's own ``text``."""
    label = sent_ops.text_sentiment_expr(F.col("text"), sent_ops.lexicon_map(lexicon))["sentiment"]
    return lang_ops.detect_language(rows.withColumn("sentiment", label), profiles)


def id_enrichment(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(id, language, sentiment)`` per distinct id, from its latest text, so
    every delivery of a post gets the same values.  Deliveries are grouped once."""
    return text_enrichment(sent_ops.latest_texts(posts), profiles, lexicon).select("id", "language", "sentiment")


def _document_fields() -> list[Column]:
    """A post's document without its language and sentiment."""
    return [F.col("id"), F.col("author.screen_name").alias("user"), iso_instant("created_at").alias("created_at"),
            formats.geo_string().alias("location"), F.col("text"), post_hashtags().alias("hashtags"),
            F.col("retweet_count").alias("retweet")]


def enrich_posts(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One document per post row (repeated rows kept), followed by the post's ``keep`` columns."""
    per_id = id_enrichment(posts, profiles, lexicon)
    docs = posts.select(*_document_fields(), *keep)
    return docs.join(per_id, "id", "left").select(*DOC_COLUMNS, *keep)


def enrich_deliveries(posts: DataFrame, profiles: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One document per post row, from that row alone: language and sentiment are
    those of its own text, so an earlier delivery does not depend on later ones."""
    return text_enrichment(posts.select(*_document_fields(), *keep), profiles, lexicon).select(*DOC_COLUMNS, *keep)


def archive_documents(records: DataFrame, profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One document per post id of clean archive records with their ``batch_time``:
    the id's record in the latest batch, then the last path and place in the file."""
    lat, lon = (F.regexp_extract("tweet_GeoLocation", ARCHIVE_POSITION, i).try_cast("double") for i in (1, 2))
    position = F.struct(lat.alias("latitude"), lon.alias("longitude"))
    doc = F.struct(F.col("tweet_user_ScreenName").alias("user"), iso_instant("tweet_CreatedAt").alias("created_at"),
                   formats.geo_string(position).alias("location"), F.col("tweet_Text").alias("text"),
                   text_hashtags("tweet_Text").alias("hashtags"), F.col("tweet_RetweetCount").cast("bigint").alias("retweet"))
    latest = (records.where("clean AND tweet_Id IS NOT NULL").groupBy(F.col("tweet_Id").alias("id"))
              .agg(F.max_by(doc, F.struct("batch_time", "path", "rec_no")).alias("doc")))
    return text_enrichment(latest.select("id", "doc.*"), profiles, lexicon).select(*DOC_COLUMNS)


def enrichment_messages(docs: DataFrame) -> DataFrame:
    """``(id, value)``: ``text::<t>    language::<LANG>    sentiment::<LABEL>``."""
    return docs.select("id", formats.enrichment_message(F.col("text"), F.col("language"),
                                                        F.col("sentiment")).alias("value"))


def bulk_pairs(docs: DataFrame, index: str, version: str | None = None) -> DataFrame:
    """``(action, source)`` bulk-load lines per document; ``_id`` is the post id,
    which makes re-indexing a post idempotent.  The timestamp column ``version``
    becomes an external version in microseconds: the index then keeps the newest."""
    target = [F.lit(index).alias("_index"), F.col("id").cast("string").alias("_id")]
    if version:
        target += [F.unix_micros(version).alias("version"), F.lit("external_gte").alias("version_type")]
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    body = F.to_json(F.struct(*[c for c in DOC_COLUMNS if c != "id"]), {"ignoreNullFields": "false"})
    return docs.select(action.alias("action"), body.alias("source"))
