"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (embeddings, language, licenses, lines, packing, resampling, scoring, search, simhash,
                           warc, whitening)
from postpulse.llm.tokens import tokenizer_path
from postpulse.session import read_table


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-copies."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of up to 1024 tokens, with a checksum of each piece's ids."""
    @F.pandas_udf("bigint")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes())).astype("int64")

    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", checksum("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC bundles and read back: its payload's size and digest, and what it revisits."""
    index, folder = warc.archive_pages(read_table(spark, data_dir, "pages"), "2026-03-02T12:00:00Z")
    return warc.read_bundles(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to similar embeddings of its label, and the one kept of its group."""
    return embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of over 50 words that an earlier document holds."""
    return lines.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = language.fit_tagger(language.sample_stretches(docs.where(~held_out)))
    return language.identify(docs, tagger).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "shares", "switches")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, under models learned from nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return scoring.score_texts(docs, ~held_out).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every twentieth document."""
    docs = read_table(spark, data_dir, "documents")
    asked = docs.where(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(docs, asked)


# Notices that count as named outright when they stand without a spelling mistake.
PLAIN_NOTICES = ("mit license", "apache license", "general public license")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names: outright, and by any notice, spelling mistakes included."""
    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    found = licenses.find_notices(read_table(spark, data_dir, "documents"))
    found = found.withColumn("plain", F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(*PLAIN_NOTICES)))
    starts = F.col("plain")["first_word"]
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("plain")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["similarity"]), F.lit(0.0)).alias("score"), "notices")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 strongest components, each of variance one."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.col("deviation").cast("bigint").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.draw_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
