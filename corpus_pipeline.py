"""A training corpus from the documents table, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, which is
written to the shared folder and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import language, lines, mixing, packing, simhash
from postpulse.llm.tokens import tokenizer_path
from postpulse.session import read_table, saved


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language."""
    return language.keep_identified(docs, language.fit_tagger(language.sample_stretches(docs)))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds."""
    return _measured(lines.remove_repeated_chunks(docs, count_col=None))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often, and as far, as their source's weight asks for."""
    return _measured(mixing.mix_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training windows of token ids."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("identify languages", identify_languages),
    ("dedup lines", dedup_lines),
    ("drop near-copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack", pack),
]


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed corpus of ``data_dir``'s documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
