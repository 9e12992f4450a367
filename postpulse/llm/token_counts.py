"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed by group and written as it is: inserts count up,
deletes count down, and a revised count is both.  Totals are the sum of all
batches, so no earlier file is read or rewritten when a batch arrives.  Each write of
a batch is an attempt of its own, and a commit record names it once it is complete;
reading takes the first committed attempt of each batch, so repeating a batch changes
nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tokens import load_tokenizer, small_batches

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizers: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``tokenizer`` and ``n_tokens``, a row per
    version in ``tokenizers`` (name to file path).  A null text has no tokens."""
    place = docs.columns.index(text_col)
    rest = docs.drop(text_col)
    schema = rest.withColumns({"tokenizer": F.lit(""), "n_tokens": F.lit(0).cast("bigint")}).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            columns = [c for k, c in enumerate(batch.columns) if k != place]
            for name, path in tokenizers.items():
                sizes = np.fromiter(map(len, load_tokenizer(path).encode(batch.column(place))), np.int64, len(batch))
                yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(batch), pa.string()), pa.array(sizes)],
                                                 names=schema.names)

    return docs.mapInArrow(count, schema)


def signed_changes(inserted: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Rows of ``count_tokens`` as changes: ``docs`` and ``tokens`` up for ``inserted``, down for ``deleted``.

    To revise a document's count, give its old row as deleted and its new row as inserted.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*GROUP, F.lit(sign).cast("bigint").alias("docs"), (F.col("n_tokens") * sign).alias("tokens"))

    return signed(inserted, 1) if deleted is None else signed(inserted, 1).unionByName(signed(deleted, -1))


def commit_batch(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of ``signed_changes`` to the totals in ``folder``; repeating it is harmless."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    summed = changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    summed.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{folder}/changes")
    record = changes.sparkSession.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    record.coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, docs, tokens`` over all committed batches.

    Null is a source and a language of its own.  Groups whose documents are all
    deleted have no row.
    """
    commits = spark.read.parquet(f"{folder}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.parquet(f"{folder}/changes").join(commits, ["batch", "attempt"], "left_semi")
            .groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs != 0 or tokens != 0"))
