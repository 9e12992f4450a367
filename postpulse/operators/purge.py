"""Removing posts that their authors deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import checked_broadcast


def deletions(classified: DataFrame) -> DataFrame:
    """``(id, first_notice)`` of every deleted post, from classified feed messages.

    A notice counts if the id that it names is a whole number of 64 bits.
    """
    deleted = F.try_variant_get(F.try_parse_json("body"), "$.delete.status.id", "variant")
    return (classified.where("reason = 'notice'").select("received_at", deleted.alias("id"))
            .where(F.schema_of_variant("id") == "BIGINT")
            .groupBy(F.try_variant_get("id", "$", "bigint").alias("id")).agg(F.min("received_at").alias("first_notice")))


def without_deleted(rows: DataFrame, deleted: DataFrame, id_col: str = "id") -> DataFrame:
    """``rows`` without those of deleted posts; rows without an id stay."""
    ids = checked_broadcast(deleted.select(F.col("id").alias("_deleted")), row_bytes=16)
    return rows.join(ids, F.col(id_col) == F.col("_deleted"), "left_anti")


def removal_report(deleted: DataFrame, **ids: DataFrame) -> DataFrame:
    """``deleted`` with a column for each of ``ids``: how many of its rows, which hold an ``id``, are removed."""
    marked = [rows.select("id", *[F.lit(int(name == other)).alias(other) for other in ids]) for name, rows in ids.items()]
    counts = reduce(DataFrame.unionByName, marked).groupBy("id").agg(*[F.sum(name).alias(name) for name in ids])
    return deleted.join(counts, "id", "left").fillna(0, subset=list(ids))


def delete_lines(deleted: DataFrame, index: str) -> DataFrame:
    """Bulk-load lines that delete the posts from the search index."""
    target = F.struct(F.lit(index).alias("_index"), F.col("id").cast("string").alias("_id"))
    return deleted.select(F.to_json(F.struct(target.alias("delete"))).alias("value"))
