"""Exact ranks of whole tables and of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import saved

# An increasing id holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def with_position(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds each row's place in ``order`` over the whole table, from 1 on.

    Tasks sort one range of the order each.  A range's first place follows from the sizes
    of those before it, of which there are as many as partitions.  Rows that are equal in
    ``order`` get places next to each other, so a rerun may swap them.
    """
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = saved(ranged, "positions").withColumn("_part", F.shiftright("_place", _PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
             .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(first), "_part").select(
        *rows.columns, (F.col("_first") + inside + 1).alias(name))


def rank_in_groups(rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds each row's place in ``order`` within its group, from 1 on.

    The table is put in order of group and ``order``, so a group of any size spreads over tasks.
    Group columns hold no nulls.
    """
    placed = with_position(rows, [*map(F.col, group), *order], "_position")
    firsts = placed.groupBy(*group).agg(F.min("_position").alias("_start"))
    return placed.join(firsts, list(group)).select(
        *rows.columns, (F.col("_position") - F.col("_start") + 1).cast("int").alias(name))
