"""Embedding near-duplicates: spherical k-means cells, blocked cosine products, one vector kept per group.

Only vectors with the same label and length are compared.  Each vector is
compared within its own cell; one close to a border also visits the cell beyond
it.  Two linked unit vectors lie at most a chord apart, so if they are in
different cells one of them is within half a chord of the border between the two:
visiting from that distance misses no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.session import saved

THRESHOLD = 0.98
# Centroids are fitted on at most this many vectors; every vector is assigned and compared.
SAMPLE_VECTORS = 20_000
VECTORS_PER_CELL = 4_000
BLOCK_ROWS = 4_096
_STRIP_ROWS = 512


def fit_centroids(vectors: np.ndarray, cells: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means: unit centroids with the greatest cosines to their members."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def _unit_rows(vectors: list, width: int) -> np.ndarray:
    """Unit vectors, padded with zeros or cut to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        v = np.asarray(v, float)
        row[:min(width, len(v))] = (v / np.linalg.norm(v))[:width]
    return out


def _place(distinct: DataFrame, centroids: np.ndarray, reach: float) -> DataFrame:
    """Each vector's row in its ``cell`` and one in every cell it visits."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares = (centroids ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * centroids @ centroids.T))
        for batch in batches:
            if batch.empty:
                continue
            cosines = _unit_rows(batch["vector"], centroids.shape[1]) @ centroids.T
            home = np.argmax(cosines, axis=1)
            depth = cosines[np.arange(len(home)), home][:, None] - cosines
            visits = depth <= reach * apart[home] + 1e-7
            visits[np.arange(len(home)), home] = False
            batch["home"] = home
            batch["visits"] = [np.flatnonzero(v) for v in visits]
            yield batch

    placed = distinct.mapInPandas(place, "node bigint, label string, size int, copies bigint, vector array<double>, "
                                         "home int, visits array<int>")
    return placed.withColumn("cell", F.explode(F.concat(F.array("home"), "visits")))


def _group_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the rows of one pair of blocks: per vector its number of
    linked vectors, and the smallest node it is connected to here."""
    cell, low, high = (int(block[c].iloc[0]) for c in ("cell", "low", "high"))
    vectors = _unit_rows(block["vector"], int(block["size"].iloc[0]))
    nodes, copies, home = (block[c].to_numpy() for c in ("node", "copies", "home"))
    at_home, part = home == cell, block["part"].to_numpy()
    origins, origin = np.unique(home, return_inverse=True)
    # met[i, k]: row i also visits cell origins[k], where its pairs with that cell's vectors come up again.
    met = np.zeros((len(block), len(origins)), bool)
    for row, visits in zip(met, block["visits"]):
        row[:] = np.isin(origins, visits)
    links, root = np.zeros(len(block), np.int64), np.arange(len(block))

    def compare(left: np.ndarray, right: np.ndarray, same: bool = False) -> None:
        for at in range(0, len(left), _STRIP_ROWS):
            rows = left[at:at + _STRIP_ROWS]
            hits = vectors[rows] @ vectors[right].T >= threshold
            if same:
                hits &= np.arange(len(right)) > np.arange(at, at + len(rows))[:, None]
            hits &= ~(met[rows][:, origin[right]] & (home[right] < cell))
            links[rows] += hits @ copies[right]
            links[right] += copies[rows] @ hits
            for row, found in zip(rows[hits.any(axis=1)], hits[hits.any(axis=1)]):
                joined = np.unique(np.append(root[right[found]], root[row]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]

    first, second = np.flatnonzero(at_home & (part == low)), np.flatnonzero(at_home & (part == high))
    compare(first, second, same=low == high)
    compare(first, np.flatnonzero(~at_home & (part == high)))
    if low != high:
        compare(second, np.flatnonzero(~at_home & (part == low)))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` (the smallest id that
    links reach) and ``kept``.

    Vectors link from a cosine of ``threshold`` on.  A vector that is null, zero or
    empty, holds null or non-finite components or has no label links with nothing.
    Equal vectors are compared once, for all their copies.  Repeated ids stay; a
    null id never names a component.  Other columns are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                          vector.alias("vector"))
    magnitude = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x))
    usable = F.col("label").isNotNull() & (magnitude > 0) & (magnitude < float("inf"))
    distinct = saved(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    sample = distinct.orderBy(F.xxhash64("vector"), "node").limit(SAMPLE_VECTORS).select("vector").collect()
    cells = max(1, min(distinct.count() // VECTORS_PER_CELL, len(sample) // 10))
    width = max((len(r.vector) for r in sample), default=1)
    centroids = fit_centroids(_unit_rows([r.vector for r in sample], width), cells) if sample else np.zeros((1, 1))

    placed = saved(_place(distinct.select("node", "label", "size", "copies", "vector"), centroids,
                          math.sqrt(2 - 2 * threshold) / 2), "vector-cells")
    key = ["label", "size", "cell"]
    parts = saved(placed.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")), "vector-parts")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = (placed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", other)
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    found = saved(paired.groupBy(*key, "low", "high").applyInPandas(
        lambda block: _group_block(block, threshold), "node bigint, links bigint, root bigint"), "vector-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = saved(
        distinct.select("node", "label", "vector", "first", "copies").join(links, "node", "left").join(roots, "node", "left")
        .select("label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("root")), "vector-groups")
    named = saved(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "vector-names")
    grouped = saved(grouped.join(named, "root").select("label", "vector", "n_links", "component_id"), "vector-results")
    out = rows.join(grouped, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
