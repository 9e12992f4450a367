"""Whitens embeddings with exact covariances.

Entries become whole numbers.  Tasks shift each dimension to start at zero and pack every
binary digit of 64 rows into one machine word, a bit plane per dimension and digit.  The
ones that two planes share, weighted by their digits' values, add up to the exact
sum of products of two dimensions.  Sums are centred as integers too, so numbers
far from zero lose no digits before the eigenvectors are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
# Components below this share of the greatest variance are rounding noise and cannot be scaled to one.
LEAST_SHARE = 1e-10
_BLOCK_ROWS = 4_096
_EXACT = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What whitening a vector takes: a bounded model, of the square of the vectors' length."""

    n: int
    sums: np.ndarray         # of whole entries, per dimension
    scale: int
    variances: np.ndarray    # of the components, falling
    components: np.ndarray   # unit columns
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return [float(v / self.total_variance) for v in self.variances]


def usable(vector: Column) -> Column:
    """Neither null nor holding null or non-finite entries."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def _numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    flat = np.asarray(column.flatten(), float)
    return np.floor(scale * flat.reshape(len(column), width)).astype(np.int64)


def _vectors(vectors: DataFrame, vector_col: str, *others: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    return vectors.where(usable(vector)).select(vector.alias("vector"), *others)


def plane_products(numbers: np.ndarray, bits: int) -> np.ndarray:
    """``[i, a, j, b]``: rows in which dimension ``i`` has digit ``a`` and dimension ``j`` digit ``b``."""
    rows, width = numbers.shape
    digits = (numbers[:, :, None] >> np.arange(bits)) & 1
    packed = np.packbits(digits.reshape(rows, width * bits).astype(bool), axis=0)
    planes = np.zeros((width * bits, -(-packed.shape[0] // 8) * 8), np.uint8)
    planes[:, :packed.shape[0]] = packed.T
    planes = planes.view(np.uint64)
    shared = np.empty((len(planes), len(planes)), np.int64)
    for at, plane in enumerate(planes):
        shared[at] = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
    return shared.reshape(width, bits, width, bits)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int = 32, scale: int = SCALE) -> Whitening | None:
    """Up to ``most`` components of the vectors' entries, as ``floor(scale * entry)``.

    Vectors that are null or hold null or non-finite entries are left out, as are those
    of another length than most have.  Repeated rows count each time.  None without vectors.
    """
    rows = _vectors(vectors, vector_col)
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).where("width > 0")
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return None
    width, n = common
    rows = rows.where(F.size("vector") == width)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = _numbers(batch.column(0), width, scale)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.arange(width), numbers.min(0), numbers.max(0), numbers.sum(0))],
                    ["dimension", "low", "high", "total"])

    bounds = (rows.mapInArrow(spans, "dimension bigint, low bigint, high bigint, total bigint").groupBy("dimension")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"))
              .orderBy("dimension").toPandas())
    low, sums = bounds["low"].to_numpy(), bounds["total"].to_numpy()
    bits = max(1, int((bounds["high"] - bounds["low"]).max()).bit_length())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((width, bits, width, bits), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                shared += plane_products(_numbers(batch.column(0).slice(at, _BLOCK_ROWS), width, scale) - low, bits)
        products = sum(shared[:, a, :, b].astype(object) << (a + b) for a in range(bits) for b in range(bits))
        one, other = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(one), pa.array(other), pa.array(map(Decimal, products[one, other]), pa.decimal128(38, 0))],
            ["one", "other", "product"])

    products = np.zeros((width, width), object)
    for row in (rows.mapInArrow(multiply, f"one bigint, other bigint, product {_EXACT}")
                .groupBy("one", "other").agg(F.sum("product").cast(_EXACT).alias("product")).toLocalIterator()):
        products[row.one, row.other] = products[row.other, row.one] = int(row["product"])
    shifted = np.array([int(s) - n * int(b) for s, b in zip(sums, low)], object)
    covariance = ((n * products - np.outer(shifted, shifted)) / (n * n)).astype(float)
    variances, components = np.linalg.eigh(covariance)
    falling = np.argsort(-variances, kind="stable")[:most]
    falling = falling[variances[falling] > LEAST_SHARE * max(variances.max(), 0)]
    return Whitening(n, sums, scale, variances[falling], components[:, falling], float(np.trace(covariance)))


def _centred(numbers: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each vector's difference from the mean, exact."""
    mean = model.sums // model.n
    return (numbers - mean) * model.n - (model.sums - mean * model.n)


def _whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred / model.n) @ model.components / np.sqrt(model.variances)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` of every vector that the model fits.

    ``deviation`` is the exact squared distance from the mean, times the square of the model's
    ``n``; ``whitened`` holds a coordinate per component, each of variance one over the fitted
    vectors.  Vectors that fitting leaves out have no row; repeated rows have one each.
    """
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_numbers(batch.column(0), width, model.scale), model)
            squares = (centred.astype(object) ** 2).sum(axis=1) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(map(Decimal, squares), pa.decimal128(38, 0)),
                 pa.array(list(_whitened(centred, model)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    rows = _vectors(vectors, vector_col, F.col(id_col).alias("id")).where(F.size("vector") == width)
    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, deviation {_EXACT}, whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    width, kept = len(model.sums), len(model.variances)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((kept, kept))
        for batch in batches:
            rows = _whitened(_centred(_numbers(batch.column(0), width, model.scale), model), model)
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(kept * kept)), pa.array(products.ravel())], ["cell", "product"])

    cells = (_vectors(vectors, vector_col).where(F.size("vector") == width).mapInArrow(multiply, "cell bigint, product double")
             .groupBy("cell").agg(F.sum("product").alias("product")).orderBy("cell").toPandas()["product"].to_numpy())
    return float(np.abs(cells.reshape(kept, kept) / model.n - np.eye(kept)).max()) if kept else math.nan
