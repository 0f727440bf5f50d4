"""Whitening of embeddings by shifted Cholesky QR: principal components without ever gathering the vectors.

The centred vectors are a tall matrix whose rows stay where they are.  A pass adds up their Gram matrix, and its Cholesky
factor R turns the rows nearly orthogonal when each is solved against it.  The first pass is inaccurate where variances
differ widely, and a small shift keeps its factor defined; further passes over the solved rows mend that.  The product of
all factors is the matrix's R, whose singular values and vectors are the standard deviations and the components, at full
precision, as no variance is ever squared away.

Vectors are used in fixed point, so counts, sums and distances from the mean are exact integers.  Only sums by dimension or
by pair of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.sources.storage import materialize

#: Steps of the fixed-point grid in 1.
SCALE = 256
#: Passes end when no entry of the Gram matrix is further from the identity, or after so many.  What is left is made up for.
TOLERANCE, PASSES = 1e-8, 6
#: Vectors in one block of a task.
ROWS = 4096
#: Largest magnitude that products may have in 64-bit integers.
EXACT = 2**63 - 1


class Mean(NamedTuple):
    """Number of fitted vectors and their sum in each dimension."""

    n: int
    total: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, from exact integers where these fit."""
        return self.scaled(x).astype(np.float64) / self.n

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the vectors less the sum, exactly; Python integers where 64 bits may not do."""
        largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
        exact = self.n * largest + max(map(abs, self.total.tolist()), default=0) <= EXACT
        return self.n * (x if exact else x.astype(object)) - (self.total if exact else self.total.astype(object))


class Whitening(NamedTuple):
    """Mean, components (columns) with their standard deviations, and the variance of all dimensions together."""

    mean: Mean
    components: np.ndarray
    deviation: np.ndarray
    variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance; NaN for components without any."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.mean.centred(x) @ self.components / np.where(self.deviation > 0, self.deviation, np.nan)


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: whole steps of 1 / ``SCALE`` in each dimension.

    Rows whose vector (``embedding``) is null, empty, or holds a null or non-finite component are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    return vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.transform(vector, lambda c: F.floor(SCALE * c)).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def add_up(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of vectors of ``values``, an array for each block.  Tasks add up their own, then Spark adds up
    each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            total = values(x) if total is None else total + values(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.orderBy("cell").toArrow()["value"].to_numpy()


def solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for factor in factors:
        solved = np.empty_like(rows)
        for k in range(len(factor)):
            solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = solved
    return rows


def triangular_factor(vectors: DataFrame, mean: Mean) -> np.ndarray:
    """R of the centred ``vectors`` (x): a matrix with their Gram matrix as R transposed times R."""
    size = len(mean.total)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = solve(mean.centred(x), factors)
        return rows.T @ rows

    product = np.eye(size)
    while True:
        left = add_up(vectors, gram, "double").reshape(size, size)
        if len(factors) == PASSES or np.abs(left - np.eye(size)).max() <= TOLERANCE or not left.any():
            break
        # With as large a shift as rounding may have cost, the matrix is positive definite.
        shift = 11 * (mean.n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(left)
        shifted = bool(not factors or np.linalg.eigvalsh(left)[0] <= shift)
        factors.append(np.linalg.cholesky(left + shifted * shift * np.eye(size)).T)
        product = factors[-1] @ product
    # Where dimensions depend on each other, the solved rows span fewer: their Gram matrix has a root, but is no identity.
    values, axes = np.linalg.eigh((left + left.T) / 2)
    return np.sqrt(np.where(values > 0.5, values, 0))[:, None] * axes.T @ product if factors else np.zeros((size, size))


def fit(x: DataFrame, components: int | None = None) -> tuple[Whitening, DataFrame]:
    """The whitening of the distinct vectors ``x``, and these vectors; all components unless fewer are asked for.

    All vectors must have the same length.  Without vectors there are no components.
    """
    distinct = materialize(x.select("x").distinct())
    sizes = [r[0] for r in distinct.select(F.size("x")).distinct().limit(2).collect()]
    if len(sizes) > 1:
        raise ValueError("vectors of different lengths can't be whitened together")
    if not sizes:
        return Whitening(Mean(0, np.zeros(0, np.int64)), np.zeros((0, 0)), np.zeros(0), 0.0), distinct
    mean = Mean(distinct.count(), add_up(distinct, lambda x: x.sum(axis=0), "long"))
    _, deviation, axes = np.linalg.svd(triangular_factor(distinct, mean))
    deviation = np.where(deviation > deviation[0] * 1e-12, deviation, 0) / np.sqrt(mean.n)
    return Whitening(mean, axes[:components].T, deviation[:components], float((deviation**2).sum())), distinct


def identity_error(distinct: DataFrame, whitening: Whitening) -> float | None:
    """Largest entry of the whitened vectors' covariance less the identity, over components with any variance."""
    some = whitening.deviation > 0
    if not some.any():
        return None
    size = int(some.sum())

    def sums(x: np.ndarray) -> np.ndarray:
        rows = whitening.apply(x)[:, some]
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    total = add_up(distinct, sums, "double").reshape(size + 1, size) / whitening.mean.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(x: DataFrame, whitening: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (array of double) for every row of ``x`` (vec_id, x).

    ``deviation`` is the squared distance from the mean times the square of the number of fitted vectors, exactly; null if
    it exceeds a long.  Coordinates of components without variance are null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            scaled = whitening.mean.scaled(x)
            if scaled.dtype != object and int(np.abs(scaled).max(initial=0)) ** 2 * x.shape[1] > EXACT:
                scaled = scaled.astype(object)
            square = [d if d <= EXACT else None for d in (scaled**2).sum(axis=1).tolist()]
            flat = whitening.apply(x)
            offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(square, pa.int64()), lists],
                                             ["vec_id", "deviation", "whitened"])

    kind = x.schema["vec_id"].dataType.simpleString()
    return x.select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first ``components`` whitened coordinates of all usable ``vectors`` (vec_id, embedding), a row for each.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors that were fitted), deviation (see
    ``whiten``), whitened, explained (the component's share of all variance) and identity_error.  Copies of a vector count
    once in the fit and each get their rows; other columns are not read.
    """
    x = fixed_point(vectors)
    whitening, distinct = fit(x, components)
    explained = whitening.deviation**2 / whitening.variance if whitening.variance else np.full(len(whitening.deviation), np.nan)
    shares = F.array(*(F.lit(float(e) if e == e else None).cast("double") for e in explained)).cast("array<double>")
    return whiten(x, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(whitening.mean.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(identity_error(distinct, whitening)).cast("double").alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
