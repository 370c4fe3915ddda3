"""Whiten embeddings along the principal components of their exact covariance.

Entries are rounded down to fixed point, so sums over any number of vectors
are exact, whatever the order in which tasks finish.  The covariance matrix
and its components (see :mod:`tidepool.llm.exact`) therefore come out the same
on every run and cluster.  Only sums as large as the matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.exact import eigenpairs

SCALE = 64  # fixed-point steps in one unit of an entry
COMPONENTS = 32
_EXACT = 2**53  # doubles hold all whole numbers up to here


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _fixed(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * values)`` as whole numbers, of any size where 64 bits may not do for sums of products."""
    steps = np.floor(scale * values)
    if np.abs(steps).max(initial=0) ** 2 * max(1, len(steps)) < _EXACT:
        return steps
    return np.frompyfunc(int, 1, 1)(steps)


def _summed_products(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of ``v v'``, where ``v`` is what ``rows_of`` gives, with a 1 appended."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = rows_of(batch.column(0))
            rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
            own = rows.T @ rows
            total = total + (np.frompyfunc(int, 1, 1)(own) if kind == "string" else own)
        if np.ndim(total):
            values = total.ravel().tolist()
            yield pa.RecordBatch.from_pydict({"place": list(range(len(values))),
                                              "value": [str(v) for v in values] if kind == "string" else values})

    exact = "decimal(38,0)" if kind == "string" else kind
    sums = dict(vectors.mapInArrow(products, f"place long, value {kind}").groupBy("place")
                .agg(F.sum(F.col("value").cast(exact))).collect())
    size = round(len(sums) ** 0.5)
    return np.array([int(sums[n]) if kind == "string" else sums[n] for n in range(size * size)],
                    object if kind == "string" else float).reshape(size, size)


@dataclass
class Whitening:
    """What was learned from the fitted vectors: their number, sums, components and shares of variance."""
    count: int
    sums: np.ndarray  # of fixed-point entries
    directions: np.ndarray  # a row per component, in units that make its variance 1
    explained: list[float]
    scale: int

    def apply(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened rows, and how far each vector is from the mean: the exact sum of ``(n x - S)^2``."""
        steps = _fixed(values, self.scale)
        largest = float(np.abs(steps).max(initial=0)) * self.count + max(map(abs, self.sums.tolist()), default=0)
        kind = np.int64 if largest ** 2 * max(1, len(self.sums)) < 2**62 else object
        away = self.count * np.frompyfunc(int, 1, 1)(steps).astype(kind) - self.sums.astype(kind)
        return (away.astype(float) / self.count) @ self.directions.T, (away * away).sum(axis=1)


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries, as doubles; short vectors are filled up with zeros."""
    def bad(entry):
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))
    rows = vectors.withColumn(column, F.col(column).cast("array<double>")).where(
        F.col(column).isNotNull() & ~F.coalesce(F.exists(column, bad), F.lit(False)))
    size = rows.agg(F.max(F.size(column))).first()[0] or 0
    return rows.withColumn(column, F.concat(column, F.array_repeat(F.lit(0.0), F.lit(size) - F.size(column))))


def fit(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Learn the whitening of the vectors in the only column, which hold as many finite doubles each."""
    size = vectors.select(F.size(vectors.columns[0])).first()
    size = size[0] if size else 0
    products = _summed_products(vectors, lambda column: _fixed(_matrix(column, size), scale), "string") if size else None
    if products is None:
        return Whitening(0, np.array([], object), np.zeros((0, 0)), [], scale)
    count, sums = products[size, size], products[size, :size]
    scatter = count * products[:size, :size] - np.outer(sums, sums)  # count^2 times the covariance
    values, directions, places = eigenpairs(vectors.sparkSession, scatter, components)
    trace = int(np.trace(scatter))
    spread = np.array([value / (count * count << places) for value in values])
    return Whitening(count, sums, directions / np.sqrt(spread)[:, None],
                     [value / (trace << places) for value in values], scale)


def identity_error(vectors: DataFrame, learned: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(learned.sums)
    sums = _summed_products(vectors, lambda column: learned.apply(_matrix(column, size))[0], "double")
    means = sums[-1, :-1] / learned.count
    return float(np.abs(sums[:-1, :-1] / learned.count - np.outer(means, means) - np.eye(len(means))).max(initial=0))


def whitened(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_column: str = "vec_id",
             vector_column: str = "embedding") -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every vector with finite entries.

    All these vectors are fitted, repeated ones as often as they occur.
    ``whitened`` has an entry for each component, by falling variance, and
    ``explained`` their shares of the whole variance.  Directions without any
    variance can't be whitened, so there may be fewer than ``components``
    entries, and none for equal vectors.  ``deviation`` is exact, in squared
    fixed-point steps times the squared number of vectors.  Vectors that are
    null or hold nulls, NaN or infinity are left out; shorter ones count as
    filled up with zeros.
    """
    rows = _usable(vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")), "vector")
    learned = fit(rows.select("vector"), components, scale)
    size = len(learned.sums)
    error = identity_error(rows.select("vector"), learned) if learned.explained else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, deviation = learned.apply(_matrix(batch["vector"], size) if size else np.zeros((len(batch), 0)))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "deviation": [str(value) for value in deviation.tolist()],
                "whitened": pa.array(list(values), pa.list_(pa.float64()))})

    kind = dict(rows.dtypes)["vec_id"]
    return rows.mapInArrow(apply, f"vec_id {kind}, deviation string, whitened array<double>").select(
        "vec_id", F.lit(learned.count).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.array(*map(F.lit, learned.explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))
