"""Whitening embeddings: their strongest directions of variation, each scaled to variance one.

The directions are eigenvectors of the covariance of all distinct vectors. The
covariance is never built. A pass over the data multiplies it with a small block of
vectors, and a Chebyshev polynomial of such passes damps all directions below the
block's while the wanted ones grow. The block is then made orthonormal (QR) and turned
onto the best eigenvectors within it (Rayleigh-Ritz). This repeats until the remaining
error of the wanted ones, measured by one more pass, is at rounding level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .components import stored
from .vectors import matrix, summed, usable_vectors

SCALE = 256
COMPONENTS = 4
BLOCK = 32
DEGREE = 12
TOLERANCE = 1e-13
MOST_ROUNDS = 30


def _column_sums(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    """Number of vectors, then their sum."""
    total = np.zeros(size + 1, np.int64)
    for batch in batches:
        total += np.concatenate([[batch.num_rows], matrix(batch.column("x")).sum(0)]) if batch.num_rows else 0
    return total


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Xᵀ X times ``block`` for the centred vectors X, then the sum of all their squares; flat."""
    total, squares = np.zeros(block.shape), 0.0
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("x")) - mean
            total += x.T @ (x @ block)
            squares += (x * x).sum()
    return np.append(total.ravel(), squares)


class Spectrum:
    """The leading eigenvectors of the covariance of ``distinct`` (a column ``x`` of equally long vectors)."""

    def __init__(self, distinct: DataFrame, size: int, wanted: int) -> None:
        """Iterates until the eigenvectors are certified; directions without variation are left out."""
        sums = summed(distinct, partial(_column_sums, size=size), size + 1, "long")
        self.distinct, self.n, self.sums = distinct, int(sums[0]), sums[1:]
        block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, BLOCK))))[0]
        for _ in range(MOST_ROUNDS):
            product = self._multiply(block)
            values, turn = np.linalg.eigh(block.T @ product)
            order = np.argsort(-values)
            values, block, product = values[order], block @ turn[:, order], product @ turn[:, order]
            k = min(wanted, int((values > TOLERANCE * max(self.trace, 1.0)).sum()))
            error = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0)
            self.values, self.vectors = values[:k], block[:, :k]
            inner = (block[:, :k].T @ product[:, :k]) / np.sqrt(np.outer(values[:k], values[:k]))
            self.identity_error = float(np.abs(inner - np.eye(k)).max(initial=0.0))
            if k == 0 or len(values) == size or error.max() <= TOLERANCE * values[0]:
                return
            block = np.linalg.qr(self._damped(block, product, max(values[-1], 0.0)))[0]
        raise ArithmeticError(f"the eigenvectors did not settle: remaining error {error.max():g} of {values[0]:g}")

    def _multiply(self, block: np.ndarray) -> np.ndarray:
        found = summed(self.distinct, partial(_products, mean=self.sums / self.n, block=block), block.size + 1, "double")
        self.trace = found[-1] / self.n
        return found[:-1].reshape(block.shape) / self.n

    def _damped(self, block: np.ndarray, product: np.ndarray, bound: float) -> np.ndarray:
        """A Chebyshev polynomial of the covariance times ``block``, small on all eigenvalues from 0 to ``bound``."""
        half = bound / 2 or 1.0
        before, now = block, (product - half * block) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (self._multiply(now) - half * now) / half - before
            size = np.linalg.norm(now, axis=0).max()
            before, now = before / size, now / size
        return now


def _project(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, scaled: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("x"))
            white = (x - sums / n) @ scaled
            rough = ((n * x.astype(float) - sums) ** 2).sum(1)
            exact = pa.array(((n * x - sums) ** 2).sum(1), mask=rough > 9e18)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), scaled.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), exact, lists], ["vec_id", "deviation", "white"])


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened coordinates of every vector of ``vectors`` (``vec_id``, ``embedding``; others ignored).

    Entries become whole 256ths, rounded down, and every distinct vector counts once.
    Returns a row per vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` (distinct vectors), ``deviation`` (squared distance from the mean times
    ``n`` squared; null beyond a long number), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the result is from the
    identity). Vectors that are null or empty, hold a null or non-finite entry or have another length
    than most take no part; repeated rows each keep their rows. Fewer directions with any
    variance give fewer components, an empty table none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, SCALE).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    distinct = stored(usable.select("x").distinct(), "vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    one = distinct.first()
    found = Spectrum(distinct, len(one["x"]), components) if one else None
    if found is None or len(found.values) == 0:
        return spark.createDataFrame([], schema)
    scaled = found.vectors / np.sqrt(found.values)
    rows = usable.mapInArrow(partial(_project, n=found.n, sums=found.sums, scaled=scaled), "vec_id long, deviation long, white array<double>")
    shares = F.array(*[F.lit(float(v / found.trace)) for v in found.values])
    return rows.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened coordinates of every stored embedding."""
    return whitened(spark.read.parquet(table_path(folder, "embeddings", spark)))
