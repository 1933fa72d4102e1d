"""What the jobs over embeddings share: which vectors count, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with ``x``, the entries of ``embedding`` times ``scale``, rounded down to whole numbers.

    Rows go whose vector is null or empty, holds a null or non-finite entry, or has
    another length than most of the others. Equally frequent lengths: the shortest.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = vectors.filter(finite & (F.size("embedding") > 0))
    common = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.filter(F.size("embedding") == (common["n"] if common else 0))
    return whole.withColumn("x", F.transform(numbers, lambda v: F.floor(v * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``part`` makes of each partition, added up in Spark."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "value": part(batches)})

    found = rows.mapInArrow(each, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, np.int64 if kind == "long" else np.float64)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total
