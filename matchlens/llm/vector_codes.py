"""Compressing vectors to a few bytes: one codebook entry for each of several consecutive parts.

The codebooks are learnt on the distinct parts, each with the number of vectors that
have it. In lexicographic order these parts are the leaves of a trie, in the order in
which a depth-first walk meets them. The squared distances to all entries add up from
dimension to dimension, so parts that begin alike share the sums of their common
beginning, and every leaf takes the nearest entry. All numbers are integers, so the
result does not depend on how the data are partitioned.
"""

from __future__ import annotations

import hashlib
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

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` (the first of equally near ones) for every row of ``parts``, and its squared distance.

    A trie node is a distinct beginning of the parts; its distances are those of the
    node above plus one dimension.
    """
    order = np.lexsort(parts.T[::-1])
    leaves = parts[order]
    begins = np.ones(leaves.shape, bool)
    begins[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
    distance, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(leaves), np.int64)
    for depth in range(leaves.shape[1]):
        first = np.flatnonzero(begins[:, depth])
        distance = distance[node[first]] + (leaves[first, depth, None] - entries[None, :, depth]) ** 2
        node = np.cumsum(begins[:, depth]) - 1
    best = distance.argmin(1)
    found, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    found[order], error[order] = best[node], distance[np.arange(len(best)), best][node]
    return found, error


def _part_sums(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> np.ndarray:
    """Per entry of all codebooks the number of parts nearest to it and their sum, flat."""
    n, width = len(codebooks[0]), max(book.shape[1] for book in codebooks)
    total = np.zeros((len(codebooks), n, width + 1), np.int64)
    for batch in batches:
        position, times = batch.column("position").to_numpy(), batch.column("times").to_numpy()
        for p in np.unique(position).tolist():
            mine = pa.array(np.flatnonzero(position == p))
            parts, weight = matrix(batch.column("part").take(mine)), times[mine.to_numpy()]
            found, _ = nearest_entries(parts, codebooks[p])
            np.add.at(total[p, :, 0], found, weight)
            np.add.at(total[p, :, 1 : parts.shape[1] + 1], found, parts * weight[:, None])
    return total.ravel()


def _encode(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    cuts = np.cumsum([book.shape[1] for book in codebooks])[:-1]
    for batch in batches:
        if batch.num_rows:
            parts = np.split(matrix(batch.column("x")), cuts, axis=1)
            found, error = zip(*map(nearest_entries, parts, codebooks), strict=True)
            codes = np.stack(found, axis=1).astype(np.uint8)
            yield batch.drop_columns(["x"]).append_column("code", pa.array([c.tobytes() for c in codes])).append_column(
                "error", pa.array(np.sum(error, axis=0))
            )


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One integer codebook per part position for the whole-number vectors ``x`` of ``vectors``.

    The vectors with the smallest ``vec_id`` are the first entries (ties by ``x``; fewer
    vectors give fewer entries). Each round moves an entry to the mean of its nearest parts,
    rounded down; an entry without parts stays. A length that ``parts`` does not divide gives
    the first parts one dimension more. No vectors give no codebooks.
    """
    first = vectors.select("vec_id", "x").orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    if not first:
        return []
    codebooks = np.array_split(np.array([r["x"] for r in first], np.int64), parts, axis=1)
    ends = np.cumsum([book.shape[1] for book in codebooks]).tolist()
    slices = [F.slice("x", end - book.shape[1] + 1, book.shape[1]) for book, end in zip(codebooks, ends, strict=True)]
    distinct = vectors.select(F.posexplode(F.array(*slices)).alias("position", "part")).groupBy("position", "part")
    ordered = distinct.agg(F.count(F.lit(1)).alias("times")).repartitionByRange("position", "part")
    trie = stored(ordered.sortWithinPartitions("position", "part"), "parts")
    width = max(book.shape[1] for book in codebooks)
    for _ in range(rounds):
        shape = (parts, len(first), width + 1)
        sums = summed(trie, partial(_part_sums, codebooks=codebooks), int(np.prod(shape)), "long").reshape(shape)
        moved = sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1)
        codebooks = [
            np.where(total[:, :1] > 0, mean[:, : book.shape[1]], book)
            for book, total, mean in zip(codebooks, sums, moved, strict=True)
        ]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` (the squared distance from the coded vector)."""
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "x")
    return kept.mapInArrow(partial(_encode, codebooks=codebooks), "vec_id long, label long, code binary, error long")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all stored embeddings, with the error summed per label and a digest of the codebooks.

    Vectors that are null or hold a null or non-finite entry take no part. Rows with the
    same ``vec_id`` each keep their row. An empty table gives an empty result.
    """
    ship_package(spark)
    vectors = usable_vectors(spark.read.parquet(table_path(folder, "embeddings", spark)), SCALE)
    codebooks = learn_codebooks(vectors)
    numbers = ",".join(str(v) for book in codebooks for v in book.ravel().tolist())
    coded = stored(encode_vectors(vectors, codebooks), "codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
