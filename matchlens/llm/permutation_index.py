"""Nearest neighbours with a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by the order
in which it sees them, nearest first, and posted with its rank in each pivot's
inverted list. Vectors that see the pivots in nearly the same order are close, so
a query adds up its rank differences (the footrule distance) list by list and
compares only the best part of each block exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .components import stored

PIVOTS = 256
BLOCK = 8192
QUERY_BLOCK = 1024
RERANKED_SHARE = 0.08
RERANKED_LEAST = 128


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank of every pivot for every vector, one row per pivot: the inverted lists of a block."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    order = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return np.ascontiguousarray(ranks.T)


def _packed(table: pa.Table) -> tuple[bytes, bytes]:
    order = np.argsort(ids := table["id"].to_numpy(), kind="stable")
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids[order].astype("<i8").tobytes(), flat.reshape(len(ids), -1)[order].astype("<f8").tobytes()


def _query_block(table: pa.Table) -> pa.Table:
    ids, vectors = _packed(table)
    return pa.table({"block": table["block"][:1], "query_ids": pa.array([ids]), "queries": pa.array([vectors])})


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            ids, vectors = _packed(pa.Table.from_batches([batch.slice(at, BLOCK)]))
            yield pa.RecordBatch.from_pydict({"ids": [ids], "vectors": [vectors]})


def nearest_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """The ``k`` nearest vectors of a block for each query, as ``(query, vector, cosine)``."""
    lists, wanted = _ranks(vectors, pivots), _ranks(queries, pivots)
    length, found = np.sqrt((vectors * vectors).sum(1)), []
    n = min(len(ids), max(RERANKED_LEAST, k + 1, int(len(ids) * RERANKED_SHARE)))
    for i, (query, own) in enumerate(zip(queries, query_ids.tolist(), strict=True)):
        distance = np.zeros(len(ids), np.int32)
        for ranks, rank in zip(lists, wanted[:, i], strict=True):
            distance += np.abs(ranks - rank)
        near = np.arange(len(ids)) if n == len(ids) else np.argsort(distance, kind="stable")[:n]
        near = near[ids[near] != own]
        score = (vectors[near] * query).sum(1) / (length[near] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[near], -score))[:k]
        found += [(own, int(ids[j]), float(s)) for j, s in zip(near[best], score[best], strict=True)]
    return found


def _search(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    kinds, names = (pa.int64(), pa.int64(), pa.float64()), ["query_id", "vec_id", "score"]
    for batch in batches:
        for row in batch.to_pylist():
            ids, queries = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
            shape = (-1, pivots.shape[1])
            vectors, wanted = (np.frombuffer(row[c], "<f8").reshape(shape) for c in ("vectors", "queries"))
            found = nearest_in_block(wanted, queries, vectors, ids, pivots, k)
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar vectors (cosine) of every query, found with a permutation index.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored. Queries are
    its rows that satisfy the SQL condition ``is_query``; a query is never its own
    neighbour. The pivots are up to ``PIVOTS`` of the vectors, every vector is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Vectors that are null, zero or hold a null or non-finite number take no
    part, nor do those of another length than most. Rows with the same ``vec_id`` count
    once, with their best score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = vectors.filter("vec_id IS NOT NULL").filter(finite & F.exists(numbers, lambda v: v != 0))
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), numbers.alias("vector"), F.expr(is_query).alias("query"))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("vector") == common["n"])
    sample = usable.select("vector").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r.vector for r in sample]), axis=0)
    pivots /= np.linalg.norm(pivots, axis=1)[:, None]

    queries = usable.filter("query")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = queries.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector")
    packed = packed.groupBy("block").applyInArrow(_query_block, "block long, query_ids binary, queries binary")
    index = stored(usable.select("id", "vector").mapInArrow(_index_blocks, "ids binary, vectors binary"), "index")
    each = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, "block")
    found = each.select("ids", "vectors", "query_ids", "queries").mapInArrow(
        partial(_search, pivots=pivots, k=k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest stored embeddings of every embedding whose id is divisible by 50."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings", spark)), "vec_id % 50 = 0")
