"""Token ids in binary files, found by document key in constant time.

A store is a folder of

- ``ids-*.u2`` or ``ids-*.u4``: the token ids of all documents as little-endian unsigned
  numbers of two bytes, or four if the vocabulary needs them, one document after the other in
  ascending ``doc_id`` order, a file for each range of ``doc_id``;
- ``shards``: a small table with the name of each file and the number of ids before it;
- ``index``: a minimal perfect hash function for each bucket of keys. It gives every key
  a slot of its own, in which the place of its ids is stored with a fingerprint of the key, so a
  lookup reads one slot, and a key that the store doesn't hold is told from one it does.

A file gets a new name each time a task is tried, and ``shards`` names only those of tasks
that succeeded, so lost and repeated tasks do no harm.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from ..sources.tables import table_path
from .packing import VOCABULARY, encoder
from .words import mix

END = 2
BUCKET_KEYS = 50_000
ROOM = 1.5
BUFFER = 4 << 20
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("start", "<u8"), ("length", "<u8")])

_ENTRY = "shard int, file string, doc_id long, copy long, start long, length long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class PerfectHash:
    """A minimal perfect hash function: every one of ``n`` keys gets its own number below ``n``.

    Keys are hashed to the places of a bit array; those alone in their place are done, the
    others go on to the next, smaller array. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` has two 64-bit hashes in each row; no row may occur twice."""
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), int(ROOM * len(keys)) + 1)
            alone = np.bincount(place, minlength=int(ROOM * len(keys)) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for keys not built in, any number or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for i, (level, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            place = self._place(keys[left], i, len(level))
            hit = level[place]
            found[left[hit]] = self.before[i] + rank[place[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> bytes:
        """Number of levels, their sizes, then their bits."""
        head = np.array([len(self.levels), *map(len, self.levels)], "<u8").tobytes()
        return head + b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<u8", 1)[0])
        levels, at = [], 8 * (n + 1)
        for size in np.frombuffer(data, "<u8", n, 8).tolist():
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels)


def _keys(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in ("one", "two")], axis=1).view(np.uint64)


def _write_ids(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Writes the ids of one partition to a file of its own and tells where each document lies in it."""
    store, path = _open(folder)
    code = encoder(vocabulary)
    width = 2 if code.tokenizer.get_vocab_size() <= 1 << 16 else 4
    name, end = f"ids-{uuid.uuid4().hex}.u{width}", np.array([END], "<u4").tobytes()
    at, last, copy = 0, (), 0
    with store.open_output_stream(f"{path}/{name}", buffer_size=BUFFER) as out:
        for batch in batches:
            rows = []
            texts = batch.column("text").fill_null("").to_pylist()
            for doc, ids in zip(batch.column("doc_id").to_pylist(), code.encode(texts), strict=True):
                out.write(np.frombuffer(ids + end, "<u4").astype(f"<u{width}"))
                last, copy = (doc,), copy + 1 if last == (doc,) else 0
                rows.append((doc, copy, at, len(ids) // 4 + 1))
                at += len(ids) // 4 + 1
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                shard = [batch.column("shard"), pa.array([name] * len(rows))]
                yield pa.RecordBatch.from_arrays([*shard, *columns], [c.split()[0] for c in _ENTRY.split(", ")])


def _index_bucket(table: pa.Table) -> pa.Table:
    keys = _keys(table)
    function = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT)
    at = function.slots(keys)
    slots["fingerprint"][at] = mix(keys[:, 1]) >> np.uint64(32)
    for name in ("shard", "start", "length"):
        slots[name][at] = table[name].to_numpy()
    return pa.table({"bucket": table["bucket"][:1], "function": [function.to_bytes()], "slots": [slots.tobytes()]})


def _find(wanted: pa.Table, index: pa.Table) -> pa.Table:
    names = ("shard", "start", "length")
    if not (len(wanted) and len(index)):
        wanted, found = wanted[:0], np.zeros(0, SLOT)
    else:
        keys, slots = _keys(wanted), np.frombuffer(index["slots"][0].as_py(), SLOT)
        at = PerfectHash.from_bytes(index["function"][0].as_py()).slots(keys)
        held = (at >= 0) & (slots["fingerprint"][at] == mix(keys[:, 1]) >> np.uint64(32))
        wanted, found = wanted.filter(pa.array(held)), slots[at[held]]
    columns = {c: wanted[c].cast(pa.int64()) for c in ("doc_id", "copy")}
    return pa.table(columns | {c: found[c].astype(np.int64) for c in names})


def _read_ids(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = _open(folder)
    name, file, width = None, None, 0
    for batch in batches:
        ids = []
        for wanted, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length")), strict=True):
            if wanted != name:
                name, file = wanted, io.BufferedReader(store.open_input_file(f"{path}/{wanted}"), BUFFER)
                width = int(name[-1])
            file.seek(width * start)
            ids.append(np.frombuffer(file.read(width * length), f"<u{width}").astype("<u4").tobytes())
        before = pa.array(batch.column("before").to_numpy() + batch.column("start").to_numpy())
        crc = pa.array([zlib.crc32(x) for x in ids], pa.int64())
        columns = [*(batch.column(c) for c in ("doc_id", "copy")), before, batch.column("length"), crc, pa.array(ids, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "start", "n_tokens", "ids_crc32", "ids"])


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """``keys`` with two hashes of each key and its bucket; a missing ``doc_id`` is a key like any other."""

    def of(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", "copy")

    return keys.withColumns({"one": of(1), "two": of(2), "bucket": F.pmod(of(3), F.lit(buckets))})


def write_tokens(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Writes the token ids of every row of ``docs`` (``doc_id``, ``text``; others ignored) as a store below ``folder``.

    ``folder`` is new and can be reached from every machine; ``vocabulary`` is the path of a
    tokenizer file on every machine. Each document ends with an end id; a null or
    empty text is that id alone. Returns the keys of the store, ``doc_id`` and ``copy``:
    rows with the same ``doc_id`` are copies 0, 1, 2 and so on. Rows without a ``doc_id``
    come first and are copies of each other. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", "tie", "row"]
    keyed = slim.withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    _open(folder)[0].create_dir(_open(folder)[1])
    written = ranges.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(
        partial(_write_ids, folder=folder, vocabulary=vocabulary), _ENTRY
    )
    written.write.parquet(f"{folder}/entries")
    entries = spark.read.schema(_ENTRY).parquet(f"{folder}/entries")

    shards = entries.groupBy("shard", "file").agg(
        F.sum("length").alias("length"), F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "copy")).alias("first"), F.max(F.struct("doc_id", "copy")).alias("last")
    )
    rows, before, documents, last, copies = [], 0, 0, (), 0
    for r in shards.orderBy("shard").collect():
        # A doc_id that goes on from the shard before counts its copies on.
        copies = copies if last == (r["first"]["doc_id"],) else 0
        rows.append((r["shard"], r["file"], before, r["first"]["doc_id"], copies))
        before, documents = before + r["length"], documents + r["n"]
        copies = r["last"]["copy"] + 1 + (copies if r["first"]["doc_id"] == r["last"]["doc_id"] else 0)
        last = (r["last"]["doc_id"],)
    spark.createDataFrame(rows, "shard int, file string, before long, first long, copies long").coalesce(1).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    more = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.col("copies")).otherwise(0)
    entries = entries.drop("file").join(shards, "shard").withColumn("copy", F.col("copy") + more)
    index = _hashed(entries, max(1, documents // BUCKET_KEYS)).select("bucket", "one", "two", "shard", "start", "length")
    index.groupBy("bucket").applyInArrow(_index_bucket, "bucket long, function binary, slots binary").write.parquet(f"{folder}/index")
    return entries.select("doc_id", "copy")


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """The stored ids of ``keys`` (``doc_id``, ``copy``); keys that the store doesn't hold give no row, repeated ones one.

    Returns ``doc_id``, ``copy``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and ``ids`` (four bytes each). A fingerprint has 32 bits, so about one in four billion
    foreign keys is taken for a stored one.
    """
    spark = keys.sparkSession
    ship_package(spark)
    index = spark.read.schema("bucket long, function binary, slots binary").parquet(f"{folder}/index")
    buckets = index.agg(F.max("bucket")).first()[0]
    wanted = _hashed(keys.select("doc_id", "copy").distinct(), (buckets or 0) + 1)
    places = wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        _find, "doc_id long, copy long, shard long, start long, length long"
    )
    files = places.join(spark.read.parquet(f"{folder}/shards").select("shard", "file", "before"), "shard")
    ordered = files.repartitionByRange("shard", "start").sortWithinPartitions("shard", "start")
    return ordered.mapInArrow(
        partial(_read_ids, folder=folder), "doc_id long, copy long, start long, n_tokens long, ids_crc32 long, ids binary"
    )


def stored_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Writes the token ids of all stored documents to a new store and reads every document back by its key."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    store = scratch_path(spark, "tokens")
    keys = write_tokens(spark.read.parquet(table_path(folder, "documents", spark)), path, store)
    return read_tokens(keys, store).select("doc_id", "start", "n_tokens", "ids_crc32")
