"""Replay blobs: tell the codec from the content's magic bytes and decompress on executors.

The codec is decided by a JVM expression over the first bytes (never by the file
name). Decompression is the one step that needs Python: ``mapInArrow`` hands each
task Arrow batches of (path, codec, content) and calls the standard ``bz2`` and
``zstandard`` decoders, streaming one blob at a time so a task holds at most one
compressed and one decompressed replay in memory.
"""

from __future__ import annotations

import bz2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import ship_package
from .discovery import landed_replays

# Replays per Arrow batch handed to a Python worker while decompressing: one
# compressed and one decompressed replay of 100-200 MB each fit a task easily.
REPLAYS_PER_BATCH = "2"
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

BZIP2_MAGIC = "425A68"
ZSTD_MAGIC = "28B52FFD"


def magic_hex(content: Column) -> Column:
    """The first four bytes (fewer when shorter, '' when empty) as upper-case hex."""
    return F.upper(F.hex(F.substring(content, 1, 4)))


def codec_of(content: Column) -> Column:
    """'bzip2' for 42 5A 68, 'zstd' for 28 B5 2F FD, else null."""
    head = magic_hex(content)
    return F.when(head.startswith(BZIP2_MAGIC), F.lit("bzip2")).when(head.startswith(ZSTD_MAGIC), F.lit("zstd"))


def detect_compression(replay_files: DataFrame) -> DataFrame:
    """Each landed replay's codec from its first bytes."""
    r = landed_replays(replay_files.select("path", "content"))
    return r.select(
        "path", "match_id", magic_hex(F.col("content")).alias("magic_hex"),
        codec_of(F.col("content")).alias("codec"), codec_of(F.col("content")).isNotNull().alias("ok"),
    )


def _decompress_one(codec: str | None, data: bytes | None, head: str) -> tuple[bytes | None, str | None]:
    if codec is None:
        return None, f"unknown compression format (first bytes {head or 'none'})"
    if not data:
        return None, "empty input file"
    try:
        if codec == "bzip2":
            out = bz2.decompress(data)
        else:
            import zstandard

            chunks = []
            while data:
                frame = zstandard.ZstdDecompressor().decompressobj()
                chunks.append(frame.decompress(data))
                if not frame.eof:
                    return None, "zstd decompression failed: the file ends inside a frame"
                data = frame.unused_data
            out = b"".join(chunks)
    except Exception as exc:
        return None, f"{codec} decompression failed: {type(exc).__name__}: {exc}"
    if not out:
        return None, "decompressed output is empty"
    return out, None


_OUT_SCHEMA = pa.schema([
    ("path", pa.string()), ("match_id", pa.int64()), ("codec", pa.string()), ("ok", pa.bool_()),
    ("n_bytes", pa.int64()), ("content", pa.binary()), ("error", pa.string()),
])


def _decompress_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            out, err = _decompress_one(cols["codec"][i], cols["content"][i], cols["magic_hex"][i])
            yield pa.RecordBatch.from_pylist(
                [{
                    "path": cols["path"][i], "match_id": cols["match_id"][i], "codec": cols["codec"][i],
                    "ok": err is None, "n_bytes": None if out is None else len(out), "content": out, "error": err,
                }],
                schema=_OUT_SCHEMA,
            )


def decompress_replays(replay_files: DataFrame) -> DataFrame:
    """One row per landed replay: codec, ok, decompressed content and size, or an error message."""
    ship_package(replay_files.sparkSession)
    r = landed_replays(replay_files.select("path", "content"))
    prepared = r.select(
        "path", "match_id", codec_of(F.col("content")).alias("codec"),
        magic_hex(F.col("content")).alias("magic_hex"), "content",
    )
    return prepared.mapInArrow(_decompress_batches, schemas.DECOMPRESSED)


def staged_replays(decompressed: DataFrame) -> DataFrame:
    """The successful rows as staged replays ``staging/replays/<id>.dem``; failures publish nothing."""
    ok = decompressed.filter(F.col("ok"))
    return ok.select(
        "match_id",
        F.concat(F.lit("staging/replays/"), F.col("match_id").cast("string"), F.lit(".dem")).alias("path"),
        F.col("path").alias("source_path"), "n_bytes", "content",
    )


# SQL over the stored tables (views named after them) stating what codec
# detection returns; the tests compare the operator with it in DuckDB.

DETECT_COMPRESSION_SQL = r"""
SELECT path, TRY_CAST(regexp_extract(path, '(\d+)\.dem\.bz2$', 1) AS BIGINT) AS match_id,
       left(hex(content), 8) AS magic_hex,
       CASE WHEN starts_with(hex(content), '425A68') THEN 'bzip2'
            WHEN starts_with(hex(content), '28B52FFD') THEN 'zstd' END AS codec,
       starts_with(hex(content), '425A68') OR starts_with(hex(content), '28B52FFD') AS ok
FROM replay_files WHERE ends_with(path, '.dem.bz2')
"""
