"""Packing documents into token sequences of a fixed length.

A document is encoded once and cut into full sequences and a remainder. The
remainders are a cutting-stock problem: how to fill sequences with pieces of
known lengths. Only their length histogram, at most 256 classes, is needed to
find good patterns; the plan then tells the n-th piece of each class its place.
Pieces get that rank within small groups of a class plus the group's offset, so a
length that many documents share is spread over tasks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .components import stored
from .cutting_stock import cutting_patterns

VOCABULARY = "word_bpe_49k.json"
SEQUENCE = 4096
CLASS_WIDTH = 16
END = 2
GROUPS = 64
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
SIGNS = ".,;:!?*#$%&|<>()-"
#: Letters that are one character in lower case too.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įĴ-ň]+")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as the next one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


class WordEncoder:
    """Token ids of whole texts for a vocabulary that never joins characters across a blank or line break.

    Words are encoded once and remembered, up to ``CACHED_WORDS`` of them.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            try:
                yield b"".join(map(self.known.__getitem__, words))
            except KeyError:
                found = self._encode_words({w for w in words if w not in self.known})
                self.known |= found
                yield b"".join(map(self.known.__getitem__, words))
                for w in found:
                    if len(w) > CACHED_LENGTH:
                        del self.known[w]
                if len(self.known) > CACHED_WORDS:
                    self.known = {"": b""}

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words. Plain Latin letters need no normalising or splitting and go straight to the model.

        The vocabulary never joins letters with the signs after them, apostrophes aside.
        """
        found, others, tokenize = {}, [], self.tokenizer.model.tokenize
        for word in words:
            letters = word.rstrip(SIGNS)
            if letters.isalpha() and len(word) <= CACHED_LENGTH and (letters.isascii() or _LATIN.fullmatch(letters)):
                low = letters.lower()
                ids = found.get(low) or self.known.get(low)
                if ids is None:
                    plain = low if letters.isascii() else low.encode().decode("latin-1").translate(_BYTE_LETTERS)
                    coded = [token.id for token in tokenize(plain)]
                    found[low] = ids = struct.pack(f"<{len(coded)}I", *coded)
                found[word] = ids + self._signs(word[len(letters) :]) if letters != word else ids
            else:
                others.append(word)
        if others:
            coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            found |= {w: np.array(c.ids, "<u4").tobytes() for w, c in zip(others, coded, strict=True)}
        return found

    def _signs(self, signs: str) -> bytes:
        if signs not in self.known:
            self.known[signs] = np.array(self.tokenizer.encode(signs, add_special_tokens=False).ids, "<u4").tobytes()
        return self.known[signs]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path).encode, np.array([END], "<u4").tobytes()
    names = [c.split()[0] for c in _PIECE.split(", ")]
    for batch in batches:
        rows = []
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
            ids += end
            total = len(ids) // 4
            for start in range(0, total, SEQUENCE):
                part = ids[4 * start : 4 * (start + SEQUENCE)]
                rows.append((doc, start, len(part) // 4, zlib.crc32(part), total, part if with_ids else None))
        kinds = [pa.int64()] * 5 + [pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


class Plan:
    """Where the n-th piece of a size class goes."""

    def __init__(self, classes: np.ndarray, demand: np.ndarray) -> None:
        patterns, times = cutting_patterns(classes, demand, SEQUENCE // CLASS_WIDTH)
        base = np.cumsum(times) - times
        self.places = {}
        for i, size in enumerate(classes.tolist()):
            used = np.flatnonzero(patterns[:, i]) if len(patterns) else np.zeros(0, int)
            each = patterns[used, i]
            slots = np.cumsum(each * times[used])
            before = patterns[used, i + 1 :].sum(1)
            self.places[size] = (slots, slots - each * times[used], each, base[used], before)

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and order in it of the pieces with these classes and ranks (from 0)."""
        sequence, order = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for one in np.unique(size).tolist():
            at = np.flatnonzero(size == one)
            slots, first, each, base, before = self.places[one]
            j = np.searchsorted(slots, rank[at], "right")
            step = rank[at] - first[j]
            sequence[at], order[at] = base[j] + step // each[j], before[j] + step % each[j]
        return sequence, order


def _placed(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence, order = plan.place(batch.column("size").to_numpy(), batch.column("rank").to_numpy())
        yield batch.drop_columns(["size", "rank"]).append_column("sequence_id", pa.array(sequence)).append_column("place", pa.array(order))


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``; others ignored) as pieces of 4096-token sequences.

    ``vocabulary`` is the path of a tokenizer file on every machine. A document is its
    ids and an end id; a null or empty text is the end id alone. Returns per piece
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``,
    and with ``with_ids`` the token ids (``ids``, little-endian unsigned 32-bit). Pieces of
    a sequence follow each other without gaps. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = slim.mapInArrow(partial(_pieces, path=vocabulary, with_ids=with_ids), _PIECE)
    pieces = stored(
        pieces.withColumn("size", F.ceil(F.col("length") / CLASS_WIDTH).cast("long")).withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(GROUPS))
        ),
        "pieces",
    )
    counts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n")).orderBy("size", "part").collect()
    size, part, n = np.array([(r["size"], r["part"], r["n"]) for r in counts], np.int64).reshape(-1, 3).T
    classes = np.unique(size)
    plan = Plan(classes, np.bincount(np.searchsorted(classes, size), n, len(classes)).astype(np.int64))
    before = np.cumsum(n) - n
    before -= before[np.searchsorted(size, size, "left")] if len(size) else 0
    offsets = spark.createDataFrame(
        list(zip(size.tolist(), part.tolist(), before.tolist(), strict=True)), "size long, part long, before long"
    )
    w = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(w) - 1)
        .join(F.broadcast(offsets), ["size", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )
    schema = f"{_PIECE}, sequence_id long, place long"
    names = [c.split()[0] for c in _PIECE.split(", ")]
    placed = ranked.select(*names, "size", "rank").mapInArrow(partial(_placed, plan=plan), schema)
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    packed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("long")))
    return packed.select(*names[:5], "sequence_id", "offset", *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every stored document lies in the packed sequences; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(spark.read.parquet(table_path(folder, "documents", spark)), path, with_ids=False)
