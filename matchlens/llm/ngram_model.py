"""Scoring texts with a bigram language model that is spread over the cluster.

Tokens are sorted by their word over the cluster, so everything a task needs to know
about a word is in one place: how often it was seen, and after which words. A task
takes a bounded number of tokens at a time and keeps what it learns of their words as a
compact two-level trie: the words in order with Elias-Fano coded pointers to their
predecessors, and the predecessors in order with a quantised log probability. A token is
scored by a search among the predecessors of its word. With ``c`` for counts in the
training texts, ``p1`` for the smoothed word probability and a constant ``m``,

    p(word | before) = (c(before word) + m p1(word)) / (c(before) + m)

is one for all words together. Its denominator depends on one word only, so every
token adds it where its own word lives, and a document's score is a sum over
words. Words too frequent for one task are split by their predecessors, and pairs too frequent
for one task are scored where their texts are, from counts that every task knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .components import stored
from .words import blocks, mix, split_words

BACKOFF = 200.0
STEPS = 65535
TRIE_TOKENS = 1_000_000
# Words or pairs with a larger share of all tokens than one in this many are known to every task.
KNOWN_SHARE = 1_000_000
BLOCK_BYTES = 12 << 20
BEGIN, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC6A4A7935BD1E995)


class EliasFano:
    """A rising sequence of integers: low bits packed, high bits in unary, any entry readable by itself."""

    def __init__(self, values: np.ndarray) -> None:
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) + 1 if len(values) else 1
        self.width = max(0, (top // max(len(values), 1)).bit_length() - 1)
        high = np.zeros((top >> self.width) + len(values) + 1, bool)
        high[(values >> np.uint64(self.width)).astype(np.int64) + np.arange(len(values))] = True
        self.high = np.packbits(high, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        bits = (values[:, None] >> np.arange(self.width, dtype=np.uint64)) & np.uint64(1)
        self.low = np.packbits(bits.astype(bool).ravel(), bitorder="little")

    def get(self, at: np.ndarray) -> np.ndarray:
        """The entries at these places."""
        byte = np.searchsorted(self.before, at, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little"), axis=1)
        place = 8 * byte + (ones <= (at - self.before[byte])[:, None]).sum(1)
        value = (place - at) << self.width
        for bit in range(self.width):
            where = at * self.width + bit
            value |= ((self.low[where >> 3] >> (where & 7).astype(np.uint8)) & 1).astype(np.int64) << bit
        return value


class Trie:
    """Words, and for each word its predecessors with the logarithm of ``c(before word) + m p1(word)``."""

    def __init__(self, words: np.ndarray, chance: np.ndarray, pairs: np.ndarray, before: np.ndarray, counts: np.ndarray) -> None:
        """``pairs`` holds the word index of each predecessor entry; entries are ordered by it and ``before``."""
        self.words, self.backoff = words, np.log10(BACKOFF * chance)
        self.pointers = EliasFano(np.searchsorted(pairs, np.arange(len(words) + 1)))
        self.before = before
        exact = np.log10(counts + BACKOFF * chance[pairs])
        self.least = float(exact.min()) if len(exact) else 0.0
        self.step = (float(exact.max()) - self.least) / STEPS if len(exact) else 0.0
        self.codes = np.rint((exact - self.least) / (self.step or 1.0)).astype(np.uint16)

    def score(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The logarithm for each token, given its word index and predecessor."""
        edges = self.pointers.get(np.arange(len(self.words) + 1))
        low, stop = edges[word], edges[word + 1]
        high = stop.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            right = self.before[middle] < before[active]
            low[active[right]] = middle[right] + 1
            high[active[~right]] = middle[~right]
        value = self.backoff[word]
        hit = np.flatnonzero(low < stop)
        hit = hit[self.before[low[hit]] == before[hit]]
        value[hit] = self.least + self.step * self.codes[low[hit]]
        return value


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash, predecessor hash and text index of every token, the end of each text included."""
    words = split_words(column, lower=True)
    n = len(words.bounds) - 1
    at = words.bounds[1:] + np.arange(n)
    tokens = np.empty(len(words.hashes) + n, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[at] = False
    tokens[inner], tokens[at] = words.hashes, END
    before = np.concatenate([[BEGIN], tokens[:-1]]) if len(tokens) else tokens
    before[np.concatenate([[0], at[:-1] + 1])[:n]] = BEGIN
    return tokens, before, np.repeat(np.arange(n), words.counts + 1)


@dataclass
class Common:
    """Counts that every task knows: of all tokens, and of the words and pairs too frequent for one task."""

    total: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    splits: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))


def _find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _pair(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(word ^ mix(before))


def _learnt(block: pa.RecordBatch, text: np.ndarray) -> np.ndarray:
    return block.column("learn").to_numpy(zero_copy_only=False).astype(bool)[text]


def _count(batches: Iterator[pa.RecordBatch], ends: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, in all and in training texts; with ``ends``, each pair of two of these words.

    The beginning of a text counts as one of them.
    """
    for block in blocks(batches, "text", BLOCK_BYTES, 60_000):
        key, before, text = _tokens(block.column("text"))
        learn = _learnt(block, text)
        if ends is not None:
            inside = _find(key, ends)[1] & (_find(before, ends)[1] | (before == BEGIN))
            key, learn = _pair(key[inside], before[inside]), learn[inside]
        key, at, n = np.unique(key, return_inverse=True, return_counts=True)
        learnt = np.bincount(at, learn, len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), pa.array(learnt)], ["key", "n", "learnt"])


def _runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks whose row numbers follow each other, so that the first one tells them all."""
    for part in parts:
        cuts = np.flatnonzero(np.diff(part.column("row").to_numpy()) != 1) + 1
        for a, b in zip([0, *cuts], [*cuts, part.num_rows], strict=True):
            if b > a:
                yield part.slice(a, b - a)


# What is left of a token once it is sorted by its word.
TOKEN = np.dtype([("before", "<u4"), ("text", "<u2")])
# What a group of tokens adds to the texts of a block.
PART = np.dtype([("text", "<u2"), ("tokens", "<u4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f4")])
# ``word`` is null where it equals ``key``.
_SORTED = "key long, word long, block long, learnt int, tokens binary, sums binary"


def _packed(parts: np.ndarray) -> bytes:
    """The first bytes of all parts, then the second ones and so on: most are zeros of small counts, which compress well."""
    return parts.view(np.uint8).reshape(-1, PART.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(PART.itemsize, -1).T.tobytes(), PART)


def _parts(text: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums for each distinct ``text`` number, and these numbers."""
    distinct, at, n = np.unique(text, return_inverse=True, return_counts=True)
    parts = np.empty(len(distinct), PART)
    parts["text"], parts["tokens"] = distinct & 0xFFFF, n
    for name, value in (("known", known), ("base", base), ("score", score)):
        parts[name] = np.bincount(at, value, len(distinct))
    return parts, distinct


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as one binary for each stretch that begins at one of ``cuts``."""
    offsets = (np.append(cuts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values in all binaries of a column, and how many each holds."""
    values = np.frombuffer(b"".join(column.to_pylist()), kind)
    return values, pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize


def _by_word(batches: Iterator[pa.RecordBatch], common: Common) -> Iterator[pa.RecordBatch]:
    """The tokens of every block by word: their predecessors and texts, those to learn from first."""
    names = [c.split()[0] for c in _SORTED.split(", ")]
    for block in _runs(blocks(batches, "text", BLOCK_BYTES, 60_000)):
        word, before, text = _tokens(block.column("text"))
        learn, pair, first = _learnt(block, text), _pair(word, before), block.column("row")[0].as_py()
        at, ready = _find(pair, common.pairs)
        if ready.any():
            counts = common.word_counts[_find(word[ready], common.words)[0]]
            chance = common.chance(counts)
            score = np.log10(common.pair_counts[at[ready]] + BACKOFF * chance) - np.log10(counts + BACKOFF)
            sums = _parts(text[ready], counts > 0, np.log10(chance), score)[0]
            row = (int(mix(np.array([first], np.uint64)).view(np.int64)[0]), None, first, 0, b"", _packed(sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.int64()] * 3 + [pa.int32()] + [pa.binary()] * 2, strict=True)], names
            )
        word, before, text, learn = (x[~ready] for x in (word, before, text, learn))
        key, (at, frequent) = word.copy(), _find(word, common.words)
        split = mix(before[frequent]) % common.splits[at[frequent]]
        key[frequent] = mix(word[frequent] ^ mix(split + np.uint64(1)))
        key = key.view(np.int64)
        order = np.lexsort((~learn, key))
        key, word, before, text, learn = (x[order] for x in (key, word, before, text, learn))
        tokens = np.empty(len(key), TOKEN)
        tokens["before"], tokens["text"] = mix(before) >> np.uint64(32), text
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(cuts):
            n = len(cuts)
            yield pa.RecordBatch.from_arrays([
                pa.array(key[cuts]), pa.array(word[cuts].view(np.int64), mask=~frequent[order][cuts]), pa.array(np.full(n, first, np.int64)),
                pa.array(np.add.reduceat(learn.astype(np.int32), cuts), pa.int32()),
                _cut(tokens, cuts), pa.nulls(n, pa.binary()),
            ], names)


def _whole_words(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``tokens`` tokens that end where a key ends."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("tokens"))).as_py() // TOKEN.itemsize
        if size >= tokens:
            rows = pa.Table.from_batches(held)
            key = rows["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            if last:
                yield rows.slice(0, last)
                held = rows.slice(last).to_batches()
                size = sum(pc.sum(pc.binary_length(b.column("tokens"))).as_py() for b in held) // TOKEN.itemsize
    if held:
        yield pa.Table.from_batches(held)


def _score_words(batches: Iterator[pa.RecordBatch], common: Common, tokens: int) -> Iterator[pa.RecordBatch]:
    for rows in _whole_words(batches, tokens):
        ready = pc.is_valid(rows["sums"])
        yield from rows.filter(ready).select(["block", "sums"]).to_batches()
        rows = rows.filter(pc.invert(ready))
        if not rows.num_rows:
            continue
        key = rows["key"].to_numpy()
        new = np.append(True, key[1:] != key[:-1])
        words = pc.coalesce(rows["word"], rows["key"]).to_numpy()[new].view(np.uint64)
        found, sizes = _joined(rows["tokens"], TOKEN)
        before, text = found["before"].copy(), found["text"].astype(np.int64)
        word = np.repeat(np.cumsum(new) - 1, sizes)
        learn = np.arange(len(text)) < np.repeat(np.cumsum(sizes) - sizes + rows["learnt"].to_numpy(), sizes)
        counts = np.bincount(word[learn], minlength=len(words))
        at, frequent = _find(words, common.words)
        counts[frequent] = common.word_counts[at[frequent]]
        chance = common.chance(counts)
        pairs, seen = np.unique((word[learn].astype(np.uint64) << np.uint64(32)) | before[learn], return_counts=True)
        trie = Trie(words, chance, (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32), seen)
        score = trie.score(word, before) - np.log10(counts + BACKOFF)[word]
        owners, owner = np.unique(rows["block"].to_numpy(), return_inverse=True)
        parts, distinct = _parts((np.repeat(owner, sizes) << 16) | text, counts[word] > 0, np.log10(chance)[word], score)
        cuts = np.searchsorted(distinct >> 16, np.arange(1, len(owners)))
        sums = [_packed(p) for p in np.split(parts, cuts)]
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(sums, pa.binary())], ["block", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    parts = np.concatenate([_unpacked(data) for data in table["sums"].to_pylist()])
    tokens, known, base, score = (np.bincount(parts["text"], parts[name]) for name in PART.names[1:])
    rows = table["block"][0].as_py() + np.arange(len(tokens))
    tokens, known = (np.rint(n).astype(np.int64) for n in (tokens, known))
    return pa.table({"row": rows, "n_tokens": tokens, "n_known": known, "base_score": base, "score": score})


def score_texts(docs: DataFrame, learn: str, trie_tokens: int = TRIE_TOKENS) -> DataFrame:
    """Log10 probability of every text under a bigram model of the texts that satisfy ``learn``.

    ``docs`` needs ``doc_id`` and ``text``; ``learn`` is an SQL condition on its columns. Words
    are compared without regard to the case of A-Z, and a text ends with an end token;
    a null text is that token alone. Returns per row ``doc_id``, ``held_out`` (not learnt
    from), ``n_tokens``, ``n_known`` (tokens whose word was learnt), ``train_tokens``,
    ``base_score`` (the sum over words alone) and ``score``. If nothing is learnt from, all
    words are equally likely. An empty table gives an empty result. A task holds about
    ``trie_tokens`` tokens at a time; the scores don't depend on it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
    )
    numbered = stored(slim.withColumn("row", F.monotonically_increasing_id()), "numbered")

    def counted(ends: np.ndarray | None) -> DataFrame:
        each = numbered.select("text", "learn").mapInArrow(partial(_count, ends=ends), "key long, n long, learnt long")
        return each.groupBy("key").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))

    def frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = counts.filter(F.col("n") > limit).toArrow()
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], rows["learnt"].to_numpy()[order], rows["n"].to_numpy()[order].astype(np.uint64) // np.uint64(limit) + np.uint64(1)

    counts = stored(counted(None), "words")
    totals = counts.agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"), F.count_if(F.col("learnt") > 0).alias("distinct"))
    facts = totals.first()
    limit = max(trie_tokens // 4, (facts["n"] or 0) // KNOWN_SHARE)
    words = frequent(counts)
    pairs = frequent(counted(words[0])) if len(words[0]) else words
    common = Common(facts["learnt"] or 0, facts["distinct"], *words, *pairs[:2])

    tokens = numbered.select("row", "text", "learn").mapInArrow(partial(_by_word, common=common), _SORTED)
    parts = tokens.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_score_words, common=common, tokens=trie_tokens), "block long, sums binary"
    )
    found = parts.groupBy("block").applyInArrow(
        _add_up, "row long, n_tokens long, n_known long, base_score double, score double"
    )
    return numbered.select("row", "doc_id", (~F.col("learn")).alias("held_out")).join(found, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(common.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all stored documents, learnt from the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents", spark))
    return score_texts(docs, "crc32(cast(cast(doc_id AS string) AS binary)) % 5 <> 1")
