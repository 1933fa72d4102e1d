"""Token counts per section: whole documents are encoded once, tokens are then attributed by position.

Encoding each section by itself would give other tokens at its edges than the
document really has. So a document is encoded as a whole and every token's byte
span is joined with the spans of the sections (here: lines, each with its line
break). A token that lies in several sections counts for the one that holds most
of its bytes, the earlier one if two hold the same.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space in a row that the pattern is not run over, as it would go too deep.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the number of bytes of each token id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text. The last blank of a very long run belongs to what follows, the others are one piece."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.append(encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        ids.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def attribute(sizes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section and the number of tokens that cross a border.

    ``sizes`` are the tokens' lengths in order; section ``i`` covers ``bounds[i]:bounds[i + 1]``.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    low = np.searchsorted(bounds, starts, "right") - 1
    high = np.searchsorted(bounds, ends, "left") - 1
    crossing = np.flatnonzero(high > low)
    counts = np.bincount(low[high <= low], minlength=len(bounds) - 1)
    if len(crossing):
        spread = high[crossing] - low[crossing] + 1
        token = np.repeat(crossing, spread)
        section = np.arange(len(token)) - np.repeat(np.cumsum(spread) - spread, spread) + low[token]
        held = np.minimum(ends[token], bounds[section + 1]) - np.maximum(starts[token], bounds[section])
        order = np.lexsort((section, -held, token))
        chosen = order[np.append(True, token[order][1:] != token[order][:-1])]
        counts = counts + np.bincount(section[chosen], minlength=len(counts))
    return counts, len(crossing)


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoding, sizes = _encoding(path)
    for batch in batches:
        totals, crossings, sections = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            raw = np.frombuffer(text.encode(), np.uint8)
            bounds = np.unique(np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]]))
            if len(raw):
                ids = token_ids(encoding, text)
                counts, crossing = attribute(sizes[ids], bounds)
            else:
                ids, counts, crossing = [], np.zeros(0, np.int64), 0
            totals.append(len(ids))
            crossings.append(crossing)
            sections.append(counts)
        columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), pa.array(sections, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_crossing", "line_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every row of ``docs`` (``doc_id``, ``text``; others ignored), in total and per line.

    ``vocabulary`` is the path of a rank file on every machine. Returns ``doc_id``,
    ``n_tokens``, ``n_crossing`` (tokens that lie in several lines) and ``line_tokens``,
    whose sum is ``n_tokens``. A text without bytes, or null, has no lines and 0 tokens.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(
        partial(_count, path=vocabulary), "doc_id long, n_tokens long, n_crossing long, line_tokens array<long>"
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every stored document by line; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(table_path(folder, "documents", spark)), path)
