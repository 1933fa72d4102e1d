"""Quality rules: a line-labelling model marks content and boilerplate; documents of mostly content stay.

Every line of a text is described by a few shares (capitals, symbols, digits,
repeated words and the like). A linear-chain conditional random field with the
two labels content and boilerplate scores whole line sequences, so a line is
judged with its neighbours, and Viterbi decoding gives the best labelling. The
share of words in content lines decides whether the document is kept, after two
plain rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .samples import labelled_texts
from .words import SET_BITS, SPACE, blocks, span_hashes, split_words, windows

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_PER_CLASS = 400
SAMPLE_MAX_CHARS = 20_000
DOCUMENTS_PER_SEQUENCE = 4

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?=/\\{}[]_~^")] = True
_POINT = np.ones(256, bool)
_POINT[128:192] = False

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


@dataclass
class LineModel:
    """Weights of the line features for the label content, and what staying with each label adds."""

    weights: np.ndarray
    stay: tuple[float, float]


@dataclass
class Lines:
    """Figures of a block of texts: per line ``features`` and ``words``, per text the counts of the plain rules."""

    first: np.ndarray
    features: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _summed(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])


def measure(column: pa.Array) -> Lines:
    """Line features and rule counts of every text of a string column."""
    words = split_words(column)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    lines_of = np.diff(np.searchsorted(breaks, offsets)) + 1
    first = np.concatenate([[0], np.cumsum(lines_of)])
    owner = np.repeat(np.arange(len(lines_of)), lines_of)
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts[first[:-1]] = offsets[:-1]

    n_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    hashes = span_hashes(data, starts, ends)
    keys = (owner.astype(np.uint64) << np.uint64(SET_BITS)) | (hashes >> np.uint64(64 - SET_BITS))
    worded = np.flatnonzero(n_words > 0)
    repeated = np.ones(len(worded), bool)
    repeated[np.unique(keys[worded], return_index=True)[1]] = False
    duplicate = np.zeros(len(ends), bool)
    duplicate[worded] = repeated

    found, at = windows(words, REPEAT_WINDOW)
    keys = (words.owner[at].astype(np.uint64) << np.uint64(SET_BITS)) | (found >> np.uint64(64 - SET_BITS))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[: len(words.hashes)] += np.bincount(at[again], minlength=len(words.hashes))
    cover += np.bincount(at[again] + REPEAT_WINDOW, minlength=len(cover)) * -1
    covered = _summed(np.cumsum(cover[:-1]) > 0)

    low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    chars = _summed(_POINT[data] & ~SPACE[data])
    size = np.maximum(chars[ends] - chars[starts], 1)
    symbols = _summed(_SYMBOL[data])

    def share(mask: np.ndarray) -> np.ndarray:
        total = _summed(mask[data])
        return (total[ends] - total[starts]) / size

    upper, symbol = share(_UPPER), (symbols[ends] - symbols[starts]) / size
    features = np.stack(
        [
            np.ones(len(ends)),
            upper,
            upper > 0.5,
            np.minimum(symbol * 5, 1),
            symbol > 0.03,
            share(_DIGIT),
            np.minimum(share(_MARK) * 5, 1),
            np.minimum(np.log1p(n_words) / 5, 1),
            np.minimum(size / np.maximum(n_words, 1) / 20, 1),
            duplicate,
            (covered[high] - covered[low]) / np.maximum(n_words, 1),
        ],
        axis=1,
    )
    return Lines(
        first,
        features,
        n_words,
        words.counts,
        np.diff(chars[offsets]),
        np.diff(symbols[offsets]),
        np.bincount(owner, duplicate, len(lines_of)).astype(np.int64),
        np.diff(covered[words.bounds]),
    )


def fit_line_model(texts: list[str], good: list[bool], steps: int = 150) -> LineModel | None:
    """Fit the field by its likelihood; a line's label is that of its document. One label only gives no model.

    Several documents follow one another in a training sequence, so that the
    weights for staying with a label also see changes.
    """
    if len(set(good)) < 2:
        return None
    order = np.random.default_rng(5).permutation(len(texts))
    lines = measure(pa.array([texts[i] for i in order], pa.string()))
    label = np.repeat(np.array(good)[order], np.diff(lines.first))
    cuts = lines.first[::DOCUMENTS_PER_SEQUENCE]
    cuts = cuts if cuts[-1] == lines.first[-1] else np.append(cuts, lines.first[-1])
    length = np.diff(cuts)
    step = np.arange(length.max())
    inside = step[:, None] < length
    where = np.where(inside, cuts[:-1] + step[:, None], 0)
    x, y = lines.features[where] * inside[..., None], label[where]
    theta = np.zeros(x.shape[2] + 2)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    both = inside[1:]
    for n in range(1, steps + 1):
        score, stay = x @ theta[:-2], theta[-2:]
        moves = np.array([[stay[0], 0.0], [0.0, stay[1]]])
        ahead = np.zeros((*score.shape, 2))
        back = np.zeros_like(ahead)
        ahead[0, :, 1] = score[0]
        for t in range(1, len(step)):
            new = np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1])
            new[:, 1] += score[t]
            ahead[t] = np.where(inside[t][:, None], new, ahead[t - 1])
        for t in range(len(step) - 2, -1, -1):
            then = back[t + 1] + np.stack([np.zeros_like(score[t]), score[t + 1]], 1)
            new = np.logaddexp(then[:, :1] + moves[:, 0], then[:, 1:] + moves[:, 1])
            back[t] = np.where(inside[t + 1][:, None], new, 0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        content = np.exp(ahead[..., 1] + back[..., 1] - total) * inside
        stays = [
            np.exp(ahead[:-1, :, k] + moves[k, k] + back[1:, :, k] + k * score[1:] - total) * both for k in (0, 1)
        ]
        seen = [(y[1:] == k) & (y[:-1] == k) & both for k in (0, 1)]
        slope = np.append(((y * inside - content)[..., None] * x).sum((0, 1)), [(seen[k] - stays[k]).sum() for k in (0, 1)])
        slope = slope / inside.sum() - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-9)
    return LineModel(theta[:-2], (float(theta[-2]), float(theta[-1])))


def decode(model: LineModel, lines: Lines) -> np.ndarray:
    """The most likely labelling (true: content) of the lines of every text, by Viterbi decoding."""
    score = lines.features @ model.weights
    length = np.diff(lines.first)
    order = np.argsort(-length, kind="stable")
    begin, length = lines.first[:-1][order], length[order]
    from_content = np.zeros((2, len(score)), bool)
    best = np.stack([np.zeros(len(order)), score[begin]])
    active = np.searchsorted(-length, -np.arange(length.max() if len(length) else 0), "left")
    for t in range(1, len(active)):
        n = active[t]
        at, (plain, content) = begin[:n] + t, best[:, :n]
        stay, leave = plain + model.stay[0], content + model.stay[1]
        from_content[0, at], from_content[1, at] = content > stay, leave >= plain
        best[:, :n] = np.maximum(stay, content), np.maximum(plain, leave) + score[at]
    label = np.zeros(len(score), bool)
    state = best[1] >= best[0]
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(state[:n], from_content[1, at], from_content[0, at])
    return label


def _judge(batches: Iterator[pa.RecordBatch], model: LineModel | None, least: float) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", 1 << 21):
        lines = measure(block.column("text"))
        share = np.ones(block.num_rows)
        if model is not None:
            content = _summed(lines.words * decode(model, lines))
            share = np.diff(content[lines.first]) / np.maximum(lines.n_words, 1)
        failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEAT_PERCENT * lines.n_words)
        counts = (lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words)
        columns = [block.column("doc_id"), *map(pa.array, (*counts, failed, ~failed & (share >= least), share))]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCHEMA.split(", ")])


def content_quality(docs: DataFrame, labels: DataFrame, least_content: float = 0.5) -> DataFrame:
    """Rule counts, content share and verdict for every row of ``docs`` (``doc_id``, ``text``; others ignored).

    ``labels`` (``doc_id``, ``quality`` 1 or 0) teaches the line model, from at most
    ``SAMPLE_PER_CLASS`` documents of each value with at most ``SAMPLE_MAX_CHARS``
    characters. Without labels of both kinds every line counts as content. Null and
    empty texts have no words and fail. Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = labelled_texts(slim, known, SAMPLE_PER_CLASS, SAMPLE_MAX_CHARS).orderBy("doc_id", "text").collect()
    model = fit_line_model([r.text for r in sample], [r.label == 1 for r in sample])
    return slim.mapInArrow(partial(_judge, model=model, least=least_content), _SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every stored document."""
    docs, labels = (spark.read.parquet(table_path(folder, name, spark)) for name in ("documents", "labels"))
    return content_quality(docs, labels)
