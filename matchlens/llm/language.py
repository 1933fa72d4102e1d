"""Language identification by compression.

Each language gets a Zstandard dictionary of raw sample text. A text compresses
best with the dictionary of its own language; how much better than with the
second best says how sure the answer is. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import table_path
from .samples import labelled_texts

SAMPLE_PER_LANGUAGE = 200
SAMPLE_MAX_CHARS = 20_000
DICTIONARY_BYTES = 200_000
PIECE = 4096
LEVEL = 6
UNKNOWN = "und"


def dictionaries(texts: list[tuple[str, str]]) -> dict[str, bytes]:
    """Raw dictionary content per language from ``(language, text)`` pairs, an equal share of each text."""
    found: dict[str, list[bytes]] = {}
    for language, text in texts:
        found.setdefault(language, []).append(text.lower().encode())
    return {
        language: b"\n".join(part[: DICTIONARY_BYTES // len(parts) + 1] for part in parts)[:DICTIONARY_BYTES]
        for language, parts in sorted(found.items())
    }


def _predict(batches: Iterator[pa.RecordBatch], known: dict[str, bytes], margin: float) -> Iterator[pa.RecordBatch]:
    coders = {}
    for language, content in known.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        coders[language] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)
    for batch in batches:
        languages, scores = [], []
        for value in batch.column("text"):
            text = value.as_py()
            if not coders or text is None or not any(map(str.isalpha, text)):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            raw = text.lower().encode()
            pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
            sizes = sorted((sum(len(coder.compress(p)) for p in pieces), name) for name, coder in coders.items())
            languages.append(sizes[0][1])
            scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
        sure = [s >= margin and name != UNKNOWN for s, name in zip(scores, languages, strict=True)]
        columns = [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, labelled: DataFrame, margin: float = 0.01) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``; other columns are not looked at).

    ``labelled`` (``doc_id``, ``text``, ``lang``) supplies the dictionaries, from at
    most ``SAMPLE_PER_LANGUAGE`` texts of each language with at most
    ``SAMPLE_MAX_CHARS`` characters. Whole texts are compressed, in pieces of
    ``PIECE`` bytes. Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, the saving over
    the second best) and ``accepted``, false where that is below ``margin``. Texts that
    are null or hold no letter get ``und``, as does every text if nothing is labelled.
    """
    ship_package(docs.sparkSession)
    sample = labelled_texts(labelled, labelled.select("doc_id", F.col("lang").alias("label")), SAMPLE_PER_LANGUAGE, SAMPLE_MAX_CHARS)
    known = dictionaries([(r.label, r.text) for r in sample.orderBy("label", "doc_id", "text").collect()])
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(
        partial(_predict, known=known, margin=margin), "doc_id long, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document, learnt from the three quarters that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents", spark))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
