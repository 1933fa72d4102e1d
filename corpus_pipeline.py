"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)``, the documents that the stage before it
kept and the folder of the stored tables, and returns the documents that go on;
the last one returns packed sequences. ``run`` writes every stage's result to the
shared working folder and reads it again, so a lost machine repeats one stage at
most.

Documents are told apart by ``doc_id``. Rows without one leave in the first stage. Rows
with the same id stay if one of them does, until the near-duplicate stage keeps one row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.components import stored
from matchlens.llm.content_lines import content_quality
from matchlens.llm.mixing import TARGETS, labelled_domains, mixing_rates
from matchlens.llm.near_duplicates import near_duplicate_groups
from matchlens.llm.packing import VOCABULARY, pack_documents
from matchlens.llm.personal_data import redacted
from matchlens.sources.tables import table_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels", spark))


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of mostly content lines; short, repetitive and boilerplate documents go."""
    return _only(docs, content_quality(docs, _labels(spark, folder)).filter("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares at least 80 percent of its shingles, and one row of it."""
    kept = _only(docs, near_duplicate_groups(docs, percent=80).filter("kept"))
    one = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    return kept.withColumn("_row", F.row_number().over(one)).filter("_row = 1").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redacted(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents thinned out so that clean, noisy and toxic text come close to their target shares."""
    rates = mixing_rates(docs, labelled_domains(_labels(spark, folder)), TARGETS)
    return _only(docs, rates.filter("copies > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in 4096-token sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; the packed sequences."""
    docs = spark.read.parquet(table_path(folder, "documents", spark))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
