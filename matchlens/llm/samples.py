"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """Up to ``per_label`` documents of each label: ``doc_id``, ``text`` and ``label``.

    ``labels`` holds ``doc_id`` and ``label``; null labels are left out. The choice
    depends only on the ids, so it is the same in every run. Texts that are null,
    empty or longer than ``max_chars`` are not used, which bounds the sample's size.
    """
    known = labels.select("doc_id", "label").filter("doc_id IS NOT NULL AND label IS NOT NULL")
    known = known.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(1 << 20)))
    sizes = known.groupBy("label").count()
    # A label's rows are thinned by hash before they meet in one task; four times the wanted number stay, about.
    likely = F.col("part") * F.col("count") < F.lit((4 * per_label + 100) << 20)
    known = known.join(F.broadcast(sizes), "label").filter(likely).select("doc_id", "label")
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= 2 * per_label)
    texts = docs.select("doc_id", "text").filter(F.length("text").between(1, max_chars))
    found = texts.join(F.broadcast(chosen), "doc_id")
    again = Window.partitionBy("label").orderBy("place", "text")
    return found.withColumn("n", F.row_number().over(again)).filter(F.col("n") <= per_label).select("doc_id", "text", "label")
