"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back: short lineage, safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """For every id in ``links(a, b)``: ``id`` and ``component``, the smallest id it is connected with.

    Each round points every group at its smallest neighbour, follows the
    pointers once more, and replaces the ids in the links by their groups. Links
    inside one group go, so the list shrinks quickly and the smallest id of a
    group is what remains of it. Nothing is gathered in one place. Null ids and
    links of an id with itself are ignored; no links give an empty result.
    """
    edges = stored(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links"
    )
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up"))
        above = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        parent = stored(parent.join(above, "up").select("a", F.col("top").alias("up")), "parents")
        if labels is None:
            labels = parent.select(F.col("a").alias("id"), F.col("up").alias("component"))
        else:
            moved = labels.join(parent.withColumnRenamed("a", "component"), "component", "left")
            labels = moved.select("id", F.coalesce("up", "component").alias("component"))
        edges = stored(
            edges.join(parent, "a")
            .select(F.col("up").alias("x"), F.col("b").alias("a"))
            .join(parent, "a")
            .select(F.least("x", "up").alias("a"), F.greatest("x", "up").alias("b"))
            .filter("a < b")
            .distinct(),
            "links",
        )
    if labels is None:
        kind = links.schema["a"].dataType
        return links.sparkSession.range(0).select(F.col("id").cast(kind), F.col("id").cast(kind).alias("component"))
    return labels
