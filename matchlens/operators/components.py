"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back: short lineage, safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every id in ``links(a, b)``; connected ids have the same component.

    In each round every id takes the neighbour with the smallest hash for its group, or
    stays a group of its own where its own hash is smaller. The links between groups are
    the next round's links. Hashes have no order along a chain, so chains shrink by a share
    of their length in every round. Links with a null and links of an id with itself are
    ignored.
    """
    edges = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    labels = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    labels = labels.withColumn("component", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def ranked(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))

        both = edges.union(edges.select("b", "a"))
        up = both.groupBy("a").agg(F.least(F.min(ranked("b")), F.first(ranked("a")))["id"].alias("up"))
        up = stored(up, "groups")
        labels = stored(
            labels.join(up.withColumnRenamed("a", "component"), "component", "left").select(
                "id", F.coalesce("up", "component").alias("component")
            ),
            "labels",
        )
        edges = stored(
            edges.join(up, "a").select(F.col("up").alias("x"), F.col("b").alias("a")).join(up, "a")
            .select(F.least("x", "up").alias("a"), F.greatest("x", "up").alias("b")).filter("a <> b").distinct(),
            "links",
        )
    return labels
