"""In which order players buy their items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .builders import player_fields
from .components import stored
from .events import read_entries

LONGEST = 4
LEAST_PLAYERS = 2
LEAST_SHARE = 0.25


def builds(docs: DataFrame) -> DataFrame:
    """``hero_id``, ``win`` and ``build`` of every player: the items in the order first bought, each once.

    Players without a hero or a readable purchase are left out.
    """
    fields = [F.col(f"p.{name}").alias(name) for name in ("hero_id", "win", "purchase_log")]
    players = player_fields(docs, fields, names=["hero_id", "win", "purchase_log"]).filter("hero_id IS NOT NULL")
    bought = read_entries(players, {"purchase_log": "key"}, F.col("roster_position"), ("hero_id", "win"))
    bought = bought.filter("event_seconds IS NOT NULL AND name IS NOT NULL")
    player = ["source_file", "roster_position", "hero_id", "win"]
    first = bought.groupBy(*player, "name").agg(F.min(F.struct("event_seconds", "entry_index")).alias("at"))
    items = F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda item: item["name"])
    return first.groupBy(*player).agg(items.alias("build")).select("hero_id", "win", "build")


def purchase_orders(docs: DataFrame) -> DataFrame:
    """Sequences of up to four items that a quarter of a hero's players, and at least two, buy in this order.

    Other items may be bought in between. Sequences are grown an item at a time, and
    only those frequent enough are grown further, each from what its player bought later.
    Returns ``hero_id``, ``items`` joined by ' > ', ``players``, ``share`` of the hero's
    players and ``wins``.
    """
    players = stored(builds(docs), "builds")
    heroes = players.groupBy("hero_id").agg(F.count(F.lit(1)).alias("of"))
    rows = players.select("hero_id", "win", F.lit(None).cast("string").alias("items"), F.col("build").alias("later"))
    found = None
    for _ in range(LONGEST):
        grown = rows.select("hero_id", "win", "items", "later", F.posexplode("later").alias("at", "item")).select(
            "hero_id", "win", F.concat_ws(" > ", "items", "item").alias("items"),
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"),
        )
        counts = grown.groupBy("hero_id", "items").agg(
            F.count(F.lit(1)).alias("players"), F.count_if(F.col("win") == 1).alias("wins")
        )
        counts = counts.join(heroes, "hero_id").withColumn("share", F.col("players") / F.col("of"))
        counts = stored(counts.filter((F.col("players") >= LEAST_PLAYERS) & (F.col("share") >= LEAST_SHARE)), "orders")
        found = counts if found is None else found.unionByName(counts)
        rows = grown.join(counts.select("hero_id", "items"), ["hero_id", "items"], "left_semi")
    return found.select("hero_id", "items", "players", "share", "wins")
