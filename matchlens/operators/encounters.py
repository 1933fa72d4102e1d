"""When opposing players meet on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .timeseries import gameplay

REACH = 1000.0
TICKS_APART = 15
NEW_AFTER = 450


def player_encounters(samples: DataFrame, reach: float = REACH, apart: int = TICKS_APART, new_after: int = NEW_AFTER) -> DataFrame:
    """Every encounter of a radiant and a dire player: first and last tick, start in seconds and closest distance.

    Two players are in contact when samples of theirs at most ``apart`` ticks apart lie at most ``reach``
    units from each other. A contact more than ``new_after`` ticks after the pair's last one begins a
    new encounter. Samples are joined within short stretches of a match only, in which
    each side has a handful of them, so the work grows in proportion to the samples.
    """
    usable = gameplay(samples).filter("x IS NOT NULL AND y IS NOT NULL AND is_radiant IS NOT NULL")
    stretch = 2 * apart + 1

    def side(name: str, radiant: bool) -> DataFrame:
        mine = usable.filter(F.col("is_radiant") == radiant)
        ids = [F.col(c).alias(f"{name}_{c}") for c in ("player_id", "tick", "x", "y")]
        return mine.select("match_id", "game_time_seconds", *ids)

    def place(tick: Column) -> Column:
        return F.floor(tick / F.lit(stretch))

    radiant = side("radiant", True).withColumn("stretch", place(F.col("radiant_tick")))
    tick = F.col("dire_tick")
    around = F.sequence(place(tick - apart), place(tick + apart))
    dire = side("dire", False).drop("game_time_seconds").withColumn("stretch", F.explode(around))
    dx, dy = F.col("radiant_x") - F.col("dire_x"), F.col("radiant_y") - F.col("dire_y")
    pairs = radiant.join(dire, ["match_id", "stretch"]).filter(F.abs(F.col("radiant_tick") - tick) <= apart)
    pairs = pairs.filter("radiant_player_id <> dire_player_id").withColumn("distance", F.sqrt(dx * dx + dy * dy))
    pair = ["match_id", "radiant_player_id", "dire_player_id"]
    contacts = pairs.filter(F.col("distance") <= reach).groupBy(*pair, F.col("radiant_tick").alias("tick")).agg(
        F.min("game_time_seconds").alias("second"), F.min("distance").alias("distance")
    )
    order = Window.partitionBy(*pair).orderBy("tick")
    begins = F.coalesce(F.col("tick") - F.lag("tick").over(order) > new_after, F.lit(True))
    numbered = contacts.withColumn("begins", begins.cast("int")).withColumn("encounter", F.sum("begins").over(order))
    return numbered.groupBy(*pair, "encounter").agg(
        F.min("tick").alias("from_tick"), F.max("tick").alias("to_tick"),
        F.min("second").alias("from_second"), F.min("distance").alias("closest"),
    ).drop("encounter")


# SQL over the stored tables (views named after them) stating what the operator
# returns; the tests compare it with this in DuckDB.

PLAYER_ENCOUNTERS_SQL = f"""
WITH s AS (
    SELECT * FROM player_timeseries WHERE game_time_seconds >= 0 AND x IS NOT NULL AND y IS NOT NULL AND is_radiant IS NOT NULL
), contacts AS (
    SELECT a.match_id, a.player_id AS radiant_player_id, b.player_id AS dire_player_id, a.tick, min(a.game_time_seconds) AS second,
           min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
    FROM s a JOIN s b ON a.match_id = b.match_id AND b.tick BETWEEN a.tick - {TICKS_APART} AND a.tick + {TICKS_APART}
    WHERE a.is_radiant AND NOT b.is_radiant AND a.player_id <> b.player_id
      AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {REACH}
    GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN tick - lag(tick) OVER p <= {NEW_AFTER} THEN 0 ELSE 1 END AS begins
    FROM contacts WINDOW p AS (PARTITION BY match_id, radiant_player_id, dire_player_id ORDER BY tick)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY match_id, radiant_player_id, dire_player_id ORDER BY tick) AS encounter FROM marked
)
SELECT match_id, radiant_player_id, dire_player_id, min(tick) AS from_tick, max(tick) AS to_tick,
       min(second) AS from_second, min(distance) AS closest
FROM numbered GROUP BY match_id, radiant_player_id, dire_player_id, encounter
"""
