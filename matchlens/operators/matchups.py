"""Players against each other: lane opponents and pairs of heroes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .timeseries import KEY, MINUTE_LAST_SQL, minute_snapshots

LANE_MINUTES = [5, 10]


def lane_phase_economy(player_matches: DataFrame, samples: DataFrame, minutes: list[int] | None = None) -> DataFrame:
    """Every player's net worth and XP at the given minutes against the mean of the lane opponents.

    Opponents are the other side's players with the same lane role who have a
    snapshot at that minute; a player without a lane role or side has none and
    keeps the row. Only samples of the wanted minutes are read.
    """
    second = F.col("game_time_seconds")
    wanted = F.lit(False)
    for minute in minutes or LANE_MINUTES:
        wanted = wanted | ((second >= 60.0 * minute) & (second < 60.0 * (minute + 1)))
    snapshots = minute_snapshots(samples.filter(wanted)).select(*KEY, "minute", "net_worth", "xp")
    players = player_matches.select(*KEY, "is_radiant", "lane_role").join(snapshots, KEY)
    lane = Window.partitionBy("match_id", "minute", "lane_role")
    radiant = F.col("is_radiant")

    def opposing(value: Column, total) -> Column:
        """``total`` of ``value`` over the lane's players of the other side."""
        of_dire, of_radiant = total(F.when(~radiant, value)).over(lane), total(F.when(radiant, value)).over(lane)
        return F.when(F.col("lane_role").isNotNull(), F.when(radiant, of_dire).when(~radiant, of_radiant))

    met = players.select(
        *KEY, "minute", "lane_role", "net_worth", "xp",
        F.coalesce(opposing(F.lit(1), F.count), F.lit(0)).cast("bigint").alias("opponents"),
        opposing(F.col("net_worth"), F.avg).alias("opponent_net_worth"),
        opposing(F.col("xp"), F.avg).alias("opponent_xp"),
    )
    return met.withColumn("net_worth_lead", F.col("net_worth") - F.col("opponent_net_worth")).withColumn(
        "xp_lead", F.col("xp") - F.col("opponent_xp")
    )


def draft_pairs(player_matches: DataFrame) -> DataFrame:
    """How often each pair of heroes meets as allies or opponents, and how often the first one wins.

    The first hero of a pair has the smaller id. Players without a side or a result
    are left out. A match has ten players, so pairing them within the match gives at
    most 45 rows, which are counted before they are shuffled by pair.
    """
    known = player_matches.filter("is_radiant IS NOT NULL AND win IS NOT NULL")
    first = known.select("match_id", F.col("hero_id").alias("hero_a"), F.col("is_radiant").alias("side"), "win")
    second = known.select("match_id", F.col("hero_id").alias("hero_b"), F.col("is_radiant").alias("other_side"))
    pairs = first.join(second, "match_id").filter("hero_a < hero_b")
    relation = F.when(F.col("side") == F.col("other_side"), "allies").otherwise("opponents")
    counted = pairs.groupBy("hero_a", "hero_b", relation.alias("relation")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win") == 1).alias("wins")
    )
    return counted.withColumn("win_rate", F.col("wins") / F.col("games"))


# SQL over the stored tables (views named after them) stating what each
# operator returns; the tests compare the operators with these in DuckDB.

LANE_PHASE_ECONOMY_SQL = MINUTE_LAST_SQL + """, p AS (
    SELECT m.match_id, m.player_id, m.is_radiant, m.lane_role, s.minute, s.net_worth, s.xp
    FROM player_matches m JOIN last s USING (match_id, player_id)
    WHERE s.minute IN (5, 10)
)
SELECT a.match_id, a.player_id, a.minute, any_value(a.lane_role) AS lane_role,
       any_value(a.net_worth) AS net_worth, any_value(a.xp) AS xp, count(b.player_id) AS opponents,
       avg(b.net_worth) AS opponent_net_worth, avg(b.xp) AS opponent_xp,
       any_value(a.net_worth) - avg(b.net_worth) AS net_worth_lead, any_value(a.xp) - avg(b.xp) AS xp_lead
FROM p a LEFT JOIN p b ON a.match_id = b.match_id AND a.minute = b.minute
                      AND a.lane_role = b.lane_role AND a.is_radiant <> b.is_radiant
GROUP BY a.match_id, a.player_id, a.minute
"""

DRAFT_PAIRS_SQL = """
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b,
       CASE WHEN a.is_radiant = b.is_radiant THEN 'allies' ELSE 'opponents' END AS relation,
       count(*) AS games, count(*) FILTER (WHERE a.win = 1) AS wins, wins / games AS win_rate
FROM player_matches a JOIN player_matches b ON a.match_id = b.match_id AND a.hero_id < b.hero_id
WHERE a.is_radiant IS NOT NULL AND b.is_radiant IS NOT NULL AND a.win IS NOT NULL AND b.win IS NOT NULL
GROUP BY 1, 2, 3
"""
