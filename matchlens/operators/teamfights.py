"""What each team won in the teamfights of decoded match documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .builders import BUILD_PLAYER_TIMESERIES_SQL, build_player_timeseries, distinct_docs, player_fields
from .events import json_number

FIGHT = ["source_file", "fight_index"]


def _fights(docs: DataFrame) -> DataFrame:
    """One row per teamfight entry with a numeric start and end."""
    entries = distinct_docs(docs.select("source_file", "match_id", "teamfights")).select(
        "source_file", "match_id", F.posexplode("teamfights").alias("fight_index", "entry")
    )
    fight = F.try_parse_json("entry")
    return entries.select(
        *FIGHT, "match_id",
        json_number(fight, "start").alias("start_second"), json_number(fight, "end").alias("end_second"),
        F.try_variant_get(fight, "$.deaths", "bigint").alias("deaths"),
    ).filter("start_second IS NOT NULL AND end_second IS NOT NULL")


def _by_team(value: Column, name: str) -> list[Column]:
    """The sum of ``value`` per team; players without a side count for neither."""
    side = F.col("is_radiant")
    return [F.coalesce(F.sum(F.when(s, value)), F.lit(0)).alias(f"{t}_{name}") for t, s in (("radiant", side), ("dire", ~side))]


def _kills(docs: DataFrame, fights: DataFrame) -> DataFrame:
    logs = player_fields(docs, [F.col("p.is_radiant").alias("is_radiant"), F.col("p.kills_log").alias("log")], [], ["is_radiant", "kills_log"])
    kills = logs.select("source_file", "is_radiant", F.explode("log").alias("entry"))
    kills = kills.select("source_file", "is_radiant", json_number(F.try_parse_json("entry"), "time").alias("second"))
    during = F.col("second").between(F.col("start_second"), F.col("end_second"))
    return fights.join(kills, "source_file").filter(during).groupBy(*FIGHT).agg(*_by_team(F.lit(1), "kills"))


def _gains(docs: DataFrame, fights: DataFrame) -> DataFrame:
    """Net worth gained per team: what each player had at a fight's end minus what they had at its start.

    A fight's start and end are put among each player's samples in order of time, and
    take the last known net worth before them.
    """
    samples = build_player_timeseries(docs).filter("net_worth IS NOT NULL AND game_time_seconds IS NOT NULL")
    player = ["source_file", "player_id"]
    samples = samples.select(*player, "is_radiant", F.col("game_time_seconds").alias("second"), "sample_index", "net_worth")
    edges = fights.select(*FIGHT, F.explode(F.array("start_second", "end_second")).alias("second"))
    roster = player_fields(docs, [F.col("p.player_id").alias("player_id")], [], ["player_id"]).select(*player).distinct()
    asked = edges.distinct().join(roster, "source_file")
    order = Window.partitionBy(*player).orderBy("second", F.asc_nulls_last("sample_index"))
    latest = [F.last(c, ignorenulls=True).over(order).alias(c) for c in ("net_worth", "is_radiant")]
    known = samples.unionByName(asked, allowMissingColumns=True).select(*player, "fight_index", "second", *latest)
    known = known.filter("fight_index IS NOT NULL AND net_worth IS NOT NULL").join(fights, FIGHT)
    # A player's worth at the end, less that at the start if it was known by then.
    at_start = F.sum(F.when(F.col("second") == F.col("start_second"), F.col("net_worth")))
    at_end = F.sum(F.when(F.col("second") == F.col("end_second"), F.col("net_worth")))
    gained = known.groupBy(*FIGHT, "player_id").agg((at_end - at_start).alias("gain"), F.max("is_radiant").alias("is_radiant"))
    return gained.groupBy(*FIGHT).agg(*_by_team(F.col("gain"), "gain"))


def teamfight_report(docs: DataFrame) -> DataFrame:
    """Each teamfight of each document with the kills and the net worth that both teams gained during it.

    Fights without a numeric start and end are left out, overlapping ones count
    separately. A player without a known net worth by the start adds nothing.
    """
    fights = _fights(docs)
    found = fights.join(_kills(docs, fights), FIGHT, "left").join(_gains(docs, fights), FIGHT, "left")
    totals = ["radiant_kills", "dire_kills", "radiant_gain", "dire_gain"]
    return found.select(
        *FIGHT[:1], "match_id", "fight_index", "start_second", "end_second", "deaths",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in totals],
    )


# SQL over the stored tables (views named after them) stating what the operator
# returns; the tests compare it with this in DuckDB.

TEAMFIGHT_REPORT_SQL = """
WITH docs AS (
    SELECT * FROM parsed_matches QUALIFY row_number() OVER (PARTITION BY source_file) = 1
), entries AS (
    SELECT source_file, match_id, CAST(generate_subscripts(teamfights, 1) - 1 AS INTEGER) AS fight_index, unnest(teamfights) AS entry FROM docs
), fights AS (
    SELECT source_file, match_id, fight_index, CAST(entry ->> '$.start' AS DOUBLE) AS start_second,
           CAST(entry ->> '$.end' AS DOUBLE) AS end_second, CAST(entry ->> '$.deaths' AS BIGINT) AS deaths
    FROM (SELECT source_file, match_id, fight_index, CASE WHEN json_valid(entry) THEN entry END AS entry FROM entries)
    WHERE json_type(entry, '$.start') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(entry, '$.end') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), logs AS (
    SELECT source_file, p.is_radiant, unnest(p.kills_log) AS entry FROM (SELECT source_file, unnest(players) AS p FROM docs)
), kills AS (
    SELECT source_file, is_radiant, CAST(entry ->> '$.time' AS DOUBLE) AS second
    FROM (SELECT source_file, is_radiant, CASE WHEN json_valid(entry) THEN entry END AS entry FROM logs)
    WHERE json_type(entry, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), samples AS (
""" + BUILD_PLAYER_TIMESERIES_SQL + """), worths AS (
    SELECT source_file, player_id, is_radiant, game_time_seconds AS second, arg_max(net_worth, sample_index) AS net_worth
    FROM samples WHERE net_worth IS NOT NULL AND game_time_seconds IS NOT NULL GROUP BY ALL
), rosters AS (
    SELECT DISTINCT source_file, player_id, is_radiant FROM worths
), gains AS (
    SELECT f.source_file, f.fight_index, r.is_radiant, b.net_worth - a.net_worth AS gain
    FROM fights f JOIN rosters r USING (source_file)
    ASOF JOIN worths a ON a.source_file = f.source_file AND a.player_id = r.player_id AND a.second <= f.start_second
    ASOF JOIN worths b ON b.source_file = f.source_file AND b.player_id = r.player_id AND b.second <= f.end_second
)
SELECT f.*,
       (SELECT count(*) FROM kills k WHERE k.source_file = f.source_file AND k.is_radiant AND k.second BETWEEN start_second AND end_second) AS radiant_kills,
       (SELECT count(*) FROM kills k WHERE k.source_file = f.source_file AND NOT k.is_radiant AND k.second BETWEEN start_second AND end_second) AS dire_kills,
       (SELECT CAST(coalesce(sum(gain), 0) AS BIGINT) FROM gains g WHERE g.source_file = f.source_file AND g.fight_index = f.fight_index AND g.is_radiant) AS radiant_gain,
       (SELECT CAST(coalesce(sum(gain), 0) AS BIGINT) FROM gains g WHERE g.source_file = f.source_file AND g.fight_index = f.fight_index AND NOT g.is_radiant) AS dire_gain
FROM fights f
"""
