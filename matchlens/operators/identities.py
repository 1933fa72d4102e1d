"""Which player rows belong to the same person across matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected, stored


def player_identities(players: DataFrame, matches: DataFrame) -> DataFrame:
    """The person behind every player row, also when account ids are missing or changed.

    Rows with the same account, the same Steam id, or the same name in the same team
    are one person, and so are rows linked through any chain of others. Names are
    compared without outer spaces and case; a null or 0 team, and an empty name, link
    nothing. Not the rows are linked but what they are known by, so a person's thousands
    of rows count as a few links. Returns per row ``match_id``, ``player_id``,
    ``first_match_id`` and ``first_player_id`` of the person's first row, ``games`` (the
    person's rows) and ``accounts`` (their distinct account ids).
    """
    teams = matches.select("match_id", "radiant_team_id", "dire_team_id").dropDuplicates(["match_id"])
    team = F.when(F.col("is_radiant"), F.col("radiant_team_id")).when(~F.col("is_radiant"), F.col("dire_team_id"))
    name = F.lower(F.trim("player_name"))
    known = F.array_compact(F.array(
        F.concat(F.lit("account "), F.col("account_id")),
        F.concat(F.lit("steam "), F.col("steam_id")),
        F.when((team != 0) & (name != ""), F.concat(F.lit("team "), team, F.lit(" "), name)),
    ))
    rows = players.join(teams, "match_id", "left").select("match_id", "player_id", known.alias("known"))
    # A row without any of these is a person of its own.
    own = F.concat(F.lit("row "), F.uuid())
    rows = stored(rows.select("match_id", "player_id", "known", F.coalesce(F.get("known", F.lit(0)), own).alias("id")), "players")

    links = rows.select(F.col("id").alias("a"), F.explode("known").alias("b"))
    people = connected(links)
    by_id = rows.groupBy("id").agg(F.min(F.struct("match_id", "player_id")).alias("first"), F.count(F.lit(1)).alias("games"))
    by_id = stored(by_id.join(people, "id", "left").withColumn("person", F.coalesce("component", "id")), "known")
    # Rows with an account are known by it first, so every account is an id of its own here.
    totals = by_id.groupBy("person").agg(
        F.min("first").alias("first"), F.sum("games").alias("games"), F.count_if(F.col("id").startswith("account ")).alias("accounts")
    )
    told = by_id.select("id", "person").join(totals, "person").drop("person")
    return rows.join(told, "id").select(
        "match_id", "player_id", F.col("first.match_id").alias("first_match_id"),
        F.col("first.player_id").alias("first_player_id"), "games", "accounts",
    )
