"""Cross-match leaderboards over the validated ``matches`` and ``player_matches`` tables.

Every ordering ends with key columns, so ties resolve the same way on every run.
Top-k lists are a ``row_number`` filter, which Catalyst plans as a distributed
top-k (``TakeOrderedAndProject``): every partition keeps its first k rows and only
those move to the final merge, so nothing proportional to the data reaches one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import r2, safe_div

HERO_PREFIX = "npc_dota_hero_"
TOP = 10


def top_k(df: DataFrame, order: list[Column], k: int = TOP, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1."""
    ranked = df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def hero(name: Column) -> Column:
    """Hero name with every occurrence of the engine prefix removed."""
    return F.replace(name, F.lit(HERO_PREFIX), F.lit(""))


def dataset_summary(matches: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Rows of matches, rows of player_matches and distinct known (non-null) account ids."""
    m = matches.select(F.lit(1).alias("_is_match"), F.lit(None).cast("bigint").alias("account_id"))
    p = player_matches.select(F.lit(0).alias("_is_match"), F.col("account_id"))
    both = m.unionByName(p)
    return both.agg(
        F.count_if(F.col("_is_match") == 1).alias("matches"),
        F.count_if(F.col("_is_match") == 0).alias("player_rows"),
        F.count_distinct("account_id").alias("unique_players"),
    )


def _person_order(metric: str) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col("account_id").asc_nulls_last(), F.col("player_name").asc()]


def _game_order(metric: str) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col("match_id").asc(), F.col("player_id").asc()]


def person_totals(player_matches: DataFrame) -> DataFrame:
    """Per (account id, exact name): games, kill totals, average KDA and teamfight participation figures.

    Both person leaderboards rank this one aggregate.
    """
    tp = F.col("teamfight_participation")
    return player_matches.groupBy("account_id", "player_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
        F.sum("assists").alias("assists"),
        r2(F.avg("kda")).alias("avg_kda"),
        r2(F.avg(tp) * F.lit(100)).alias("avg_teamfight_participation_pct"),
        r2(F.min(tp) * F.lit(100)).alias("lowest_game_pct"),
        r2(F.max(tp) * F.lit(100)).alias("highest_game_pct"),
    )


def top_kills(player_matches: DataFrame, k: int = TOP, totals: DataFrame | None = None) -> DataFrame:
    """Players (account id and exact name) with the most kills, with games, deaths, assists and KDA."""
    g = person_totals(player_matches) if totals is None else totals
    return top_k(g, _person_order("kills"), k).select(
        "rank_no", "account_id", "player_name", "games", "kills", "deaths", "assists", "avg_kda"
    )


def _with_match(player_matches: DataFrame, matches: DataFrame) -> DataFrame:
    m = matches.select("match_id", "duration_minutes")
    return player_matches.join(m, "match_id", "inner")


def top_net_worth(player_matches: DataFrame, matches: DataFrame, k: int = TOP) -> DataFrame:
    """Player-games with the highest final net worth, with hero and match length in minutes."""
    j = _with_match(player_matches, matches).select(
        "match_id", "player_id", "player_name", hero(F.col("hero_name")).alias("hero"),
        r2(F.col("duration_minutes")).alias("match_minutes"), "net_worth",
    )
    return top_k(j, _game_order("net_worth"), k).select(
        "rank_no", "match_id", "player_id", "player_name", "hero", "match_minutes", "net_worth"
    )


def net_worth_per_minute(player_matches: DataFrame, matches: DataFrame, k: int = TOP) -> DataFrame:
    """Player-games with the highest net worth per minute (unrounded duration; null at 0)."""
    j = _with_match(player_matches, matches).select(
        "match_id", "player_id", "player_name", hero(F.col("hero_name")).alias("hero"),
        r2(F.col("duration_minutes")).alias("match_minutes"), "net_worth",
        r2(safe_div(F.col("net_worth"), F.col("duration_minutes"))).alias("net_worth_per_min"),
    )
    return top_k(j, _game_order("net_worth_per_min"), k).select(
        "rank_no", "match_id", "player_id", "player_name", "hero", "match_minutes", "net_worth",
        "net_worth_per_min",
    )


def damage_efficiency(player_matches: DataFrame, k: int = TOP) -> DataFrame:
    """Player-games with the most hero damage per 1,000 net worth (net worth above 0)."""
    j = player_matches.filter(F.col("net_worth") > 0).select(
        "match_id", "player_id", "player_name", hero(F.col("hero_name")).alias("hero"),
        "hero_damage", "net_worth",
        r2(F.col("hero_damage") / F.col("net_worth") * F.lit(1000)).alias("hero_damage_per_1k_net_worth"),
    )
    return top_k(j, _game_order("hero_damage_per_1k_net_worth"), k).select(
        "rank_no", "match_id", "player_id", "player_name", "hero", "hero_damage", "net_worth",
        "hero_damage_per_1k_net_worth",
    )


def teamfight_participation(player_matches: DataFrame, k: int = TOP, totals: DataFrame | None = None) -> DataFrame:
    """Players with the highest average teamfight participation, with their lowest and highest game."""
    g = person_totals(player_matches) if totals is None else totals
    return top_k(g, _person_order("avg_teamfight_participation_pct"), k).select(
        "rank_no", "account_id", "player_name", "games", "avg_teamfight_participation_pct",
        "lowest_game_pct", "highest_game_pct",
    )


def low_economy_impact(player_matches: DataFrame, k: int = TOP) -> DataFrame:
    """Player-games with the most teamfight-weighted hero damage per 1,000 net worth."""
    tp = F.col("teamfight_participation")
    j = player_matches.filter((F.col("net_worth") > 0) & tp.isNotNull()).select(
        "match_id", "player_id", "player_name", hero(F.col("hero_name")).alias("hero"),
        "net_worth", "hero_damage",
        r2(tp * F.lit(100)).alias("teamfight_participation_pct"),
        r2((F.col("hero_damage") * tp) / F.col("net_worth") * F.lit(1000)).alias("impact_score"),
    )
    return top_k(j, _game_order("impact_score"), k).select(
        "rank_no", "match_id", "player_id", "player_name", "hero", "net_worth", "hero_damage",
        "teamfight_participation_pct", "impact_score",
    )


def hero_leaderboard(player_matches: DataFrame) -> DataFrame:
    """Per hero across all matches: games, wins, win rate (percent, 2 decimals), average kills and net worth.

    A game is a player row; a win is ``win = 1``. The hero with the engine
    prefix removed is the key (null names form one group). Partial aggregation
    keeps the hero picked in most matches from becoming a hot key.
    """
    g = player_matches.groupBy(hero(F.col("hero_name")).alias("hero")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win") == 1).alias("wins"),
        F.avg("kills").alias("_kills"),
        F.avg("net_worth").alias("_nw"),
    )
    return g.select(
        "hero", "games", "wins",
        r2(F.col("wins") / F.col("games") * F.lit(100)).alias("win_rate_pct"),
        r2(F.col("_kills")).alias("avg_kills"),
        r2(F.col("_nw")).alias("avg_net_worth"),
    )


HERO_LEADERBOARD_SQL = """
SELECT replace(hero_name, 'npc_dota_hero_', '') AS hero, count(*) AS games, count(*) FILTER (WHERE win = 1) AS wins,
       round(count(*) FILTER (WHERE win = 1) / count(*) * 100 * 100) / 100 AS win_rate_pct,
       round(avg(kills) * 100) / 100 AS avg_kills, round(avg(net_worth) * 100) / 100 AS avg_net_worth
FROM player_matches
GROUP BY 1
"""


def player_career(player_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Per known account across matches: games, distinct names used, wins, kills and net worth per minute.

    ``avg_net_worth_per_min`` averages ``net_worth / duration_minutes`` over the
    account's games whose match has a positive duration (2 decimals); accounts
    with a null id are not a person and are left out. The join to ``matches``
    is on match id and is left, so games of matches without a match row still
    count as games.
    """
    m = matches.select("match_id", "duration_minutes").dropDuplicates(["match_id"])
    j = player_matches.filter(F.col("account_id").isNotNull()).join(m, "match_id", "left")
    g = j.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("player_name").alias("names"),
        F.count_if(F.col("win") == 1).alias("wins"),
        F.sum("kills").alias("kills"),
        F.avg(safe_div(F.col("net_worth"), F.when(F.col("duration_minutes") > 0, F.col("duration_minutes")))).alias("_nwpm"),
    )
    return g.select("account_id", "games", "names", "wins", "kills", r2(F.col("_nwpm")).alias("avg_net_worth_per_min"))


PLAYER_CAREER_SQL = """
SELECT p.account_id, count(*) AS games, count(DISTINCT p.player_name) AS names,
       count(*) FILTER (WHERE p.win = 1) AS wins, CAST(sum(p.kills) AS BIGINT) AS kills,
       round(avg(p.net_worth / CASE WHEN m.duration_minutes > 0 THEN m.duration_minutes END) * 100) / 100
           AS avg_net_worth_per_min
FROM player_matches p
LEFT JOIN (SELECT DISTINCT ON (match_id) match_id, duration_minutes FROM matches) m USING (match_id)
WHERE p.account_id IS NOT NULL
GROUP BY p.account_id
"""


KILLS_BY_NAME_SQL = """
SELECT player_name, SUM(kills) AS kills
FROM player_matches
GROUP BY player_name
"""


def kills_by_name(player_matches: DataFrame) -> DataFrame:
    """Total kills per exact player name; every name appears (the documented ad-hoc query)."""
    return player_matches.groupBy("player_name").agg(F.sum("kills").alias("kills"))


# SQL over the stored tables (views named after them) stating what each
# leaderboard returns; the tests compare the operators with these in DuckDB.

DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM matches) AS matches,
       (SELECT count(*) FROM player_matches) AS player_rows,
       (SELECT count(DISTINCT account_id) FROM player_matches) AS unique_players
"""

TOP_KILLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY kills DESC NULLS LAST, account_id ASC NULLS LAST, player_name NULLS FIRST)
            AS INTEGER) AS rank_no, *
FROM (SELECT account_id, player_name, count(*) AS games, CAST(sum(kills) AS BIGINT) AS kills,
             CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(assists) AS BIGINT) AS assists,
             round(avg(kda) * 100) / 100 AS avg_kda
      FROM player_matches GROUP BY account_id, player_name)
QUALIFY rank_no <= 10
"""

_GAME_ROWS = """
SELECT p.match_id, p.player_id, p.player_name, replace(p.hero_name, 'npc_dota_hero_', '') AS hero,
       round(m.duration_minutes * 100) / 100 AS match_minutes, p.net_worth,
       round(p.net_worth / nullif(m.duration_minutes, 0) * 100) / 100 AS net_worth_per_min
FROM player_matches p JOIN matches m USING (match_id)
"""

TOP_NET_WORTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_worth DESC NULLS LAST, match_id, player_id) AS INTEGER) AS rank_no,
       match_id, player_id, player_name, hero, match_minutes, net_worth
FROM ({_GAME_ROWS}) QUALIFY rank_no <= 10
"""

NET_WORTH_PER_MINUTE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_worth_per_min DESC NULLS LAST, match_id, player_id) AS INTEGER)
           AS rank_no,
       match_id, player_id, player_name, hero, match_minutes, net_worth, net_worth_per_min
FROM ({_GAME_ROWS}) QUALIFY rank_no <= 10
"""

DAMAGE_EFFICIENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hero_damage_per_1k_net_worth DESC NULLS LAST, match_id, player_id)
            AS INTEGER) AS rank_no, *
FROM (SELECT match_id, player_id, player_name, replace(hero_name, 'npc_dota_hero_', '') AS hero,
             hero_damage, net_worth, round(hero_damage / net_worth * 1000 * 100) / 100 AS hero_damage_per_1k_net_worth
      FROM player_matches WHERE net_worth > 0)
QUALIFY rank_no <= 10
"""

TEAMFIGHT_PARTICIPATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_teamfight_participation_pct DESC NULLS LAST,
                                        account_id ASC NULLS LAST, player_name NULLS FIRST) AS INTEGER) AS rank_no, *
FROM (SELECT account_id, player_name, count(*) AS games,
             round(avg(teamfight_participation) * 100 * 100) / 100 AS avg_teamfight_participation_pct,
             round(min(teamfight_participation) * 100 * 100) / 100 AS lowest_game_pct,
             round(max(teamfight_participation) * 100 * 100) / 100 AS highest_game_pct
      FROM player_matches GROUP BY account_id, player_name)
QUALIFY rank_no <= 10
"""

LOW_ECONOMY_IMPACT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY impact_score DESC NULLS LAST, match_id, player_id) AS INTEGER) AS rank_no, *
FROM (SELECT match_id, player_id, player_name, replace(hero_name, 'npc_dota_hero_', '') AS hero,
             net_worth, hero_damage, round(teamfight_participation * 100 * 100) / 100 AS teamfight_participation_pct,
             round((hero_damage * teamfight_participation) / net_worth * 1000 * 100) / 100 AS impact_score
      FROM player_matches WHERE net_worth > 0 AND teamfight_participation IS NOT NULL)
QUALIFY rank_no <= 10
"""
