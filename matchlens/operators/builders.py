"""Flatten decoded match documents into the three validated tables.

A document is one decoded file. Identical repeated rows of the same file count
once. Copies are removed by each consumer *after* it has projected what it
needs (per document or per player element), so a question about names or
sizes never moves whole position logs; the keyed de-duplication aggregates
partially before the shuffle, so a file stored many times costs one row per
input partition, not one per copy. The expected match id is the number in the
file name; the decoded id may differ and is checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import TICKS_PER_SECOND, game_seconds

SERIES = ["position_log", "net_worth_t", "xp_t"]


def expected_match_id(path: Column) -> Column:
    """The number in a file name before ``.dem`` (null when the name holds none)."""
    digits = F.regexp_extract(path, r"(?:^|/)(\d+)\.dem[^/]*$", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def documents(parsed: DataFrame) -> DataFrame:
    """Decoded documents with their ``expected_match_id`` (copies still present; see ``distinct_docs``)."""
    return parsed.withColumn("expected_match_id", expected_match_id(F.col("source_file")))


def distinct_docs(projected: DataFrame) -> DataFrame:
    """One row per decoded file of a per-document projection (identical copies count once)."""
    return projected.dropDuplicates(["source_file"])


def distinct_players(projected: DataFrame) -> DataFrame:
    """One row per player element of a per-player projection (identical copies count once)."""
    return projected.dropDuplicates(["source_file", "roster_position"])


def series_size(c: Column) -> Column:
    """Number of entries; a null series counts as empty."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def build_match(docs: DataFrame) -> DataFrame:
    """One match row per document: source_file and the 22 scalars (leagueid as league_id)."""
    cols = [F.col("leagueid" if n == "league_id" else n).alias(n) for n in schemas.MATCH.fieldNames()]
    return distinct_docs(docs.select("source_file", *cols))


def slim_players(names: list[str]) -> Column:
    """The players array reduced to the fields ``names``, in roster order.

    Each field is read as ``players.<name>`` (an array per field), which lets
    the Parquet scan skip every other nested field, such as the position logs
    when only names are needed; the arrays are zipped back by position.
    """
    return F.arrays_zip(*[F.col(f"players.{n}").alias(n) for n in names])


def players(docs: DataFrame, keep: list[str] | None = None, names: list[str] | None = None) -> DataFrame:
    """One row per player element (copies still present) with its roster position and the document's ids.

    With ``names``, the element ``p`` holds only those fields and the scan reads only them.
    """
    base = ["source_file", "expected_match_id", "match_id"] + (keep or [])
    src = F.col("players") if names is None else slim_players(names)
    return docs.select(*base, F.posexplode(src).alias("roster_position", "p"))


def player_fields(
    docs: DataFrame, fields: list[Column], keep: list[str] | None = None, names: list[str] | None = None
) -> DataFrame:
    """Distinct player elements projected to ``fields`` (expressions over ``p``, whose fields are ``names``)."""
    base = ["source_file", "expected_match_id", "match_id", "roster_position"] + (keep or [])
    return distinct_players(players(docs, keep, names).select(*base, *fields))


def build_player_match(docs: DataFrame) -> DataFrame:
    """One row per player element: source_file, decoded match_id and the 27 scoreboard fields."""
    names = [n for n, _ in schemas.PLAYER_FIELDS]
    fields = [F.col(f"p.{n}").alias(n) for n in names]
    return player_fields(docs, fields, names=names).select("source_file", "match_id", *names)


def _aligned() -> Column:
    return (F.col("position_log_len") == F.col("net_worth_t_len")) & (F.col("net_worth_t_len") == F.col("xp_t_len"))


def build_player_timeseries(docs: DataFrame, ticks_per_second: float = TICKS_PER_SECOND) -> DataFrame:
    """One row per aligned player and series position, pre-game samples kept.

    Players whose position, net worth and XP series differ in length give no rows
    (the length check reports them). The three arrays are zipped by position.
    """
    ident = ["player_id", "account_id", "player_name", "hero_id", "hero_name", "is_radiant"]
    fields = [F.col(f"p.{n}").alias(n) for n in ident] + [F.col(f"p.{s}").alias(s) for s in SERIES]
    fields += [series_size(F.col(f"p.{s}")).alias(f"{s}_len") for s in SERIES]
    p = player_fields(docs, fields, ["game_start_tick"], ident + SERIES).filter(
        _aligned() & (F.col("position_log_len") > 0)
    )
    z = p.select(
        "source_file", "match_id", "game_start_tick", *ident,
        F.posexplode(
            F.arrays_zip(F.col("position_log").alias("pos"), F.col("net_worth_t").alias("nw"), F.col("xp_t").alias("xp"))
        ).alias("sample_index", "s"),
    )
    seconds = game_seconds(F.col("s.pos.tick"), F.col("game_start_tick"), ticks_per_second)
    return z.select(
        "source_file", "match_id", "player_id", "account_id", "player_name", "hero_id", "hero_name",
        "is_radiant",
        F.col("sample_index").cast("bigint").alias("sample_index"),
        F.col("s.pos.tick").alias("tick"),
        seconds.alias("game_time_seconds"),
        (seconds / F.lit(60.0)).alias("game_time_minutes"),
        F.col("s.pos.x").alias("x"), F.col("s.pos.y").alias("y"),
        F.col("s.nw").alias("net_worth"), F.col("s.xp").alias("xp"),
    )


def game_clock(samples: DataFrame, matches: DataFrame, ticks_per_second: float = TICKS_PER_SECOND) -> DataFrame:
    """Game seconds and minutes of stored samples from their match's start tick."""
    m = matches.select("match_id", "game_start_tick")
    j = samples.select("match_id", "player_id", "sample_index", "tick").join(m, "match_id", "inner")
    seconds = game_seconds(F.col("tick"), F.col("game_start_tick"), ticks_per_second)
    return j.select(
        "match_id", "player_id", "sample_index", "tick",
        seconds.alias("game_time_seconds"), (seconds / F.lit(60.0)).alias("game_time_minutes"),
    )


# SQL over the stored tables (views named after them) stating what the builders
# return; the tests compare the operators with these in DuckDB.

DOCUMENTS_SQL = r"""
WITH docs AS (
    SELECT *, TRY_CAST(regexp_extract(source_file, '(?:^|/)(\d+)\.dem[^/]*$', 1) AS BIGINT) AS expected_match_id
    FROM parsed_matches
    QUALIFY row_number() OVER (PARTITION BY source_file) = 1
), pl AS (
    SELECT source_file, expected_match_id, match_id, game_start_tick,
           unnest(players) AS p, CAST(generate_subscripts(players, 1) - 1 AS INTEGER) AS roster_position
    FROM docs
), sized AS (
    SELECT *, coalesce(len(p.position_log), 0) AS n_pos, coalesce(len(p.net_worth_t), 0) AS n_nw,
           coalesce(len(p.xp_t), 0) AS n_xp
    FROM pl
), built AS (
    SELECT source_file, expected_match_id, match_id, p.player_id AS player_id, p.account_id AS account_id,
           p.player_name AS player_name, p.hero_id AS hero_id, p.hero_name AS hero_name, p.is_radiant AS is_radiant,
           CAST(i AS BIGINT) AS sample_index, p.position_log[i + 1].tick AS tick,
           (p.position_log[i + 1].tick - game_start_tick) / 30.0 AS game_time_seconds,
           (p.position_log[i + 1].tick - game_start_tick) / 30.0 / 60 AS game_time_minutes,
           p.position_log[i + 1].x AS x, p.position_log[i + 1].y AS y,
           p.net_worth_t[i + 1] AS net_worth, p.xp_t[i + 1] AS xp
    FROM (SELECT *, unnest(range(n_pos)) AS i FROM sized WHERE n_pos = n_nw AND n_nw = n_xp AND n_pos > 0)
)
"""

BUILD_MATCH_SQL = DOCUMENTS_SQL + """
SELECT source_file, match_id, leagueid AS league_id, duration_seconds, duration_minutes, pre_game_duration,
       radiant_team_id, radiant_team_name, radiant_team_tag, dire_team_id, dire_team_name, dire_team_tag,
       radiant_score, dire_score, radiant_win, first_blood_time, game_mode, game_start_tick, game_end_tick,
       tower_status_radiant, tower_status_dire, barracks_status_radiant, barracks_status_dire
FROM docs
"""

BUILD_PLAYER_MATCH_SQL = DOCUMENTS_SQL + """
SELECT source_file, match_id, p.player_id, p.account_id, p.steam_id, p.player_name, p.team, p.is_radiant,
       p.hero_id, p.hero_name, p.win, p.kills, p.deaths, p.assists, p.kda, p.last_hits, p.denies, p.net_worth,
       p.level, p.hero_damage, p.hero_healing, p.tower_damage, p.buyback_count, p.rune_pickups, p.obs_placed,
       p.sen_placed, p.lane_role, p.lane_efficiency_pct, p.teamfight_participation
FROM pl
"""

BUILD_PLAYER_TIMESERIES_SQL = DOCUMENTS_SQL + """
SELECT source_file, match_id, player_id, account_id, player_name, hero_id, hero_name, is_radiant, sample_index,
       tick, game_time_seconds, game_time_minutes, x, y, net_worth, xp
FROM built
"""

GAME_CLOCK_SQL = """
SELECT t.match_id, t.player_id, t.sample_index, t.tick,
       (t.tick - m.game_start_tick) / 30.0 AS game_time_seconds,
       (t.tick - m.game_start_tick) / 30.0 / 60 AS game_time_minutes
FROM player_timeseries t JOIN matches m USING (match_id)
"""
