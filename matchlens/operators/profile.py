"""Profiles of decoded match documents, for checking what a decode produced.

Everything here is evaluated per document with array and map functions on the
nested record (or on its exploded players), so no query needs a shuffle.
Field lists are read from the schema at plan time: a field the schema lacks is
reported as null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from .builders import DOCUMENTS_SQL, distinct_docs, player_fields, series_size, slim_players

CARD_ATTRIBUTES = [
    "player_name", "account_id", "steam_id", "hero_name", "team", "is_radiant", "win", "kills", "deaths",
    "assists", "kda", "last_hits", "denies", "net_worth", "level", "hero_damage", "hero_healing",
    "tower_damage", "teamfight_participation", "lane_role", "lane_efficiency_pct", "buyback_count",
    "rune_pickups", "obs_placed", "sen_placed",
]

LOG_FIELDS = [
    "kills_log", "damage_targets", "damage_inflictor", "damage_inflictor_received", "damage_taken",
    "purchase_log", "buyback_log", "runes_log", "position_log", "gold_t", "xp_t", "net_worth_t", "lh_t",
    "dn_t", "ability_uses", "ability_targets", "item_uses",
]

PROFILED_SERIES = ["gold_t", "xp_t", "net_worth_t"]
MATCH_LOGS = ["teamfights", "opendota_teamfights", "combat_log", "roshans", "objectives"]


def _player_type(docs: DataFrame) -> StructType:
    t = docs.schema["players"].dataType
    assert isinstance(t, ArrayType) and isinstance(t.elementType, StructType)
    return t.elementType


def _rosters(docs: DataFrame) -> DataFrame:
    """Distinct documents with only the roster (position, id, name) kept from each player."""
    roster = F.transform(slim_players(["player_id", "player_name"]),
                         lambda p, i: F.struct(i.alias("pos"), p["player_id"].alias("player_id"),
                                               p["player_name"].alias("player_name")))
    return distinct_docs(docs.select("source_file", "match_id", roster.alias("roster")))


def _hits(q: str) -> Column:
    """Per document, the first roster hit for ``q`` as (tier, position, id, name); tier 0 exact, 1 substring."""
    needle = F.lower(F.lit(q))
    indexed = F.col("roster")
    named = F.filter(indexed, lambda e: e["player_name"].isNotNull() & (e["player_name"] != ""))
    tiered = F.transform(
        named,
        lambda e: F.struct(
            F.when(F.lower(e["player_name"]) == needle, 0)
            .when(F.instr(F.lower(e["player_name"]), needle) > 0, 1).alias("tier"),
            e["pos"].alias("pos"), e["player_id"].alias("player_id"), e["player_name"].alias("player_name"),
        ),
    )
    return F.array_min(F.filter(tiered, lambda e: e["tier"].isNotNull()))


def find_player(docs: DataFrame, q: str) -> DataFrame:
    """Per document, the first roster player named ``q`` (case-insensitive), else the first containing it."""
    if not q:
        raise ValueError("search text must not be empty")
    hit = _rosters(docs).select("source_file", "match_id", _hits(q).alias("h")).filter(F.col("h").isNotNull())
    return hit.select(
        "source_file", "match_id", F.col("h.pos").cast("int").alias("roster_position"),
        F.col("h.player_id").alias("player_id"), F.col("h.player_name").alias("player_name"),
        F.when(F.col("h.tier") == 0, F.lit("exact")).otherwise(F.lit("substring")).alias("match_kind"),
    )


def match_roster(docs: DataFrame, q: str) -> DataFrame:
    """Roster names, in order, of the documents where ``q`` finds nobody."""
    if not q:
        raise ValueError("search text must not be empty")
    miss = _rosters(docs).filter(_hits(q).isNull())
    return miss.select("source_file", "match_id", F.transform("roster", lambda p: p["player_name"]).alias("names"))


def series_profile(docs: DataFrame) -> DataFrame:
    """Entries, extremes and first / middle / last entry of each player's gold, XP and net worth series."""
    p = player_fields(docs, [F.col(f"p.{n}").alias(n) for n in PROFILED_SERIES], names=PROFILED_SERIES)
    rows = []
    for name in PROFILED_SERIES:
        s = F.col(name)
        n = series_size(s)
        empty = n == 0
        rows.append(F.struct(
            F.lit(name).alias("series"), n.cast("int").alias("entries"),
            F.array_min(s).alias("min_entry"), F.array_max(s).alias("max_entry"),
            F.when(~empty, F.get(s, 0)).alias("first_entry"),
            F.when(~empty, F.get(s, F.floor(n / 2).cast("int"))).alias("middle_entry"),
            F.when(~empty, F.get(s, n - 1)).alias("last_entry"),
        ))
    return p.select("source_file", F.col("roster_position").cast("int").alias("roster_position"),
                    F.explode(F.array(*rows)).alias("r")).select("source_file", "roster_position", "r.*")


def sample_probes(docs: DataFrame) -> DataFrame:
    """Tick, position, net worth and XP at 5 fixed positions of each player's series (two bases)."""
    series = ["position_log", "net_worth_t", "xp_t"]
    p = player_fields(docs, [F.col(f"p.{n}").alias(n) for n in series], ["game_start_tick"], series)
    bases = []
    for basis in ["net_worth_t", "position_log"]:
        n = series_size(F.col(basis))
        idx = F.array(F.lit(0), F.floor(n / 4), F.floor(n / 2), F.floor(n * 3 / 4), n - 1)
        bases.append(F.struct(F.lit(basis).alias("basis"), F.when(n > 0, idx).alias("idx")))
    b = p.select("source_file", F.col("roster_position").cast("int").alias("roster_position"), "game_start_tick",
                 "position_log", "net_worth_t", "xp_t", F.explode(F.array(*bases)).alias("b"))
    pr = b.select("*", F.posexplode("b.idx").alias("probe", "sample_index"))
    i = F.col("sample_index").cast("int")
    pos = F.get(F.col("position_log"), i)
    return pr.select(
        "source_file", "roster_position", F.col("b.basis").alias("basis"), F.col("probe").cast("int").alias("probe"),
        i.alias("sample_index"), pos["tick"].alias("tick"), (pos["tick"] - F.col("game_start_tick")).alias("relative_tick"),
        pos["x"].alias("x"), pos["y"].alias("y"),
        F.get(F.col("net_worth_t"), i).alias("net_worth"), F.get(F.col("xp_t"), i).alias("xp"),
    )


def tick_rate(docs: DataFrame) -> DataFrame:
    """Tick span and estimated ticks per second (only for a positive duration)."""
    span = F.col("game_end_tick") - F.col("game_start_tick")
    docs = distinct_docs(docs.select("source_file", "match_id", "game_start_tick", "game_end_tick", "duration_seconds"))
    return docs.select(
        "source_file", "match_id", span.alias("tick_span"),
        F.when(F.col("duration_seconds") > 0, span / F.col("duration_seconds")).alias("estimated_ticks_per_second"),
    )


def _as_text(c: Column, t: DataType) -> Column:
    if isinstance(t, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def player_card(docs: DataFrame) -> DataFrame:
    """A name-value card of the scoreboard attributes of every player (absent attributes are null)."""
    ptype = _player_type(docs)
    fields = {f.name: f.dataType for f in ptype.fields}
    items = []
    for a in CARD_ATTRIBUTES:
        if a in fields:
            v = _as_text(F.col(f"p.{a}"), fields[a])
        else:
            v = F.lit(None).cast("string")
        items.append(F.struct(F.lit(a).alias("attribute"), v.alias("v")))
    p = player_fields(docs, [F.array(*items).alias("card")], names=[a for a in CARD_ATTRIBUTES if a in fields])
    e = p.select("source_file", F.col("roster_position").cast("int").alias("roster_position"),
                 F.explode("card").alias("e"))
    return e.select("source_file", "roster_position", F.col("e.attribute").alias("attribute"),
                    F.col("e.v").isNull().alias("is_null"), F.col("e.v").alias("attribute_value"))


def _profile(c: Column, t: DataType | None, preview_items: int = 3) -> Column:
    """(kind, entries, preview) of a list or map value; kind 'null' when the value is null or absent."""
    if isinstance(t, ArrayType):
        return F.struct(
            F.when(c.isNull(), F.lit("null")).otherwise(F.lit("list")).alias("kind"),
            F.when(c.isNotNull(), F.size(c)).alias("entries"),
            F.when(c.isNotNull(), F.to_json(F.slice(c, 1, preview_items))).alias("preview"),
        )
    if isinstance(t, MapType):
        first = F.slice(F.map_entries(c), 1, preview_items)
        return F.struct(
            F.when(c.isNull(), F.lit("null")).otherwise(F.lit("map")).alias("kind"),
            F.when(c.isNotNull(), F.size(c)).alias("entries"),
            F.when(c.isNotNull(), F.to_json(first)).alias("preview"),
        )
    return F.struct(F.lit("null").alias("kind"), F.lit(None).cast("int").alias("entries"),
                    F.lit(None).cast("string").alias("preview"))


def player_log_profile(docs: DataFrame) -> DataFrame:
    """Kind, number of entries and a 3-entry preview of each player's log, series and map fields."""
    fields = {f.name: f.dataType for f in _player_type(docs).fields}
    items = []
    for name in LOG_FIELDS:
        t = fields.get(name)
        col = F.col(f"p.{name}") if t is not None else F.lit(None)
        items.append(F.struct(F.lit(name).alias("field"), _profile(col, t).alias("x")))
    p = player_fields(docs, [F.array(*items).alias("logs")], names=[n for n in LOG_FIELDS if n in fields])
    e = p.select("source_file", F.col("roster_position").cast("int").alias("roster_position"),
                 F.explode("logs").alias("e"))
    return e.select("source_file", "roster_position", F.col("e.field").alias("field"), F.col("e.x.kind").alias("kind"),
                    F.col("e.x.entries").cast("int").alias("entries"), F.col("e.x.preview").alias("preview"))


def match_context(docs: DataFrame) -> DataFrame:
    """Per document: id, duration, teams, score, winner and the sizes of its match-level logs."""
    present = set(docs.columns)
    sizes = [
        (F.when(F.col(n).isNotNull(), F.size(n)) if n in present else F.lit(None)).cast("int").alias(n)
        for n in MATCH_LOGS
    ]
    winner = F.when(F.col("radiant_win"), F.lit("Radiant")).when(~F.col("radiant_win"), F.lit("Dire"))
    return distinct_docs(docs.select(
        "source_file", "match_id", "duration_seconds", "radiant_team_name", "dire_team_name", "radiant_score",
        "dire_score", winner.alias("winner"), *sizes,
    ))


# SQL over the stored tables (views named after them) stating what the
# profiles return (the search text is the default of the registered jobs); the
# tests compare the operators with these in DuckDB.
TICK_RATE_SQL = DOCUMENTS_SQL + """
SELECT source_file, match_id, game_end_tick - game_start_tick AS tick_span,
       CASE WHEN duration_seconds > 0 THEN (game_end_tick - game_start_tick) / duration_seconds END
           AS estimated_ticks_per_second
FROM docs
"""

MATCH_CONTEXT_SQL = DOCUMENTS_SQL + """
SELECT source_file, match_id, duration_seconds, radiant_team_name, dire_team_name, radiant_score, dire_score,
       CASE WHEN radiant_win THEN 'Radiant' WHEN NOT radiant_win THEN 'Dire' END AS winner,
       CAST(len(teamfights) AS INTEGER) AS teamfights, CAST(len(opendota_teamfights) AS INTEGER) AS opendota_teamfights,
       CAST(len(combat_log) AS INTEGER) AS combat_log, CAST(len(roshans) AS INTEGER) AS roshans,
       CAST(len(objectives) AS INTEGER) AS objectives
FROM docs
"""

PARSED_MATCH_SCAN_SQL = DOCUMENTS_SQL + """
SELECT d.source_file, d.expected_match_id, d.match_id, CAST(coalesce(len(d.players), 0) AS INTEGER) AS players,
       CAST(coalesce((SELECT sum(coalesce(len(x.position_log), 0)) FROM (SELECT unnest(d.players) AS x)), 0) AS BIGINT)
           AS samples
FROM docs d
"""

SERIES_PROFILE_SQL = DOCUMENTS_SQL + """, s AS (
    SELECT source_file, roster_position, 'gold_t' AS series, p.gold_t AS v FROM pl
    UNION ALL SELECT source_file, roster_position, 'xp_t', p.xp_t FROM pl
    UNION ALL SELECT source_file, roster_position, 'net_worth_t', p.net_worth_t FROM pl
)
SELECT source_file, roster_position, series, CAST(coalesce(len(v), 0) AS INTEGER) AS entries,
       list_min(v) AS min_entry, list_max(v) AS max_entry,
       CASE WHEN len(v) > 0 THEN v[1] END AS first_entry,
       CASE WHEN len(v) > 0 THEN v[len(v) // 2 + 1] END AS middle_entry,
       CASE WHEN len(v) > 0 THEN v[len(v)] END AS last_entry
FROM s
"""

SAMPLE_PROBES_SQL = DOCUMENTS_SQL + """, b AS (
    SELECT source_file, roster_position, game_start_tick, p, 'net_worth_t' AS basis, coalesce(len(p.net_worth_t), 0) AS n
    FROM pl
    UNION ALL
    SELECT source_file, roster_position, game_start_tick, p, 'position_log', coalesce(len(p.position_log), 0) FROM pl
), pr AS (
    SELECT *, unnest([0, n // 4, n // 2, (3 * n) // 4, n - 1]) AS idx,
           unnest([0, 1, 2, 3, 4]) AS probe
    FROM b WHERE n > 0
)
SELECT source_file, roster_position, basis, CAST(probe AS INTEGER) AS probe, CAST(idx AS INTEGER) AS sample_index,
       p.position_log[idx + 1].tick AS tick, p.position_log[idx + 1].tick - game_start_tick AS relative_tick,
       p.position_log[idx + 1].x AS x, p.position_log[idx + 1].y AS y,
       p.net_worth_t[idx + 1] AS net_worth, p.xp_t[idx + 1] AS xp
FROM pr
"""

_HITS_SQL = DOCUMENTS_SQL + """, hits AS (
    SELECT source_file, match_id, roster_position, p.player_id AS player_id, p.player_name AS player_name,
           CASE WHEN lower(p.player_name) = lower('{q}') THEN 0
                WHEN contains(lower(p.player_name), lower('{q}')) THEN 1 END AS tier
    FROM pl WHERE p.player_name IS NOT NULL AND p.player_name <> ''
), best AS (
    SELECT * FROM hits WHERE tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY tier, roster_position) = 1
)
"""


def find_player_sql(q: str) -> str:
    return _HITS_SQL.format(q=q.replace("'", "''")) + """
SELECT source_file, match_id, roster_position, player_id, player_name,
       CASE WHEN tier = 0 THEN 'exact' ELSE 'substring' END AS match_kind
FROM best
"""


def match_roster_sql(q: str) -> str:
    return _HITS_SQL.format(q=q.replace("'", "''")) + """
SELECT source_file, match_id, list_transform(players, lambda x: x.player_name) AS names
FROM docs WHERE source_file NOT IN (SELECT source_file FROM best)
"""
