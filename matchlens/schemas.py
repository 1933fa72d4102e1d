"""Declared schemas of every table the library reads or writes.

Types are fixed here instead of being inferred per file, so that a column keeps
its type across matches, files and runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, D, S, B = LongType(), DoubleType(), StringType(), BooleanType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 22 match scalars, in stored order.
MATCH_FIELDS = [
    ("match_id", L), ("league_id", L), ("duration_seconds", D), ("duration_minutes", D),
    ("pre_game_duration", D), ("radiant_team_id", L), ("radiant_team_name", S),
    ("radiant_team_tag", S), ("dire_team_id", L), ("dire_team_name", S), ("dire_team_tag", S),
    ("radiant_score", L), ("dire_score", L), ("radiant_win", B), ("first_blood_time", L),
    ("game_mode", L), ("game_start_tick", L), ("game_end_tick", L),
    ("tower_status_radiant", L), ("tower_status_dire", L),
    ("barracks_status_radiant", L), ("barracks_status_dire", L),
]
MATCH = _struct(*MATCH_FIELDS)

# The 27 scoreboard fields of a player, i.e. the player_matches columns without match_id.
PLAYER_FIELDS = [
    ("player_id", L), ("account_id", L), ("steam_id", L), ("player_name", S), ("team", L),
    ("is_radiant", B), ("hero_id", L), ("hero_name", S), ("win", L), ("kills", L),
    ("deaths", L), ("assists", L), ("kda", D), ("last_hits", L), ("denies", L),
    ("net_worth", L), ("level", L), ("hero_damage", L), ("hero_healing", L),
    ("tower_damage", L), ("buyback_count", L), ("rune_pickups", L), ("obs_placed", L),
    ("sen_placed", L), ("lane_role", L), ("lane_efficiency_pct", D),
    ("teamfight_participation", D),
]
PLAYER_MATCH = _struct(("match_id", L), *PLAYER_FIELDS)

PLAYER_TIMESERIES_FIELDS = [
    ("match_id", L), ("player_id", L), ("account_id", L), ("player_name", S), ("hero_id", L),
    ("hero_name", S), ("is_radiant", B), ("sample_index", L), ("tick", L),
    ("game_time_seconds", D), ("game_time_minutes", D), ("x", D), ("y", D),
    ("net_worth", L), ("xp", L),
]
PLAYER_TIMESERIES = _struct(*PLAYER_TIMESERIES_FIELDS)

SILVER = {
    "matches": MATCH,
    "player_matches": PLAYER_MATCH,
    "player_timeseries": PLAYER_TIMESERIES,
}

_POSITION = StructType([StructField("tick", L), StructField("x", D), StructField("y", D)])
_COUNTS = MapType(S, L)
_NESTED_COUNTS = MapType(S, MapType(S, L))

# Per-player series, logs and maps of a decoded match document.
PLAYER_DETAIL_FIELDS = [
    ("position_log", ArrayType(_POSITION)),
    ("net_worth_t", ArrayType(L)), ("xp_t", ArrayType(L)), ("gold_t", ArrayType(L)),
    ("lh_t", ArrayType(L)), ("dn_t", ArrayType(L)),
    ("kills_log", ArrayType(S)), ("purchase_log", ArrayType(S)),
    ("buyback_log", ArrayType(S)), ("runes_log", ArrayType(S)),
    ("damage_inflictor", _COUNTS), ("damage_inflictor_received", _COUNTS),
    ("damage_taken", _COUNTS), ("ability_uses", _COUNTS), ("item_uses", _COUNTS),
    ("damage_targets", _NESTED_COUNTS), ("ability_targets", _NESTED_COUNTS),
]
PARSED_PLAYER = _struct(*PLAYER_FIELDS, *PLAYER_DETAIL_FIELDS)

MATCH_LOG_FIELDS = ["teamfights", "opendota_teamfights", "combat_log", "roshans", "objectives"]

# A decoded match document: the match scalars (with the decoder's ``leagueid``), the
# match-level JSON logs and the nested players.
PARSED_MATCH = _struct(
    ("source_file", S),
    *[("leagueid" if n == "league_id" else n, t) for n, t in MATCH_FIELDS],
    *[(n, ArrayType(S)) for n in MATCH_LOG_FIELDS],
    ("players", ArrayType(PARSED_PLAYER)),
)

LEAGUE_MATCHES = _struct(
    ("league_id", L), ("fetched_at", TimestampType()), ("list_position", IntegerType()),
    ("record", S),
)

# Fields of one league listing record that the discovery jobs use.
LEAGUE_RECORD = _struct(
    ("match_id", L), ("start_time", L), ("radiant_team_id", L), ("radiant_team_name", S),
    ("dire_team_id", L), ("dire_team_name", S),
)

MATCH_DOCUMENTS = _struct(("file_name", S), ("landed_at", TimestampType()), ("body", S))

REPLAY_FILES = _struct(
    ("path", S), ("modification_time", TimestampType()), ("length", L), ("content", BinaryType()),
)

CAMP_ZONES = StructType([
    StructField("zone_order", IntegerType()), StructField("id", L), StructField("type", S),
    StructField("center", StructType([StructField("x", D), StructField("y", D)])),
    StructField("zone", StructType([StructField("rx", D), StructField("ry", D)])),
])

MAP_BOUNDS = _struct(("xmin", D), ("xmax", D), ("ymin", D), ("ymax", D))

WARD_PLACEMENTS = _struct(
    ("match_id", L), ("ward_index", L), ("player_id", L), ("is_radiant", B), ("ward_type", S),
    ("placed_seconds", D), ("removed_seconds", D), ("x", D), ("y", D), ("vision_radius", D),
)

TABLES = {
    **SILVER,
    "ward_placements": WARD_PLACEMENTS,
    "parsed_matches": PARSED_MATCH,
    "league_matches": LEAGUE_MATCHES,
    "match_documents": MATCH_DOCUMENTS,
    "replay_files": REPLAY_FILES,
    "camp_zones": CAMP_ZONES,
    "map_bounds": MAP_BOUNDS,
}

# Rows produced by every data-quality check.
CHECK = _struct(
    ("match_id", L), ("dataset", S), ("rule", S), ("severity", S), ("observed", S),
)

# Rows produced by the replay decompression job.
DECOMPRESSED = _struct(
    ("path", S), ("match_id", L), ("codec", S), ("ok", B), ("n_bytes", L),
    ("content", BinaryType()), ("error", S),
)
