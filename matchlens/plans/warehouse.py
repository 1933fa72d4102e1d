"""Jobs over the validated tables: views, leaderboards, audits and maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import discovery, identities, leaderboards, matchups, ratings
from ..sources.tables import read_silver, read_table


def register_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register ``matches``, ``player_matches`` and ``player_timeseries`` as temporary views."""
    tables = read_silver(spark, root)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def silver_scan(spark: SparkSession, root: str) -> DataFrame:
    """Register the three views and report each one's stored rows and distinct match ids."""
    tables = register_views(spark, root)
    parts = [
        spark.table(name).agg(
            F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("match_id").alias("match_count"),
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kills_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The documented ad-hoc SQL query, run over the registered views."""
    register_views(spark, root)
    return spark.sql(leaderboards.KILLS_BY_NAME_SQL)


def _pm(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_matches")


def _m(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matches")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.dataset_summary(_m(spark, root), _pm(spark, root))


def draft_pair_report(spark: SparkSession, root: str) -> DataFrame:
    return matchups.draft_pairs(_pm(spark, root))


def top_kills(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.top_kills(_pm(spark, root))


def top_net_worth(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.top_net_worth(_pm(spark, root), _m(spark, root))


def net_worth_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.net_worth_per_minute(_pm(spark, root), _m(spark, root))


def damage_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.damage_efficiency(_pm(spark, root))


def teamfight_participation(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.teamfight_participation(_pm(spark, root))


def low_economy_impact(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.low_economy_impact(_pm(spark, root))


def hero_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.hero_leaderboard(_pm(spark, root))


def player_career(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.player_career(_pm(spark, root), _m(spark, root))


def ingested_matches(spark: SparkSession, root: str) -> DataFrame:
    t = read_silver(spark, root)
    return discovery.ingested_matches(t["matches"], t["player_matches"], t["player_timeseries"])


def _audit_rows(df: DataFrame, rules: list) -> DataFrame:
    fired = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select("match_id", F.explode(fired).alias("r")).select("match_id", "r.rule", "r.severity", "r.observed")


def _r(name: str, severity: str, fired, observed) -> Column:
    return F.when(fired, F.struct(F.lit(name).alias("rule"), F.lit(severity).alias("severity"),
                                  observed.cast("string").alias("observed")))


def silver_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Re-run the quality rules over the stored tables; one row per match and broken rule.

    Each table is aggregated once by match (the samples through a per-player pass
    that also finds repeated sample keys); a match missing from some table is
    reported as 'incomplete' and its other rules are checked only where it exists.
    """
    t = read_silver(spark, root)
    m = t["matches"].filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("radiant_win").isNull()).alias("win_null"),
        F.count_if(F.col("duration_seconds").isNull()).alias("dur_null"),
    )
    lep = F.col("lane_efficiency_pct")
    pm = t["player_matches"].filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hero_id").isNull()).alias("hero_null"),
        F.count_if(F.col("account_id").isNull()).alias("acct_null"),
        F.count_if((lep < 0) | (lep > 100)).alias("lep_out"),
    )
    ts = t["player_timeseries"].filter(F.col("match_id").isNotNull()).select(
        "match_id", "player_id", "sample_index", "net_worth", "xp"
    )
    w = Window.partitionBy("match_id", "player_id").orderBy("sample_index")
    per_player = ts.withColumn("_dup", F.lag("sample_index").over(w) == F.col("sample_index")).groupBy(
        "match_id", "player_id"
    ).agg(
        F.count_if(F.col("_dup")).alias("dups"),
        F.count_if(F.col("net_worth").isNull()).alias("nw_null"),
        F.count_if(F.col("xp").isNull()).alias("xp_null"),
    )
    s = per_player.groupBy("match_id").agg(
        F.count("player_id").alias("players"), F.sum("dups").alias("dups"),
        F.sum("nw_null").alias("nw_null"), F.sum("xp_null").alias("xp_null"),
    )
    ids = (
        m.select("match_id", F.lit(1).alias("_t"))
        .unionByName(pm.select("match_id", F.lit(2).alias("_t")))
        .unionByName(s.select("match_id", F.lit(4).alias("_t")))
        .groupBy("match_id").agg(F.bit_or("_t").alias("_tables"))
    )
    missing = F.concat_ws(
        ",",
        F.when((F.col("_tables").bitwiseAND(1)) == 0, F.lit("matches")),
        F.when((F.col("_tables").bitwiseAND(2)) == 0, F.lit("player_matches")),
        F.when((F.col("_tables").bitwiseAND(4)) == 0, F.lit("player_timeseries")),
    )
    incomplete = _audit_rows(ids, [_r("incomplete", "error", F.col("_tables") != 7, F.concat(F.lit("missing from "), missing))])
    m_rows = _audit_rows(m, [
        _r("match_rows", "error", F.col("n") != 1, F.format_string("%d rows", "n")),
        _r("radiant_win_null", "warning", F.col("win_null") > 0, F.format_string("%d null", "win_null")),
        _r("duration_null", "warning", F.col("dur_null") > 0, F.format_string("%d null", "dur_null")),
    ])
    pm_rows = _audit_rows(pm, [
        _r("player_rows", "error", F.col("n") != 10, F.format_string("%d rows", "n")),
        _r("hero_id_null", "error", F.col("hero_null") > 0, F.format_string("%d null", "hero_null")),
        _r("account_id_null", "warning", F.col("acct_null") > 0, F.format_string("%d null", "acct_null")),
        _r("lane_efficiency_range", "note", F.col("lep_out") > 0, F.format_string("%d outside 0-100", "lep_out")),
    ])
    ts_rows = _audit_rows(s, [
        _r("player_count", "error", F.col("players") != 10, F.format_string("%d players", "players")),
        _r("duplicate_sample", "error", F.col("dups") > 0, F.format_string("%d repeated keys", "dups")),
        _r("net_worth_null", "warning", F.col("nw_null") > 0, F.format_string("%d null", "nw_null")),
        _r("xp_null", "warning", F.col("xp_null") > 0, F.format_string("%d null", "xp_null")),
    ])
    return incomplete.unionByName(m_rows).unionByName(pm_rows).unionByName(ts_rows)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_ratings(read_table(spark, root, "matches"))


# SQL over the stored tables (views named after them) stating what the view
# summary returns; the tests compare the job with it in DuckDB.

SILVER_SCAN_SQL = """
SELECT 'matches' AS view_name, count(*) AS row_count, count(DISTINCT match_id) AS match_count FROM matches
UNION ALL SELECT 'player_matches', count(*), count(DISTINCT match_id) FROM player_matches
UNION ALL SELECT 'player_timeseries', count(*), count(DISTINCT match_id) FROM player_timeseries
"""


def player_identities(spark: SparkSession, root: str) -> DataFrame:
    return identities.player_identities(read_table(spark, root, "player_matches"), read_table(spark, root, "matches"))
