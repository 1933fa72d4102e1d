"""Data-quality checks on built documents, and the gate that decides what may be written.

Every check returns rows ``(match_id, dataset, rule, severity, observed)`` keyed
by the expected match id. ``error`` rows keep a match out of all three tables;
``warning`` and ``note`` rows never block a write.

Sample-level rules are evaluated on the player elements with array predicates
(``exists``, sizes) instead of on exploded samples: the answers are the same,
but nothing proportional to the sample count is materialised or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .builders import DOCUMENTS_SQL, distinct_docs, player_fields, series_size

ERROR, WARNING, NOTE = "error", "warning", "note"


def _rule(name: str, severity: str, fired: Column, observed: Column) -> Column:
    return F.when(
        fired,
        F.struct(F.lit(name).alias("rule"), F.lit(severity).alias("severity"), observed.cast("string").alias("observed")),
    )


def _doc_facts(docs: DataFrame) -> DataFrame:
    """Per expected id: documents, null ids, null winners and durations, mismatching decoded ids."""
    bad = F.col("match_id").isNull() | (F.col("match_id") != F.col("expected_match_id"))
    d = distinct_docs(docs.select("source_file", "expected_match_id", "match_id", "radiant_win", "duration_seconds"))
    return d.groupBy("expected_match_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("match_id").isNull()).alias("doc_id_null"),
        F.count_if(F.col("radiant_win").isNull()).alias("win_null"),
        F.count_if(F.col("duration_seconds").isNull()).alias("dur_null"),
        F.count_if(bad).alias("mismatched"),
        F.min(F.when(bad, F.col("match_id"))).alias("bad_min"),
        F.max(F.when(bad, F.col("match_id"))).alias("bad_max"),
        F.count_if(F.col("match_id").isNull()).alias("bad_null"),
    )


def _player_rows(docs: DataFrame) -> DataFrame:
    """Every distinct player element with its scoreboard nulls and the sample-level facts of its built rows.

    The facts are computed from the arrays before copies are removed, so only a
    few numbers per player cross the shuffle.
    """
    sizes = [series_size(F.col(f"p.{s}")) for s in ("position_log", "net_worth_t", "xp_t")]
    aligned = (sizes[0] == sizes[1]) & (sizes[1] == sizes[2])
    built = aligned & (sizes[0] > 0)
    fields = [
        F.col("p.player_id").alias("player_id"),
        F.col("p.hero_id").isNull().alias("hero_null"),
        F.col("p.account_id").isNull().alias("acct_null"),
        sizes[0].alias("position_log_len"), sizes[1].alias("net_worth_t_len"), sizes[2].alias("xp_t_len"),
        F.when(aligned, sizes[0]).otherwise(F.lit(0)).alias("sample_rows"),
        F.when(built, F.size(F.filter("p.position_log", lambda e: e["tick"].isNull()))).otherwise(0).alias("tick_null"),
        F.when(built, F.size(F.filter("p.net_worth_t", lambda v: v.isNull()))).otherwise(0).alias("nw_null"),
        F.when(built, F.size(F.filter("p.xp_t", lambda v: v.isNull()))).otherwise(0).alias("xp_null"),
        F.col("p.player_name").alias("player_name"), F.col("p.hero_name").alias("hero_name"),
        F.col("p.lane_efficiency_pct").alias("lane_efficiency_pct"),
    ]
    names = ["player_id", "hero_id", "account_id", "position_log", "net_worth_t", "xp_t", "player_name", "hero_name",
             "lane_efficiency_pct"]
    return player_fields(docs, fields, names=names)


def _player_facts(rows: DataFrame) -> DataFrame:
    """Per expected id, from the player elements aggregated first per sample key (match_id, player_id).

    Built players sharing a sample key repeat exactly the indexes below the
    second-longest of their series, so the repeated keys of a sample key are that
    second length (found by ranking within the key, which reuses the
    aggregate's partitioning); the distinct sampled players are the keys with
    built rows.
    """
    key = ["expected_match_id", "match_id", "player_id"]
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("sample_rows").desc(), F.col("roster_position")))
    rows = rows.withColumn("_rank", rank)
    key_null = F.col("match_id").isNull() | F.col("player_id").isNull()
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(F.col("hero_null")).alias("hero_null"),
        F.count_if(F.col("acct_null")).alias("acct_null"),
        F.sum("sample_rows").alias("sample_rows"),
        F.sum(F.when(F.col("_rank") == 2, F.col("sample_rows")).otherwise(0)).alias("second"),
        F.sum("tick_null").alias("tick_null"),
        F.sum("nw_null").alias("nw_null"),
        F.sum("xp_null").alias("xp_null"),
    ).withColumn("key_null", key_null)
    return per_key.groupBy("expected_match_id").agg(
        F.sum("elements").alias("players_found"),
        F.sum(F.when(F.col("match_id").isNull(), F.col("elements")).otherwise(0)).alias("pm_id_null"),
        F.sum("hero_null").alias("hero_null"),
        F.sum("acct_null").alias("acct_null"),
        F.sum("sample_rows").alias("rows"),
        F.sum(F.when(F.col("key_null"), F.col("sample_rows")).otherwise(0)).alias("key_rows_null"),
        F.sum("tick_null").alias("tick_null"),
        F.count_distinct(F.when(F.col("sample_rows") > 0, F.col("player_id"))).alias("players"),
        F.sum("nw_null").alias("nw_null"),
        F.sum("xp_null").alias("xp_null"),
        F.sum("second").alias("repeated"),
    )


FACT_COUNTS = ["players_found", "pm_id_null", "hero_null", "acct_null", "rows", "key_rows_null", "tick_null",
               "players", "nw_null", "xp_null", "repeated"]


def match_facts(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per expected id with every count the match-level rules look at."""
    rows = _player_rows(docs) if rows is None else rows
    facts = _doc_facts(docs).join(_player_facts(rows), "expected_match_id", "left")
    return facts.fillna(0, FACT_COUNTS)


def _c(name: str) -> Column:
    return F.col(name)


def _decoded_ids() -> Column:
    """'decoded match_id <smallest>[..<largest>][,null]' over the mismatching documents (fixed size)."""
    lo, hi = F.col("bad_min").cast("string"), F.col("bad_max").cast("string")
    ids = F.when(F.col("bad_min").isNull(), F.lit("null")).otherwise(
        F.concat(lo, F.when(F.col("bad_max") != F.col("bad_min"), F.concat(F.lit(".."), hi)).otherwise(F.lit("")),
                 F.when(F.col("bad_null") > 0, F.lit(",null")).otherwise(F.lit("")))
    )
    return F.concat(F.lit("decoded match_id "), ids)


def _match_rule_rows(facts: DataFrame) -> DataFrame:
    some = _c("rows") > 0
    rules = [
        ("match", _rule("match_identity", ERROR, _c("mismatched") > 0, _decoded_ids())),
        ("match", _rule("match_rows", ERROR, _c("docs") != 1, F.format_string("%d rows", "docs"))),
        ("match", _rule("match_id_null", ERROR, _c("doc_id_null") > 0, F.format_string("%d null", "doc_id_null"))),
        ("match", _rule("radiant_win_null", WARNING, _c("win_null") > 0, F.format_string("%d null", "win_null"))),
        ("match", _rule("duration_null", WARNING, _c("dur_null") > 0, F.format_string("%d null", "dur_null"))),
        ("player_match", _rule("player_rows", ERROR, _c("players_found") != 10,
                               F.format_string("%d rows", "players_found"))),
        ("player_match", _rule("hero_id_null", ERROR, _c("hero_null") > 0, F.format_string("%d null", "hero_null"))),
        ("player_match", _rule("match_id_null", ERROR, _c("pm_id_null") > 0, F.format_string("%d null", "pm_id_null"))),
        ("player_match", _rule("account_id_null", WARNING, _c("acct_null") > 0,
                               F.format_string("%d null", "acct_null"))),
        ("player_timeseries", _rule("no_samples", ERROR, ~some, F.lit("0 rows"))),
        ("player_timeseries", _rule("key_null", ERROR, some & (_c("key_rows_null") > 0),
                                    F.format_string("%d rows", "key_rows_null"))),
        ("player_timeseries", _rule("tick_null", ERROR, some & (_c("tick_null") > 0),
                                    F.format_string("%d rows", "tick_null"))),
        ("player_timeseries", _rule("player_count", ERROR, some & (_c("players") != 10),
                                    F.format_string("%d players", "players"))),
        ("player_timeseries", _rule("net_worth_null", WARNING, some & (_c("nw_null") > 0),
                                    F.format_string("%d rows", "nw_null"))),
        ("player_timeseries", _rule("xp_null", WARNING, some & (_c("xp_null") > 0), F.format_string("%d rows", "xp_null"))),
        ("player_timeseries", _rule("duplicate_sample", ERROR, _c("repeated") > 0,
                                    F.format_string("%d repeated keys", "repeated"))),
    ]
    tagged = [F.when(r.isNotNull(), F.struct(F.lit(d).alias("dataset"), r.alias("r"))) for d, r in rules]
    fired = F.filter(F.array(*tagged), lambda t: t.isNotNull())
    return facts.select(F.col("expected_match_id").alias("match_id"), F.explode(fired).alias("t")).select(
        "match_id", "t.dataset", "t.r.rule", "t.r.severity", "t.r.observed"
    )


def _of(checks: DataFrame, dataset: str, *rules: str) -> DataFrame:
    return checks.filter((F.col("dataset") == dataset) & F.col("rule").isin(*rules))


def check_match_identity(docs: DataFrame) -> DataFrame:
    """Documents whose decoded match id is null or differs from the id in the file name."""
    return _of(_match_rule_rows(match_facts(docs)), "match", "match_identity")


def check_match(docs: DataFrame) -> DataFrame:
    """Per expected id: exactly one match row with an id; a missing winner or duration warns."""
    return _of(_match_rule_rows(match_facts(docs)), "match", "match_rows", "match_id_null", "radiant_win_null",
               "duration_null")


def check_player_match(docs: DataFrame) -> DataFrame:
    """Per expected id: ten player rows with hero and match ids; a missing account id warns."""
    return _of(_match_rule_rows(match_facts(docs)), "player_match", "player_rows", "hero_id_null", "match_id_null",
               "account_id_null")


def check_timeseries(docs: DataFrame) -> DataFrame:
    """Per expected id: samples present, keys and ticks present, ten players; null net worth or XP warns."""
    return _of(_match_rule_rows(match_facts(docs)), "player_timeseries", "no_samples", "key_null", "tick_null",
               "player_count", "net_worth_null", "xp_null")


def duplicate_samples(docs: DataFrame) -> DataFrame:
    """Expected ids whose built samples repeat a (match_id, player_id, sample_index) key."""
    return _of(_match_rule_rows(match_facts(docs)), "player_timeseries", "duplicate_sample")


def check_series_lengths(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Players whose position, net worth and XP series differ in length (a null series has size 0)."""
    p = (_player_rows(docs) if rows is None else rows).filter(
        (F.col("position_log_len") != F.col("net_worth_t_len")) | (F.col("net_worth_t_len") != F.col("xp_t_len"))
    )
    return p.select(
        F.col("expected_match_id").alias("match_id"),
        F.col("player_id"),
        F.col("position_log_len").alias("position_len"),
        F.col("net_worth_t_len").alias("net_worth_len"),
        F.col("xp_t_len").alias("xp_len"),
        F.lit(ERROR).alias("severity"),
    )


def series_length_checks(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The series-length findings as check rows (one per player)."""
    s = check_series_lengths(docs, rows)
    return s.select(
        "match_id", F.lit("player_timeseries").alias("dataset"), F.lit("series_lengths").alias("rule"),
        "severity",
        F.format_string("player %s: position_log=%d net_worth_t=%d xp_t=%d",
                        F.coalesce(F.col("player_id").cast("string"), F.lit("null")),
                        "position_len", "net_worth_len", "xp_len").alias("observed"),
    )


def lane_efficiency_outliers(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Player rows with lane efficiency below 0 or above 100 (0, 100 and nulls are not noted)."""
    p = _player_rows(docs) if rows is None else rows
    out = F.col("lane_efficiency_pct")
    return p.filter((out < 0) | (out > 100)).select(
        F.col("expected_match_id").alias("match_id"), "player_id", "player_name", "hero_name", "lane_efficiency_pct",
        F.lit(NOTE).alias("severity"),
    )


def lane_efficiency_checks(docs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    o = lane_efficiency_outliers(docs, rows)
    return o.select(
        "match_id", F.lit("player_match").alias("dataset"), F.lit("lane_efficiency_range").alias("rule"),
        "severity",
        F.format_string("player %s", F.coalesce(F.col("player_id").cast("string"), F.lit("null"))).alias("observed"),
    )


def ingest_summary(docs: DataFrame) -> DataFrame:
    """Per expected id: documents, player elements, sample rows that would be built and distinct players."""
    f = match_facts(docs)
    return f.select(
        F.col("expected_match_id").alias("match_id"), F.col("docs").alias("documents"),
        F.col("players_found").cast("bigint").alias("players_found"),
        F.col("rows").cast("bigint").alias("sample_rows"),
        F.col("players").cast("bigint").alias("distinct_players"),
    )


def all_checks(docs: DataFrame) -> DataFrame:
    """Every check row of every expected id: match-level rules plus per-player findings.

    The three parts read the same distinct player rows, so Spark computes and
    shuffles them once and reuses the exchange.
    """
    rows = _player_rows(docs)
    return (
        _match_rule_rows(match_facts(docs, rows))
        .unionByName(series_length_checks(docs, rows))
        .unionByName(lane_efficiency_checks(docs, rows))
    )


def quality_gate(docs: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """One row per expected id: accepted when no check reports an error, with counts per severity."""
    checks = all_checks(docs) if checks is None else checks
    counts = checks.groupBy("match_id").agg(
        F.count_if(F.col("severity") == ERROR).alias("errors"),
        F.count_if(F.col("severity") == WARNING).alias("warnings"),
        F.count_if(F.col("severity") == NOTE).alias("notes"),
    )
    ids = docs.select(F.col("expected_match_id").alias("match_id")).distinct()
    j = ids.join(counts, "match_id", "left").fillna(0, ["errors", "warnings", "notes"])
    return j.select("match_id", (F.col("errors") == 0).alias("accepted"), "errors", "warnings", "notes")


# SQL over the stored tables (views named after them) stating what the checks
# return; the tests compare the operators with these in DuckDB.

CHECK_SERIES_LENGTHS_SQL = DOCUMENTS_SQL + """
SELECT expected_match_id AS match_id, p.player_id AS player_id, CAST(n_pos AS INTEGER) AS position_len,
       CAST(n_nw AS INTEGER) AS net_worth_len, CAST(n_xp AS INTEGER) AS xp_len, 'error' AS severity
FROM sized WHERE NOT (n_pos = n_nw AND n_nw = n_xp)
"""

LANE_EFFICIENCY_OUTLIERS_SQL = DOCUMENTS_SQL + """
SELECT expected_match_id AS match_id, p.player_id AS player_id, p.player_name AS player_name,
       p.hero_name AS hero_name, p.lane_efficiency_pct AS lane_efficiency_pct, 'note' AS severity
FROM pl WHERE p.lane_efficiency_pct < 0 OR p.lane_efficiency_pct > 100
"""

INGEST_SUMMARY_SQL = DOCUMENTS_SQL + """
SELECT d.expected_match_id AS match_id, d.documents, d.players_found,
       coalesce(b.sample_rows, 0) AS sample_rows, coalesce(b.distinct_players, 0) AS distinct_players
FROM (SELECT expected_match_id, count(*) AS documents, CAST(sum(coalesce(len(players), 0)) AS BIGINT) AS players_found
      FROM docs GROUP BY 1) d
LEFT JOIN (SELECT expected_match_id, count(*) AS sample_rows, count(DISTINCT player_id) AS distinct_players
           FROM built GROUP BY 1) b USING (expected_match_id)
"""

CHECK_RULES_SQL = DOCUMENTS_SQL + """, ids AS (
    SELECT DISTINCT expected_match_id FROM docs
), m AS (
    SELECT expected_match_id, count(*) AS n, count(*) FILTER (WHERE match_id IS NULL) AS id_null,
           count(*) FILTER (WHERE radiant_win IS NULL) AS win_null,
           count(*) FILTER (WHERE duration_seconds IS NULL) AS dur_null
    FROM docs GROUP BY 1
), pm AS (
    SELECT i.expected_match_id, count(pl.p) AS n,
           count(*) FILTER (WHERE pl.p IS NOT NULL AND pl.p.hero_id IS NULL) AS hero_null,
           count(*) FILTER (WHERE pl.p IS NOT NULL AND pl.match_id IS NULL) AS id_null,
           count(*) FILTER (WHERE pl.p IS NOT NULL AND pl.p.account_id IS NULL) AS acct_null
    FROM ids i LEFT JOIN pl USING (expected_match_id) GROUP BY 1
), ts AS (
    SELECT i.expected_match_id, count(b.expected_match_id) AS n,
           count(*) FILTER (WHERE b.expected_match_id IS NOT NULL AND (b.match_id IS NULL OR b.player_id IS NULL))
               AS key_null,
           count(*) FILTER (WHERE b.expected_match_id IS NOT NULL AND b.tick IS NULL) AS tick_null,
           count(DISTINCT b.player_id) AS players,
           count(*) FILTER (WHERE b.expected_match_id IS NOT NULL AND b.net_worth IS NULL) AS nw_null,
           count(*) FILTER (WHERE b.expected_match_id IS NOT NULL AND b.xp IS NULL) AS xp_null
    FROM ids i LEFT JOIN built b USING (expected_match_id) GROUP BY 1
), dup AS (
    SELECT expected_match_id, count(*) AS repeated FROM (
        SELECT expected_match_id, match_id, player_id, sample_index FROM built
        GROUP BY ALL HAVING count(*) > 1) GROUP BY 1
), ident AS (
    SELECT expected_match_id,
           CASE WHEN min(match_id) IS NULL THEN 'null'
                ELSE CAST(min(match_id) AS VARCHAR)
                     || CASE WHEN max(match_id) <> min(match_id) THEN '..' || CAST(max(match_id) AS VARCHAR) ELSE '' END
                     || CASE WHEN count(*) FILTER (WHERE match_id IS NULL) > 0 THEN ',null' ELSE '' END END AS ids
    FROM docs WHERE match_id IS NULL OR match_id <> expected_match_id GROUP BY 1
), rules AS (
    SELECT expected_match_id AS match_id, 'match' AS dataset, 'match_identity' AS rule, 'error' AS severity,
           'decoded match_id ' || ids AS observed FROM ident
    UNION ALL SELECT expected_match_id, 'match', 'match_rows', 'error', printf('%d rows', n) FROM m WHERE n <> 1
    UNION ALL SELECT expected_match_id, 'match', 'match_id_null', 'error', printf('%d null', id_null)
        FROM m WHERE id_null > 0
    UNION ALL SELECT expected_match_id, 'match', 'radiant_win_null', 'warning', printf('%d null', win_null)
        FROM m WHERE win_null > 0
    UNION ALL SELECT expected_match_id, 'match', 'duration_null', 'warning', printf('%d null', dur_null)
        FROM m WHERE dur_null > 0
    UNION ALL SELECT expected_match_id, 'player_match', 'player_rows', 'error', printf('%d rows', n)
        FROM pm WHERE n <> 10
    UNION ALL SELECT expected_match_id, 'player_match', 'hero_id_null', 'error', printf('%d null', hero_null)
        FROM pm WHERE hero_null > 0
    UNION ALL SELECT expected_match_id, 'player_match', 'match_id_null', 'error', printf('%d null', id_null)
        FROM pm WHERE id_null > 0
    UNION ALL SELECT expected_match_id, 'player_match', 'account_id_null', 'warning', printf('%d null', acct_null)
        FROM pm WHERE acct_null > 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'no_samples', 'error', '0 rows' FROM ts WHERE n = 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'key_null', 'error', printf('%d rows', key_null)
        FROM ts WHERE n > 0 AND key_null > 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'tick_null', 'error', printf('%d rows', tick_null)
        FROM ts WHERE n > 0 AND tick_null > 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'player_count', 'error', printf('%d players', players)
        FROM ts WHERE n > 0 AND players <> 10
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'net_worth_null', 'warning', printf('%d rows', nw_null)
        FROM ts WHERE n > 0 AND nw_null > 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'xp_null', 'warning', printf('%d rows', xp_null)
        FROM ts WHERE n > 0 AND xp_null > 0
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'duplicate_sample', 'error',
        printf('%d repeated keys', repeated) FROM dup
    UNION ALL SELECT expected_match_id, 'player_timeseries', 'series_lengths', 'error',
        printf('player %s: position_log=%d net_worth_t=%d xp_t=%d', coalesce(CAST(p.player_id AS VARCHAR), 'null'),
               n_pos, n_nw, n_xp)
        FROM sized WHERE NOT (n_pos = n_nw AND n_nw = n_xp)
    UNION ALL SELECT expected_match_id, 'player_match', 'lane_efficiency_range', 'note',
        printf('player %s', coalesce(CAST(p.player_id AS VARCHAR), 'null'))
        FROM pl WHERE p.lane_efficiency_pct < 0 OR p.lane_efficiency_pct > 100
)
"""


def _rules_of(*datasets_rules: tuple[str, str]) -> str:
    cond = " OR ".join(f"(dataset = '{d}' AND rule = '{r}')" for d, r in datasets_rules)
    return CHECK_RULES_SQL + f"SELECT match_id, dataset, rule, severity, observed FROM rules WHERE {cond}"


CHECK_MATCH_IDENTITY_SQL = _rules_of(("match", "match_identity"))
CHECK_MATCH_SQL = _rules_of(("match", "match_rows"), ("match", "match_id_null"), ("match", "radiant_win_null"),
                            ("match", "duration_null"))
CHECK_PLAYER_MATCH_SQL = _rules_of(("player_match", "player_rows"), ("player_match", "hero_id_null"),
                                   ("player_match", "match_id_null"), ("player_match", "account_id_null"))
CHECK_TIMESERIES_SQL = _rules_of(*[("player_timeseries", r) for r in
                                   ("no_samples", "key_null", "tick_null", "player_count", "net_worth_null", "xp_null")])
DUPLICATE_SAMPLES_SQL = _rules_of(("player_timeseries", "duplicate_sample"))

QUALITY_GATE_SQL = CHECK_RULES_SQL + """
SELECT i.expected_match_id AS match_id, count(r.severity) FILTER (WHERE r.severity = 'error') = 0 AS accepted,
       count(r.severity) FILTER (WHERE r.severity = 'error') AS errors,
       count(r.severity) FILTER (WHERE r.severity = 'warning') AS warnings,
       count(r.severity) FILTER (WHERE r.severity = 'note') AS notes
FROM ids i LEFT JOIN rules r ON r.match_id = i.expected_match_id
GROUP BY 1
"""
