"""Discovery and incremental-ingest planning over the raw landings and validated tables.

The league listing is stored as JSON records of fetched pages; a match is
described by its record from the latest fetch (ties: lowest list position).
Status questions are answered with joins against the set of ingested ids, never
with per-match loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .ordering import sequence_number

RAW_NAME = r"^(\d+)\.json$"
LANDED_REPLAY = r"(?:^|/)landing/replays/(\d+)\.dem\.bz2$"
STAGED_REPLAY = r"(?:^|/)staging/replays/(\d+)\.dem$"


def league_scan(league_matches: DataFrame) -> DataFrame:
    """Typed rows of the stored listing pages, one per (league, fetch, position); copies count once."""
    pages = league_matches.dropDuplicates(["league_id", "fetched_at", "list_position"])
    rec = F.from_json(F.col("record"), schemas.LEAGUE_RECORD)
    return pages.select("league_id", "fetched_at", "list_position", rec.alias("r")).select(
        "league_id", "fetched_at", "list_position", "r.*"
    )


def listing(league_matches: DataFrame) -> DataFrame:
    """One row per listed match id, from its latest fetched record (ties: lowest list position)."""
    rows = league_scan(league_matches).filter(F.col("match_id").isNotNull())
    pick = F.max_by(
        F.struct(*[F.col(n) for n in schemas.LEAGUE_RECORD.fieldNames() if n != "match_id"], "league_id"),
        F.struct(F.col("fetched_at"), (-F.col("list_position")).alias("_neg_pos")),
    )
    return rows.groupBy("match_id").agg(pick.alias("r")).select("match_id", "r.*")


def known_start(c: Column) -> Column:
    """Start time, with 0 treated as unknown (null)."""
    return F.when(c != 0, c)


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date ``yyyy-MM-dd`` of epoch seconds, independent of the session time zone."""
    days = F.floor(epoch_seconds / F.lit(86400)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def utc_minute_label(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm UTC`` of epoch seconds, independent of the session time zone."""
    secs = F.pmod(epoch_seconds, F.lit(86400))
    hh = F.lpad(F.floor(secs / F.lit(3600)).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / F.lit(60)).cast("string"), 2, "0")
    return F.concat(utc_date(epoch_seconds), F.lit(" "), hh, F.lit(":"), mm, F.lit(" UTC"))


def _selected(league_matches: DataFrame, date: str | None) -> DataFrame:
    lst = listing(league_matches).withColumn("start_time", known_start(F.col("start_time")))
    lst = lst.withColumn("match_date", utc_date(F.col("start_time")))
    if date is not None:
        lst = lst.filter(F.col("match_date") == F.lit(date))
    return lst


def start_order() -> list[Column]:
    """Ascending start time (null and 0 as 0), then match id."""
    return [F.coalesce(F.col("start_time"), F.lit(0)).asc(), F.col("match_id").asc()]


def select_matches(league_matches: DataFrame, date: str | None = None) -> DataFrame:
    """Listed matches, optionally only those starting on UTC date ``date``, numbered in start order."""
    sel = _selected(league_matches, date).select("match_id", "start_time", "match_date")
    return sequence_number(sel, start_order(), "seq").select("seq", "match_id", "start_time", "match_date")


def ingested_matches(matches: DataFrame, player_matches: DataFrame, player_timeseries: DataFrame) -> DataFrame:
    """Match ids present in all three validated tables.

    One aggregation over the three id columns (each pruned to ``match_id`` and
    partially aggregated where it is read) instead of two set intersections.
    """
    tagged = (
        matches.select("match_id", F.lit(1).alias("_t"))
        .unionByName(player_matches.select("match_id", F.lit(2).alias("_t")))
        .unionByName(player_timeseries.select("match_id", F.lit(4).alias("_t")))
        .filter(F.col("match_id").isNotNull())
    )
    return tagged.groupBy("match_id").agg(F.bit_or("_t").alias("_tables")).filter(F.col("_tables") == 7).select(
        "match_id"
    )


def pending_matches(league_matches: DataFrame, ingested: DataFrame, date: str | None = None) -> DataFrame:
    """Selected matches not yet in all three tables, numbered in start order among themselves."""
    sel = _selected(league_matches, date).select("match_id", "start_time")
    pend = sel.join(ingested, "match_id", "left_anti")
    return sequence_number(pend, start_order(), "pending_no").select("pending_no", "match_id", "start_time")


def team_display(name: Column, team_id: Column) -> Column:
    """Team name when present and non-empty, else ``Team <id>`` for a non-zero id, else ``Unknown``."""
    return (
        F.when(name.isNotNull() & (name != ""), name)
        .when(team_id.isNotNull() & (team_id != 0), F.concat(F.lit("Team "), team_id.cast("string")))
        .otherwise(F.lit("Unknown"))
    )


def league_match_status(league_matches: DataFrame, ingested: DataFrame, date: str | None = None) -> DataFrame:
    """Selected matches with a UTC time label, team display names and INGESTED / PENDING."""
    sel = _selected(league_matches, date)
    done = ingested.select("match_id", F.lit(True).alias("_done"))
    j = sel.join(done, "match_id", "left")
    out = j.select(
        "match_id", "start_time",
        F.when(F.col("start_time").isNull(), F.lit("Unknown")).otherwise(utc_minute_label(F.col("start_time"))).alias(
            "match_time"
        ),
        team_display(F.col("radiant_team_name"), F.col("radiant_team_id")).alias("radiant"),
        team_display(F.col("dire_team_name"), F.col("dire_team_id")).alias("dire"),
        F.when(F.col("_done"), F.lit("INGESTED")).otherwise(F.lit("PENDING")).alias("status"),
    )
    return sequence_number(out, start_order(), "seq").select("seq", "match_id", "match_time", "radiant", "dire", "status")


def league_profile(league_matches: DataFrame) -> DataFrame:
    """Per league's latest listing: records, listed matches, and how many records carry each field."""
    rows = league_matches.select("league_id", "fetched_at", "list_position", "record")
    latest = rows.groupBy("league_id").agg(F.max("fetched_at").alias("fetched_at"))
    pages = rows.join(latest, ["league_id", "fetched_at"], "left_semi").dropDuplicates(["league_id", "list_position"])
    rec = pages.withColumn("_id", F.get_json_object("record", "$.match_id").try_cast("bigint"))
    per_league = rec.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_id").alias("listed_matches"),
        F.min_by("record", "list_position").alias("_first"),
        F.min("list_position").alias("_first_pos"),
    )
    fields = rec.select("league_id", "list_position", F.explode(F.json_object_keys("record")).alias("field"))
    per_field = fields.groupBy("league_id", "field").agg(F.count_distinct("list_position").alias("records_with_field"))
    j = per_field.join(per_league, "league_id", "inner")
    return j.select(
        "league_id", "field", "records", "listed_matches", "records_with_field",
        F.when(F.col("_first_pos") == 0, F.col("_first")).alias("first_record"),
    )


def is_json_object(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT"), F.lit(False))


def document_url(body: Column) -> Column:
    """The replay URL in a raw match document, null unless the document is a JSON object with a string there."""
    parsed = F.try_parse_json(body)
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$.replay_url", "variant"))
    is_string = F.coalesce(kind == F.lit("STRING"), F.lit(False))
    return F.when(is_json_object(body) & is_string, F.try_variant_get(parsed, "$.replay_url", "string"))


def raw_documents(match_documents: DataFrame) -> DataFrame:
    """Landed raw documents, one per (file, landing time), with the id, JSON validity and replay URL."""
    docs = match_documents.dropDuplicates(["file_name", "landed_at"])
    digits = F.regexp_extract(F.col("file_name"), RAW_NAME, 1)
    return docs.select(
        "file_name", "landed_at",
        F.when(digits != "", digits).try_cast("bigint").alias("match_id"),
        is_json_object(F.col("body")).alias("is_json"),
        document_url(F.col("body")).alias("replay_url"),
        "body",
    )


def raw_match_scan(match_documents: DataFrame) -> DataFrame:
    return raw_documents(match_documents).select("file_name", "landed_at", "match_id", "is_json", "replay_url")


def first_landed(match_documents: DataFrame) -> DataFrame:
    """Each match's earliest landed document (only files named ``<digits>.json``).

    The min over (landed_at, body) is partially aggregated before the shuffle, so
    many landed copies of one file collapse where they are read.
    """
    docs = match_documents.filter(F.col("file_name").rlike(RAW_NAME)).withColumn(
        "match_id", F.regexp_extract("file_name", RAW_NAME, 1).cast("bigint")
    )
    first = docs.groupBy("match_id").agg(F.min(F.struct("landed_at", "body")).alias("f"))
    return first.select("match_id", F.col("f.landed_at").alias("landed_at"), F.col("f.body").alias("body"))


def replay_id(path: Column, pattern: str) -> Column:
    return F.regexp_extract(path, pattern, 1).try_cast("bigint")


def landed_replays(replay_files: DataFrame) -> DataFrame:
    """Compressed replays that finished landing (``.dem.bz2``; interrupted ``.part`` files excluded)."""
    return replay_files.filter(F.col("path").endswith(".dem.bz2")).withColumn(
        "match_id", F.regexp_extract(F.col("path"), r"(\d+)\.dem\.bz2$", 1).try_cast("bigint")
    )


def replay_blob_scan(replay_files: DataFrame) -> DataFrame:
    """Landed compressed replays with match id, length and size in MiB (zero-byte files included)."""
    return landed_replays(replay_files.select("path", "length")).select(
        "path", "match_id", "length", (F.col("length") / F.lit(1048576.0)).alias("size_mib")
    )


def download_manifest(match_documents: DataFrame, replay_files: DataFrame) -> DataFrame:
    """Replays still to download: stored documents without a landed replay, with URL or error."""
    stored = first_landed(match_documents)
    landed = replay_files.select(replay_id(F.col("path"), LANDED_REPLAY).alias("match_id")).filter(
        F.col("match_id").isNotNull()
    )
    todo = stored.join(landed, "match_id", "left_anti")
    parsed = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    url_v = F.try_variant_get(parsed, "$.replay_url", "variant")
    is_str = F.coalesce(F.schema_of_variant(url_v) == F.lit("STRING"), F.lit(False))
    url = F.try_variant_get(parsed, "$.replay_url", "string")
    ok = is_object & is_str & (F.coalesce(url, F.lit("")) != "")
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(~is_object, F.lit("stored document is not a valid JSON object"))
        .when(url_v.isNull(), F.lit("no replay_url in stored document"))
        .when(~is_str, F.lit("replay_url is not a string"))
        .otherwise(F.lit("replay_url is empty"))
    )
    return todo.select(
        "match_id",
        F.when(ok, url).alias("replay_url"),
        F.concat(F.col("match_id").cast("string"), F.lit(".dem.bz2")).alias("target_path"),
        ok.alias("ok"),
        error.alias("error"),
    )


def stage_plan(
    league_matches: DataFrame, match_documents: DataFrame, replay_files: DataFrame, ingested: DataFrame
) -> DataFrame:
    """For every listed match: which ingest stages still have to run, each judged by its own artifact."""
    listed = (
        league_matches.select(F.get_json_object("record", "$.match_id").try_cast("bigint").alias("match_id"))
        .filter(F.col("match_id").isNotNull())
        .distinct()
    )
    meta = (
        match_documents.select(F.regexp_extract("file_name", RAW_NAME, 1).alias("_d"))
        .filter(F.col("_d") != "")
        .select(F.col("_d").cast("bigint").alias("match_id"), F.lit(True).alias("_meta"))
        .distinct()
    )
    paths = replay_files.select("path")
    landed = paths.select(replay_id(F.col("path"), LANDED_REPLAY).alias("match_id")).filter(
        F.col("match_id").isNotNull()
    ).distinct().withColumn("_landed", F.lit(True))
    staged = paths.select(replay_id(F.col("path"), STAGED_REPLAY).alias("match_id")).filter(
        F.col("match_id").isNotNull()
    ).distinct().withColumn("_staged", F.lit(True))
    done = ingested.select("match_id", F.lit(True).alias("_done"))
    j = listed.join(meta, "match_id", "left").join(landed, "match_id", "left").join(staged, "match_id", "left").join(
        done, "match_id", "left"
    )
    return j.select(
        "match_id",
        F.col("_meta").isNull().alias("needs_metadata"),
        F.col("_landed").isNull().alias("needs_download"),
        F.col("_staged").isNull().alias("needs_decompress"),
        F.col("_done").isNull().alias("needs_parse"),
    )


# SQL over the stored tables (views named after them) stating what each
# operator returns; the tests compare the operators with these in DuckDB.

LEAGUE_SCAN_SQL = """
SELECT league_id, fetched_at, list_position,
       TRY_CAST(json_extract_string(record, '$.match_id') AS BIGINT) AS match_id,
       TRY_CAST(json_extract_string(record, '$.start_time') AS BIGINT) AS start_time,
       TRY_CAST(json_extract_string(record, '$.radiant_team_id') AS BIGINT) AS radiant_team_id,
       json_extract_string(record, '$.radiant_team_name') AS radiant_team_name,
       TRY_CAST(json_extract_string(record, '$.dire_team_id') AS BIGINT) AS dire_team_id,
       json_extract_string(record, '$.dire_team_name') AS dire_team_name
FROM (SELECT DISTINCT league_id, fetched_at, list_position, record FROM league_matches)
"""

_LISTING_SQL = f"""
WITH scan AS ({LEAGUE_SCAN_SQL}), listing AS (
    SELECT match_id,
           arg_max(struct_pack(start_time := start_time, radiant_team_id := radiant_team_id,
                               radiant_team_name := radiant_team_name, dire_team_id := dire_team_id,
                               dire_team_name := dire_team_name),
                   struct_pack(f := fetched_at, p := -list_position)) AS r
    FROM scan WHERE match_id IS NOT NULL GROUP BY match_id
), sel AS (
    SELECT match_id, CASE WHEN r.start_time <> 0 THEN r.start_time END AS start_time,
           r.radiant_team_id AS radiant_team_id, r.radiant_team_name AS radiant_team_name,
           r.dire_team_id AS dire_team_id, r.dire_team_name AS dire_team_name
    FROM listing
), ingested AS (
    SELECT match_id FROM matches WHERE match_id IS NOT NULL
    INTERSECT SELECT match_id FROM player_matches
    INTERSECT SELECT match_id FROM player_timeseries
)
"""

_DATE = "strftime(DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER), '%Y-%m-%d')"

SELECT_MATCHES_SQL = _LISTING_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(start_time, 0), match_id) AS INTEGER) AS seq,
       match_id, start_time, {_DATE} AS match_date
FROM sel
"""

PENDING_MATCHES_SQL = _LISTING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(start_time, 0), match_id) AS INTEGER) AS pending_no,
       match_id, start_time
FROM sel WHERE match_id NOT IN (SELECT match_id FROM ingested)
"""

_TEAM = """CASE WHEN {n} IS NOT NULL AND {n} <> '' THEN {n}
            WHEN {i} IS NOT NULL AND {i} <> 0 THEN 'Team ' || CAST({i} AS VARCHAR) ELSE 'Unknown' END"""

LEAGUE_MATCH_STATUS_SQL = _LISTING_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(start_time, 0), match_id) AS INTEGER) AS seq, match_id,
       CASE WHEN start_time IS NULL THEN 'Unknown'
            ELSE {_DATE} || ' ' || lpad(CAST(CAST(floor((start_time % 86400) / 3600) AS BIGINT) AS VARCHAR), 2, '0')
                 || ':' || lpad(CAST(CAST(floor((start_time % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0') || ' UTC'
       END AS match_time,
       {_TEAM.format(n="radiant_team_name", i="radiant_team_id")} AS radiant,
       {_TEAM.format(n="dire_team_name", i="dire_team_id")} AS dire,
       CASE WHEN match_id IN (SELECT match_id FROM ingested) THEN 'INGESTED' ELSE 'PENDING' END AS status
FROM sel
"""

INGESTED_MATCHES_SQL = """
SELECT match_id FROM matches WHERE match_id IS NOT NULL
INTERSECT SELECT match_id FROM player_matches
INTERSECT SELECT match_id FROM player_timeseries
"""

LEAGUE_PROFILE_SQL = """
WITH latest AS (
    SELECT DISTINCT l.league_id, l.list_position, l.record
    FROM league_matches l
    JOIN (SELECT league_id, max(fetched_at) AS f FROM league_matches GROUP BY 1) m
      ON l.league_id = m.league_id AND l.fetched_at = m.f
), per_league AS (
    SELECT league_id, count(*) AS records,
           count(DISTINCT TRY_CAST(json_extract_string(record, '$.match_id') AS BIGINT)) AS listed_matches,
           min(list_position) AS first_pos, arg_min(record, list_position) AS first
    FROM latest GROUP BY 1
), fields AS (
    SELECT league_id, list_position, unnest(json_keys(record)) AS field FROM latest
)
SELECT f.league_id, f.field, p.records, p.listed_matches, count(DISTINCT f.list_position) AS records_with_field,
       CASE WHEN p.first_pos = 0 THEN p.first END AS first_record
FROM fields f JOIN per_league p USING (league_id)
GROUP BY f.league_id, f.field, p.records, p.listed_matches, p.first_pos, p.first
"""

RAW_MATCH_SCAN_SQL = r"""
SELECT file_name, landed_at,
       CASE WHEN regexp_matches(file_name, '^\d+\.json$') THEN CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT)
       END AS match_id,
       coalesce(json_type(jb) = 'OBJECT', false) AS is_json,
       CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.replay_url') = 'VARCHAR'
            THEN json_extract_string(jb, '$.replay_url') END AS replay_url
FROM (SELECT DISTINCT file_name, landed_at, CASE WHEN json_valid(body) THEN body END AS jb FROM match_documents)
"""

REPLAY_BLOB_SCAN_SQL = r"""
SELECT path, TRY_CAST(regexp_extract(path, '(\d+)\.dem\.bz2$', 1) AS BIGINT) AS match_id, length,
       length / 1048576.0 AS size_mib
FROM replay_files WHERE ends_with(path, '.dem.bz2')
"""

DOWNLOAD_MANIFEST_SQL = r"""
WITH first AS (
    SELECT CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT) AS match_id, body
    FROM match_documents WHERE regexp_matches(file_name, '^\d+\.json$')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, body) = 1
), stored AS (
    SELECT match_id, CASE WHEN json_valid(body) THEN body END AS jb FROM first
), landed AS (
    SELECT TRY_CAST(regexp_extract(path, '(?:^|/)landing/replays/(\d+)\.dem\.bz2$', 1) AS BIGINT) AS match_id
    FROM replay_files
), todo AS (
    SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
           json_type(jb, '$.replay_url') AS url_type, json_extract_string(jb, '$.replay_url') AS url
    FROM stored WHERE match_id NOT IN (SELECT match_id FROM landed WHERE match_id IS NOT NULL)
)
SELECT match_id, CASE WHEN ok THEN url END AS replay_url, CAST(match_id AS VARCHAR) || '.dem.bz2' AS target_path, ok,
       CASE WHEN ok THEN NULL
            WHEN NOT is_object THEN 'stored document is not a valid JSON object'
            WHEN url_type IS NULL THEN 'no replay_url in stored document'
            WHEN url_type <> 'VARCHAR' THEN 'replay_url is not a string'
            ELSE 'replay_url is empty' END AS error
FROM (SELECT *, is_object AND coalesce(url_type = 'VARCHAR' AND url <> '', false) AS ok FROM todo)
"""

STAGE_PLAN_SQL = r"""
WITH listed AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(record, '$.match_id') AS BIGINT) AS match_id FROM league_matches
), meta AS (
    SELECT DISTINCT CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT) AS match_id
    FROM match_documents WHERE regexp_matches(file_name, '^\d+\.json$')
), landed AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(path, '(?:^|/)landing/replays/(\d+)\.dem\.bz2$', 1) AS BIGINT) AS match_id
    FROM replay_files
), staged AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(path, '(?:^|/)staging/replays/(\d+)\.dem$', 1) AS BIGINT) AS match_id
    FROM replay_files
), ingested AS (
    SELECT match_id FROM matches WHERE match_id IS NOT NULL
    INTERSECT SELECT match_id FROM player_matches
    INTERSECT SELECT match_id FROM player_timeseries
)
SELECT match_id,
       match_id NOT IN (SELECT match_id FROM meta) AS needs_metadata,
       match_id NOT IN (SELECT match_id FROM landed WHERE match_id IS NOT NULL) AS needs_download,
       match_id NOT IN (SELECT match_id FROM staged WHERE match_id IS NOT NULL) AS needs_decompress,
       match_id NOT IN (SELECT match_id FROM ingested) AS needs_parse
FROM listed WHERE match_id IS NOT NULL
"""
