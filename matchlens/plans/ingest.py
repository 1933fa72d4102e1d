"""Incremental, idempotent ingest of decoded match documents into the validated tables.

One run:

1. finds the matches already in all three tables and keeps only documents of
   other (pending) expected ids;
2. runs every quality check before anything is written;
3. writes the gate outcome of the run to the ingest log (a written table, so the
   rest of the run reads a stable result instead of recomputing the checks) and
   the check rows of rejected matches to the quarantine table;
4. writes the accepted matches to the three tables, replacing only their
   partitions, ``matches`` last;
5. marks the run as finished.

A run can stop at any point. The accepted matches of a run without that mark are
pending again, even if old rows make them look complete, and are rewritten. A run
repeated under its own name after its gate outcome was logged keeps that outcome
and redoes its writes, so the stream's repeated micro-batches lose nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import builders, discovery, quality
from ..operators.blobs import ARROW_BATCH_CONF, REPLAYS_PER_BATCH, decompress_replays, staged_replays
from ..session import checkpoint_dir, scratch_path, session_conf
from ..sources.sinks import append_new, compact, read_store, write_partitions, write_silver
from ..sources.tables import path_exists, read_silver, read_table

LOG = "_ingest_log"
CHECK_LOG = "_check_log"
GATE_LOG = "match_id bigint, accepted boolean, errors bigint, warnings bigint, notes bigint, status string, run_seq bigint, logged_at bigint"
QUARANTINE = "_quarantine"
FINISHED = "_finished_runs"


def _ingested(store_tables: dict[str, DataFrame]) -> DataFrame:
    return discovery.ingested_matches(
        store_tables["matches"], store_tables["player_matches"], store_tables["player_timeseries"]
    )


def built_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The three validated tables built from documents (the source file column dropped)."""
    return {
        "matches": builders.build_match(docs).drop("source_file"),
        "player_matches": builders.build_player_match(docs).drop("source_file"),
        "player_timeseries": builders.build_player_timeseries(docs).drop("source_file"),
    }


def gate_and_write(
    spark: SparkSession, docs: DataFrame, store: str, run: str | None = None, run_seq: int | None = None
) -> DataFrame:
    """Check every document, then write accepted matches and quarantine rejected ones.

    ``docs`` are de-duplicated documents with ``expected_match_id``. All check
    rows of the run are computed once and written to the check log; the gate
    outcome is derived from that written table and logged before any write to
    the validated tables (stable tables that cut the lineage and survive the
    loss of executors). Rejected matches' check rows go to the quarantine table;
    accepted matches replace their partitions in the three tables.
    Returns the gate rows of this run: match_id, accepted, errors, warnings,
    notes, status.
    """
    run = run or f"run-{uuid.uuid4().hex[:12]}"
    if not _logged(spark, store, run):
        _log_gate(spark, docs, store, run, int(time.time() * 1000) if run_seq is None else run_seq)
    return _write_logged(spark, docs, store, run)


def _run_path(store: str, log: str, run: str) -> str:
    return f"{store.rstrip('/')}/{log}/run={run}"


def _logged(spark: SparkSession, store: str, run: str) -> bool:
    """Whether this run's gate outcome was written completely."""
    return path_exists(spark, f"{_run_path(store, LOG, run)}/_SUCCESS")


def _log_gate(spark: SparkSession, docs: DataFrame, store: str, run: str, run_seq: int) -> None:
    """Check ``docs`` and write the run's check rows, then its gate outcome."""
    run_checks = _run_path(store, CHECK_LOG, run)
    quality.all_checks(docs).write.mode("overwrite").parquet(run_checks)
    checks = spark.read.schema(schemas.CHECK).parquet(run_checks)
    gate = quality.quality_gate(docs, checks).select(
        "match_id", "accepted", "errors", "warnings", "notes",
        F.when(F.col("accepted"), F.lit("written")).otherwise(F.lit("quarantined")).alias("status"),
        F.lit(run_seq).cast("bigint").alias("run_seq"),
        F.lit(int(time.time() * 1000)).cast("bigint").alias("logged_at"),
    )
    gate.write.mode("overwrite").parquet(_run_path(store, LOG, run))


def _write_logged(spark: SparkSession, docs: DataFrame, store: str, run: str) -> DataFrame:
    """Do the writes that the run's logged outcome asks for, then mark the run as finished.

    What is written depends on ``docs`` and the log alone, not on the tables that
    change meanwhile.
    """
    outcome = spark.read.schema(GATE_LOG).parquet(_run_path(store, LOG, run))
    tally = outcome.agg(F.count_if(F.col("accepted")).alias("a"), F.count_if(~F.col("accepted")).alias("r")).first()
    if tally["r"]:
        checks = spark.read.schema(schemas.CHECK).parquet(_run_path(store, CHECK_LOG, run))
        rejected = outcome.filter(~F.col("accepted")).select("match_id")
        held = checks.join(rejected, "match_id", "left_semi").withColumn("run", F.lit(run))
        write_partitions(held, f"{store.rstrip('/')}/{QUARANTINE}", check_empty=False)
    if tally["a"]:
        accepted = outcome.filter(F.col("accepted")).select(F.col("match_id").alias("expected_match_id"))
        write_silver(built_tables(docs.join(accepted, "expected_match_id", "left_semi")), store, check_empty=False)
    spark.range(1).write.mode("overwrite").parquet(_run_path(store, FINISHED, run))
    return outcome.select("match_id", "accepted", "errors", "warnings", "notes", "status")


def _unfinished(spark: SparkSession, store: str) -> DataFrame:
    """Matches whose latest accepted run was stopped before it had written everything."""
    base = store.rstrip("/")
    if not path_exists(spark, f"{base}/{LOG}"):
        return spark.createDataFrame([], "match_id bigint")
    last = read_ingest_log(spark, store).filter("accepted").groupBy("match_id").agg(F.max_by("run", "logged_at").alias("run"))
    if not path_exists(spark, f"{base}/{FINISHED}"):
        return last.select("match_id")
    finished = spark.read.schema("id bigint, run string").parquet(f"{base}/{FINISHED}").select("run").distinct()
    return last.join(finished, "run", "left_anti").select("match_id")


def ingest_documents(
    spark: SparkSession, parsed: DataFrame, store: str, run: str | None = None, run_seq: int | None = None,
    only_ids: DataFrame | None = None,
) -> DataFrame:
    """Build, check and write every pending decoded match; returns this run's status rows.

    ``parsed`` holds decoded documents (any number of copies). Pending are the
    expected ids not yet in all three tables or left by a stopped run; ``only_ids`` optionally limits the
    run further (column ``match_id``). Status rows: match_id, status ('written'
    or 'quarantined'), errors, warnings.
    """
    run = run or f"run-{uuid.uuid4().hex[:12]}"
    docs = builders.documents(parsed).filter(F.col("expected_match_id").isNotNull())
    if not _logged(spark, store, run):
        done = _ingested(read_store(spark, store)).join(_unfinished(spark, store), "match_id", "left_anti")
        todo = docs.join(done.withColumnRenamed("match_id", "expected_match_id"), "expected_match_id", "left_anti")
        if only_ids is not None:
            todo = todo.join(only_ids.select(F.col("match_id").alias("expected_match_id")), "expected_match_id", "left_semi")
        _log_gate(spark, todo, store, run, int(time.time() * 1000) if run_seq is None else run_seq)
    outcome = _write_logged(spark, docs, store, run)
    return outcome.select("match_id", "status", "errors", "warnings")


def read_ingest_log(spark: SparkSession, store: str) -> DataFrame:
    """Every logged gate row of every ingest run on ``store``, with its ``run``."""
    return spark.read.schema(GATE_LOG + ", run string").parquet(f"{store.rstrip('/')}/{LOG}")


def ingest_log(spark: SparkSession, store: str) -> DataFrame:
    """Latest logged outcome of every match ever processed by ingest runs on ``store``."""
    log = read_ingest_log(spark, store)
    last = log.groupBy("match_id").agg(F.max_by(F.struct("status", "errors", "warnings"), "run_seq").alias("s"))
    return last.select("match_id", "s.status", "s.errors", "s.warnings")


def discover_and_ingest(
    spark: SparkSession, league_matches: DataFrame, parsed: DataFrame, store: str, date: str | None = None
) -> DataFrame:
    """Select a league's listed matches (optionally one UTC date) and ingest those not yet ingested.

    Outcome per selected match: 'already_ingested', 'written', 'quarantined' or
    'not_decoded' (no document with that expected id).
    """
    selected = discovery.select_matches(league_matches, date).select("match_id", "start_time")
    before = _ingested(read_store(spark, store)).join(_unfinished(spark, store), "match_id", "left_anti")
    before = before.withColumn("_before", F.lit(True))
    checkpoint_dir(spark)
    before = before.join(selected, "match_id", "left_semi").checkpoint(eager=True)
    todo = selected.join(before, "match_id", "left_anti")
    status = ingest_documents(spark, parsed, store, only_ids=todo)
    j = selected.join(before, "match_id", "left").join(status.select("match_id", "status"), "match_id", "left")
    outcome = (
        F.when(F.col("_before"), F.lit("already_ingested"))
        .when(F.col("status").isNotNull(), F.col("status"))
        .otherwise(F.lit("not_decoded"))
    )
    return j.select("match_id", "start_time", outcome.alias("outcome"))


def raw_match_sink(spark: SparkSession, match_documents: DataFrame, raw_store: str) -> DataFrame:
    """Keep each match's first landed raw document once; later versions never replace it."""
    first = discovery.first_landed(match_documents)
    stored = append_new(spark, first, raw_store, "match_id")
    return stored.select("match_id", "landed_at", "body")


def stage_replays(spark: SparkSession, replay_files: DataFrame, staging: str, results: str | None = None) -> DataFrame:
    """Decompress landed replays, publish the successful ones as staged replays, and return all rows.

    The result rows are written first (a stable table), so the staged copies and
    the returned rows come from one decompression pass.
    """
    results = results or f"{staging.rstrip('/')}/_results/{uuid.uuid4().hex[:12]}"
    with session_conf(spark, ARROW_BATCH_CONF, REPLAYS_PER_BATCH):
        decompress_replays(replay_files).write.mode("errorifexists").parquet(results)
    out = spark.read.schema(schemas.DECOMPRESSED).parquet(results)
    write_partitions(staged_replays(out), staging)
    return out


def resumable_match_ingest(
    spark: SparkSession,
    league_matches: DataFrame,
    match_documents: DataFrame,
    replay_files: DataFrame,
    parsed: DataFrame,
    store: str,
) -> DataFrame:
    """Take every listed match through the four stages, running each only where its artifact is missing.

    Metadata: first landed documents of listed matches go to the raw store.
    Decompression: landed replays without a staged copy are decompressed and
    staged. Parse: decoded documents of matches not in all three tables are
    ingested. What earlier runs left in the store counts as present. Replays still to
    download are listed in ``<store>/download_manifest``, one folder per run. Returns
    the stage plan seen at the start with the ingest outcome.
    """
    base = store.rstrip("/")
    checkpoint_dir(spark)
    staged_path = f"{base}/staged_replays"
    files = replay_files.select("path")
    if path_exists(spark, staged_path):
        files = files.union(spark.read.schema("path string").parquet(staged_path))
    done = _ingested(read_store(spark, store)).join(_unfinished(spark, store), "match_id", "left_anti")
    plan = discovery.stage_plan(league_matches, match_documents, files, done).checkpoint(eager=True)
    missing = discovery.download_manifest(match_documents, files)
    missing.write.parquet(f"{base}/download_manifest/run={uuid.uuid4().hex[:12]}")

    listed_docs = discovery.first_landed(match_documents).join(plan.select("match_id"), "match_id", "left_semi")
    append_new(spark, listed_docs, f"{base}/raw_documents", "match_id")

    need_stage = plan.filter("needs_decompress").select("match_id")
    landed = discovery.landed_replays(replay_files).join(need_stage, "match_id", "left_semi").drop("match_id")
    stage_replays(spark, landed, staged_path)

    need_parse = plan.filter("needs_parse").select("match_id")
    status = ingest_documents(spark, parsed, store, only_ids=need_parse)
    return plan.join(status.select("match_id", F.col("status").alias("parse_outcome")), "match_id", "left")


def quality_gate_and_write(spark: SparkSession, parsed: DataFrame, store: str) -> DataFrame:
    """Gate every decoded match (ingested or not) and write the accepted ones; returns the gate rows."""
    docs = builders.documents(parsed).filter(F.col("expected_match_id").isNotNull())
    return gate_and_write(spark, docs, store).select("match_id", "accepted", "errors", "warnings", "notes")


def silver_sink(spark: SparkSession, parsed: DataFrame, store: str) -> DataFrame:
    """Write every decoded match that passes the gate to the store, replacing only those matches.

    Returns the store's ``player_timeseries`` after the write. Writing the same
    batch again gives the same tables.
    """
    quality_gate_and_write(spark, parsed, store)
    return read_store(spark, store)["player_timeseries"]


def compact_silver(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Compacted read-optimised copy of the three validated tables below ``target``; returns the samples."""
    return compact(spark, read_silver(spark, root), target)["player_timeseries"]


def decompress_and_stage(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Decompress the landed replays below ``root`` and stage the good ones (default: a new folder
    below the session's checkpoint folder); returns one row per landed replay."""
    staging = staging or scratch_path(spark, "staged-replays")
    landed = read_table(spark, root, "replay_files")
    return stage_replays(spark, landed, staging).select(*schemas.DECOMPRESSED.fieldNames())


def store_raw_documents(spark: SparkSession, root: str, raw_store: str | None = None) -> DataFrame:
    """Append the first landed version of every new raw match document below ``root`` to ``raw_store``
    (default: a new folder below the session's checkpoint folder); returns the stored documents."""
    raw_store = raw_store or scratch_path(spark, "raw-documents")
    return raw_match_sink(spark, read_table(spark, root, "match_documents"), raw_store)


def silver_compaction(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compact the validated tables below ``root`` into ``target`` (default: a new folder below the
    session's checkpoint folder); returns the compacted samples."""
    return compact_silver(spark, root, target or scratch_path(spark, "silver-compacted"))
