"""Incremental ingest: idempotent, resumable, keeps rejected matches out, and the stream equals the batch."""

import os

import pytest

from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import builders
from matchlens.plans import ingest
from matchlens.sources.sinks import read_store, write_silver
from matchlens.streaming.ingest_stream import stream_ingest

from .documents import document, frame, with_player


def counts(spark, store):
    t = read_store(spark, store)
    return {name: {r.match_id: r["count"] for r in df.groupBy("match_id").count().collect()} for name, df in t.items()}


def docs(spark):
    return frame(spark, [document(40), with_player(document(41), 0, hero_id=None), document(42)])


def test_writes_accepted_and_quarantines_rejected(spark, scratch):
    status = {r.match_id: r.status for r in ingest.ingest_documents(spark, docs(spark), scratch).collect()}
    assert status == {40: "written", 41: "quarantined", 42: "written"}
    c = counts(spark, scratch)
    assert c["matches"] == {40: 1, 42: 1}
    assert c["player_matches"] == {40: 10, 42: 10}
    assert c["player_timeseries"] == {40: 30, 42: 30}
    held = spark.read.parquet(os.path.join(scratch, ingest.QUARANTINE))
    assert {r.match_id for r in held.collect()} == {41}


def test_rerun_changes_nothing(spark, scratch):
    ingest.ingest_documents(spark, docs(spark), scratch)
    before = counts(spark, scratch)
    again = {r.match_id: r.status for r in ingest.ingest_documents(spark, docs(spark), scratch).collect()}
    assert again == {41: "quarantined"}
    assert counts(spark, scratch) == before


def test_ingest_log_keeps_latest_outcome(spark, scratch):
    ingest.ingest_documents(spark, docs(spark), scratch)
    ingest.ingest_documents(spark, frame(spark, [document(41)]), scratch)
    latest = {r.match_id: r.status for r in ingest.ingest_log(spark, scratch).collect()}
    assert latest == {40: "written", 41: "written", 42: "written"}


def test_half_written_match_is_repaired(spark, scratch):
    built = ingest.built_tables(builders.documents(frame(spark, [document(50)])))
    stale = built["player_timeseries"].withColumn("net_worth", F.lit(-1).cast("bigint"))
    write_silver({"matches": built["matches"].limit(0), "player_matches": built["player_matches"].limit(0),
                  "player_timeseries": stale}, scratch)
    status = {r.match_id: r.status for r in ingest.ingest_documents(spark, frame(spark, [document(50)]), scratch).collect()}
    assert status == {50: "written"}
    ts = read_store(spark, scratch)["player_timeseries"]
    assert ts.count() == 30 and ts.filter("net_worth = -1").count() == 0


def test_other_matches_untouched(spark, scratch):
    ingest.ingest_documents(spark, frame(spark, [document(60)]), scratch)
    first = sorted(tuple(r) for r in read_store(spark, scratch)["player_timeseries"].filter("match_id = 60").collect())
    ingest.ingest_documents(spark, frame(spark, [document(61)]), scratch)
    after = sorted(tuple(r) for r in read_store(spark, scratch)["player_timeseries"].filter("match_id = 60").collect())
    assert first == after
    assert counts(spark, scratch)["matches"] == {60: 1, 61: 1}


def test_stream_equals_batch(spark, scratch):
    source = os.path.join(scratch, "landing")
    for i, batch in enumerate([[document(70), document(71)], [with_player(document(72), 1, hero_id=None)], [document(70)]]):
        frame(spark, batch).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    stream_store, batch_store = os.path.join(scratch, "s"), os.path.join(scratch, "b")
    ckpt = os.path.join(scratch, "ckpt")
    got = stream_ingest(spark, os.path.join(source, "*"), stream_store, ckpt, max_files_per_trigger=1)
    want = ingest.ingest_documents(spark, spark.read.schema(schemas.PARSED_MATCH).parquet(os.path.join(source, "*")), batch_store)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert counts(spark, stream_store) == counts(spark, batch_store)
    restarted = stream_ingest(spark, os.path.join(source, "*"), stream_store, ckpt)
    assert sorted(tuple(r) for r in restarted.collect()) == sorted(tuple(r) for r in got.collect())
    assert counts(spark, stream_store) == counts(spark, batch_store)


class Stopped(Exception):
    """Stands for a run that ends without warning."""


def stop_at(monkeypatch, table):
    """Let the ingest end just before it writes ``table``."""
    from matchlens.sources import sinks

    write = sinks.write_partitions

    def stopping(df, path, **options):
        if path.endswith(f"/{table}"):
            raise Stopped
        write(df, path, **options)

    monkeypatch.setattr(sinks, "write_partitions", stopping)


@pytest.mark.parametrize("table", ["player_timeseries", "player_matches", "matches"])
def test_stopped_run_is_finished_by_the_next(spark, scratch, monkeypatch, table):
    built = ingest.built_tables(builders.documents(frame(spark, [document(80)])))
    old = {name: df.limit(0) for name, df in built.items()} | {"matches": built["matches"].withColumn("game_mode", F.lit(-1).cast("bigint"))}
    write_silver(old, scratch)
    with monkeypatch.context() as patch:
        stop_at(patch, table)
        with pytest.raises(Stopped):
            ingest.ingest_documents(spark, frame(spark, [document(80)]), scratch)
    status = {r.match_id: r.status for r in ingest.ingest_documents(spark, frame(spark, [document(80)]), scratch).collect()}
    assert status == {80: "written"}
    assert counts(spark, scratch) == {"matches": {80: 1}, "player_matches": {80: 10}, "player_timeseries": {80: 30}}
    assert read_store(spark, scratch)["matches"].filter("game_mode = -1").count() == 0
    assert ingest.ingest_documents(spark, frame(spark, [document(80)]), scratch).count() == 0


def test_repeated_run_keeps_its_outcome(spark, scratch):
    first = ingest.ingest_documents(spark, docs(spark), scratch, run="epoch", run_seq=1).collect()
    again = ingest.ingest_documents(spark, docs(spark), scratch, run="epoch", run_seq=1).collect()
    assert sorted(first) == sorted(again) and len(first) == 3
