"""Replay decompression round trips, the raw document store, compaction and the legacy import."""

import bz2
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import blobs, discovery
from matchlens.plans import ingest
from matchlens.sources.legacy import import_legacy_silver
from matchlens.sources.sinks import compact

TEXT = ("made-up replay body " * 200).encode()
T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def replay_files(spark):
    rows = [
        ("landing/replays/1.dem.bz2", T0, 0, bz2.compress(TEXT)),
        ("landing/replays/2.dem.bz2", T0, 0, zstandard.ZstdCompressor().compress(TEXT)),
        ("landing/replays/3.dem.bz2", T0, 0, b"<html>error page</html>"),
        ("landing/replays/4.dem.bz2", T0, 0, b""),
        ("landing/replays/5.dem.bz2", T0, 0, b"BZh9 truncated"),
        ("landing/replays/6.dem.bz2.part", T0, 0, bz2.compress(TEXT)),
        ("staging/replays/7.dem", T0, 0, TEXT),
    ]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, _, c in rows], schemas.REPLAY_FILES)


def test_codec_by_content_not_name(spark):
    got = {r.match_id: (r.magic_hex, r.codec, r.ok) for r in blobs.detect_compression(replay_files(spark)).collect()}
    assert got == {
        1: ("425A6839", "bzip2", True), 2: ("28B52FFD", "zstd", True), 3: ("3C68746D", None, False),
        4: ("", None, False), 5: ("425A6839", "bzip2", True),
    }


def test_decompress_round_trip_and_failures(spark, scratch):
    out = {r.match_id: r for r in ingest.stage_replays(spark, replay_files(spark), scratch).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    for good in (1, 2):
        assert out[good].ok and bytes(out[good].content) == TEXT and out[good].n_bytes == len(TEXT)
        assert out[good].error is None
    for bad in (3, 4, 5):
        assert not out[bad].ok and out[bad].content is None and out[bad].n_bytes is None and out[bad].error
    assert "3C68746D" in out[3].error
    staged = spark.read.parquet(scratch)
    assert sorted(r.match_id for r in staged.select("match_id").collect()) == [1, 2]


def test_landed_replays_exclude_part_and_staged(spark):
    paths = {r.path for r in discovery.replay_blob_scan(replay_files(spark)).collect()}
    assert paths == {f"landing/replays/{i}.dem.bz2" for i in range(1, 6)}


def documents_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCH_DOCUMENTS)


def test_raw_store_keeps_first_version(spark, scratch):
    store = os.path.join(scratch, "raw")
    first = [("10.json", T0, '{"replay_url": null}'), ("notes.json", T0, "{}"), ("11.json", T0, "{truncated")]
    got = {r.match_id: r.body for r in ingest.raw_match_sink(spark, documents_frame(spark, first), store).collect()}
    assert got == {10: '{"replay_url": null}', 11: "{truncated"}
    later = first + [("10.json", T0 + dt.timedelta(days=1), '{"replay_url": "u"}'), ("12.json", T0, "{}")]
    got = {r.match_id: r.body for r in ingest.raw_match_sink(spark, documents_frame(spark, later), store).collect()}
    assert got == {10: '{"replay_url": null}', 11: "{truncated", 12: "{}"}


def test_compaction_keeps_rows(spark, scratch):
    ts = spark.createDataFrame(
        [(m, p, 1, "n", 5, "h", True, i, i, float(i), i / 60.0, 0.0, 0.0, None, 1)
         for m in (1, 2) for p in range(3) for i in range(4)],
        schemas.PLAYER_TIMESERIES,
    )
    tables = {"player_timeseries": ts}
    copy = compact(spark, tables, scratch, rows_per_file=10)["player_timeseries"]
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, ts.collect()))
    again = compact(spark, tables, scratch, rows_per_file=10)["player_timeseries"]
    assert again.count() == ts.count()


def test_legacy_import_casts_per_file_types(spark, scratch):
    root = os.path.join(scratch, "legacy")
    for match_id, account in ((1, [5, 6]), (2, [None, 7])):
        folder = os.path.join(root, "player_timeseries", f"match_id={match_id}")
        os.makedirs(folder)
        table = pa.table({
            "player_id": [0, 1], "account_id": pa.array([float(a) if a is not None else None for a in account])
            if None in account else pa.array(account, pa.int64()),
            "player_name": ["a", "b"], "sample_index": [0, 0], "tick": [10, 10], "x": [1.0, 2.0],
        })
        pq.write_table(table, os.path.join(folder, "part-00000.parquet"))
    for name in ("matches", "player_matches"):
        os.makedirs(os.path.join(root, name, "match_id=1"))
        pq.write_table(pa.table({"match_id": [1]}), os.path.join(root, name, "match_id=1", "part-00000.parquet"))
    ts = import_legacy_silver(spark, root)["player_timeseries"]
    assert ts.schema == schemas.PLAYER_TIMESERIES
    got = sorted((r.match_id, r.player_id, r.account_id) for r in ts.collect())
    assert got == [(1, 0, 5), (1, 1, 6), (2, 0, None), (2, 1, 7)]
    assert ts.filter(F.col("hero_id").isNotNull()).count() == 0


def test_replay_stream_equals_batch_and_resumes(spark, scratch):
    from matchlens.streaming.replay_stream import replay_landing_stream

    files = replay_files(spark)
    source = os.path.join(scratch, "landing")
    for i, part in enumerate([files.filter("path like '%1.dem%' or path like '%6.dem%'"), files.filter("path not like '%1.dem%' and path not like '%6.dem%'")]):
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    got = replay_landing_stream(spark, os.path.join(source, "*"), out, ckpt)
    want = blobs.decompress_replays(files)

    def norm(df):
        return sorted((r.path, r.match_id, r.codec, r.ok, r.n_bytes, None if r.content is None else bytes(r.content),
                       r.error is None) for r in df.collect())

    assert norm(got) == norm(want)
    again = replay_landing_stream(spark, os.path.join(source, "*"), out, ckpt)
    assert norm(again) == norm(want)
    staged = spark.read.parquet(os.path.join(out, "staged_replays"))
    assert sorted(r.match_id for r in staged.select("match_id").collect()) == [1, 2]


def test_zstd_file_cut_short_is_an_error():
    import zstandard

    from matchlens.operators.blobs import _decompress_one

    whole = zstandard.compress(bytes(range(256)) * 4000) + zstandard.compress(b"second frame")
    assert _decompress_one("zstd", whole, "")[0] == bytes(range(256)) * 4000 + b"second frame"
    assert _decompress_one("zstd", whole[: len(whole) // 2], "")[0] is None


def test_compaction_sees_a_changed_value(spark, scratch):
    from pyspark.sql import functions as F

    from matchlens.plans.ingest import built_tables
    from matchlens.operators.builders import documents

    from .documents import document, frame

    tables = built_tables(documents(frame(spark, [document(5)])))
    assert compact(spark, tables, scratch)["matches"].first().game_mode is None
    tables["matches"] = tables["matches"].withColumn("game_mode", F.lit(7).cast("bigint"))
    copies = compact(spark, tables, scratch)
    assert copies["matches"].first().game_mode == 7
    assert [copies[name].count() for name in ("matches", "player_matches", "player_timeseries")] == [1, 10, 30]
