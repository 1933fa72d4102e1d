"""Changes of the net worth lead, told by a stream in different orders of arrival."""

import os
from collections import defaultdict

from matchlens.sources.tables import read_table
from matchlens.streaming.live_economy import live_economy

from .conftest import data_dir

SCHEMA = "match_id long, player_id long, is_radiant boolean, sample_index long, game_time_seconds double, net_worth long"


def changes(samples):
    """The same report, minute by minute in plain Python."""
    matches = defaultdict(list)
    for s in samples:
        if s.game_time_seconds is not None and s.game_time_seconds >= 0 and s.net_worth is not None and s.is_radiant is not None:
            matches[s.match_id].append(s)
    for match, rows in matches.items():
        rows.sort(key=lambda s: (s.game_time_seconds, s.sample_index))
        worth, leader, at = {}, None, 0
        for minute in sorted({int(s.game_time_seconds // 60) for s in rows}):
            while at < len(rows) and rows[at].game_time_seconds // 60 <= minute:
                worth[rows[at].player_id] = rows[at].net_worth * (1 if rows[at].is_radiant else -1)
                at += 1
            lead = sum(worth.values())
            if lead:
                now = "radiant" if lead > 0 else "dire"
                if leader and now != leader:
                    yield match, minute, now, lead
                leader = now


def test_stored_samples_in_several_batches(spark, scratch):
    samples = read_table(spark, data_dir("sf0.001"), "player_timeseries")
    samples.repartition(3).write.parquet(f"{scratch}/in")
    found = live_economy(spark, f"{scratch}/in", samples.schema, f"{scratch}/report", f"{scratch}/state", 1)
    want = sorted(changes(samples.collect()))
    assert sorted(map(tuple, found.collect())) == want and want


def test_late_samples_correct_earlier_minutes_after_a_restart(spark, scratch):
    # Made-up match: dire leads in minute 1 only until a late radiant sample arrives.
    first = [(1, 0, True, 0, 10.0, 100), (1, 5, False, 0, 10.0, 50), (1, 5, False, 1, 70.0, 300), (1, 5, False, 2, 190.0, 900), (1, 0, None, 9, 70.0, 9999)]
    late = [(1, 0, True, 1, 65.0, 500), (2, 0, True, 0, 5.0, None)]
    frame = spark.createDataFrame(first, SCHEMA)

    def run(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = live_economy(spark, f"{scratch}/in", frame.schema, f"{scratch}/report", f"{scratch}/state")
        return sorted(map(tuple, found.collect()))

    assert run(first) == [(1, 1, "dire", -200)]
    assert run(late) == [(1, 3, "dire", -400)]


def test_nothing_landed_yet(spark, scratch):
    os.makedirs(f"{scratch}/in")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert live_economy(spark, f"{scratch}/in", schema, f"{scratch}/report", f"{scratch}/state").count() == 0
