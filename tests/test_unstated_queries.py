"""Queries whose result is not one exact table: checked against exact answers, round trips and laws."""

import math

import pytest
from pyspark.sql import functions as F

from matchlens.plans import documents, telemetry, warehouse
from matchlens.operators import timeseries
from matchlens.sources.tables import read_table

from .compare import duck
from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_unique_players_estimate_within_five_percent(spark, scale):
    folder = data_dir(scale)
    est = telemetry.approx_unique_players(spark, folder).collect()[0][0]
    exact = duck(folder).sql("SELECT count(DISTINCT account_id) FROM player_timeseries").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    samples = read_table(spark, folder, "player_timeseries")
    values = {}
    for r in timeseries.minute_snapshots(samples).filter(F.col("net_worth").isNotNull()).collect():
        values.setdefault(r.minute, []).append(r.net_worth)
    rows = telemetry.approx_net_worth_quantiles(spark, folder).collect()
    assert {r.minute for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.minute])
        n = len(v)
        assert r.snapshots == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_win_model_is_a_monotone_probability(spark):
    folder = data_dir("sf0.1")
    rows = telemetry.win_outcome_model(spark, folder).collect()
    adv = telemetry.team_net_worth_advantage(spark, folder).filter("minute = 10").count()
    assert len(rows) == adv
    ordered = sorted(rows, key=lambda r: r.advantage_10)
    for a, b in zip(ordered, ordered[1:]):
        assert 0.0 <= a.win_probability <= 1.0
        assert a.win_probability <= b.win_probability + 1e-12
        if a.advantage_10 == b.advantage_10:
            assert a.win_probability == b.win_probability


def test_player_card_round_trips(spark):
    folder = data_dir("sf0.01")
    card = {(r.source_file, r.roster_position, r.attribute): r for r in documents.player_card(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql("""
        SELECT source_file, CAST(generate_subscripts(players, 1) - 1 AS INTEGER) AS pos, unnest(players) AS p
        FROM (SELECT DISTINCT ON (source_file) * FROM parsed_matches)""").fetchall()
    assert len(card) == 25 * len(rows)
    for source_file, pos, p in rows:
        for attribute in ("player_name", "account_id", "kda", "is_radiant", "teamfight_participation", "kills"):
            got = card[(source_file, pos, attribute)]
            want = p[attribute]
            assert got.is_null == (want is None)
            if want is None:
                assert got.attribute_value is None
            elif isinstance(want, bool):
                assert got.attribute_value == ("true" if want else "false")
            elif isinstance(want, float):
                assert float(got.attribute_value) == want
            else:
                assert got.attribute_value == str(want)


def test_log_profile_counts_entries(spark):
    folder = data_dir("sf0.01")
    prof = {(r.source_file, r.roster_position, r.field): r for r in documents.player_log_profile(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql("""
        SELECT source_file, CAST(generate_subscripts(players, 1) - 1 AS INTEGER) AS pos,
               unnest(players).position_log AS log, unnest(players).item_uses AS items
        FROM (SELECT DISTINCT ON (source_file) * FROM parsed_matches)""").fetchall()
    for source_file, pos, log, items in rows:
        r = prof[(source_file, pos, "position_log")]
        assert (r.kind, r.entries) == ("list", len(log))
        r = prof[(source_file, pos, "item_uses")]
        if items is None:
            assert (r.kind, r.entries, r.preview) == ("null", None, None)
        else:
            assert (r.kind, r.entries) == ("map", len(items))


def test_audit_matches_brute_force(spark):
    folder = data_dir("sf0.1")
    got = {(r.match_id, r.rule, r.severity) for r in warehouse.silver_quality_audit(spark, folder).collect()}
    con = duck(folder)
    ids = {r[0] for t in ("matches", "player_matches", "player_timeseries")
           for r in con.sql(f"SELECT DISTINCT match_id FROM {t} WHERE match_id IS NOT NULL").fetchall()}
    have = {t: {r[0] for r in con.sql(f"SELECT DISTINCT match_id FROM {t}").fetchall()}
            for t in ("matches", "player_matches", "player_timeseries")}
    want = set()
    for m in ids:
        if not all(m in have[t] for t in have):
            want.add((m, "incomplete", "error"))

    def q(sql):
        return {r[0] for r in con.sql(sql).fetchall()}

    for m in q("SELECT match_id FROM matches GROUP BY 1 HAVING count(*) <> 1"):
        want.add((m, "match_rows", "error"))
    for m in q("SELECT match_id FROM matches WHERE radiant_win IS NULL"):
        want.add((m, "radiant_win_null", "warning"))
    for m in q("SELECT match_id FROM matches WHERE duration_seconds IS NULL"):
        want.add((m, "duration_null", "warning"))
    for m in q("SELECT match_id FROM player_matches GROUP BY 1 HAVING count(*) <> 10"):
        want.add((m, "player_rows", "error"))
    for m in q("SELECT match_id FROM player_matches WHERE hero_id IS NULL"):
        want.add((m, "hero_id_null", "error"))
    for m in q("SELECT match_id FROM player_matches WHERE account_id IS NULL"):
        want.add((m, "account_id_null", "warning"))
    for m in q("SELECT match_id FROM player_matches WHERE lane_efficiency_pct < 0 OR lane_efficiency_pct > 100"):
        want.add((m, "lane_efficiency_range", "note"))
    for m in q("SELECT match_id FROM player_timeseries GROUP BY 1 HAVING count(DISTINCT player_id) <> 10"):
        want.add((m, "player_count", "error"))
    for m in q("SELECT match_id FROM player_timeseries GROUP BY match_id, player_id, sample_index HAVING count(*) > 1"):
        want.add((m, "duplicate_sample", "error"))
    for m in q("SELECT match_id FROM player_timeseries WHERE net_worth IS NULL"):
        want.add((m, "net_worth_null", "warning"))
    for m in q("SELECT match_id FROM player_timeseries WHERE xp IS NULL"):
        want.add((m, "xp_null", "warning"))
    assert got == want
