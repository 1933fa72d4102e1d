"""Teamfights, ratings, encounters, derived zones, phases, ward lifetimes and landing folders on small made-up cases."""

import itertools
import os

import numpy as np
import pytest

from matchlens.operators import builders, derived_zones, encounters, phases, ratings, teamfights, wards, zones
from matchlens.sources.tables import flatten_camp_zones

from .documents import document, frame, with_player

SAMPLE = "match_id long, player_id long, is_radiant boolean, sample_index long, tick long, game_time_seconds double, x double, y double, net_worth long, xp long"


def test_overlapping_fights_count_separately(spark):
    # Samples at second 0, 1 and 2; player 0 (radiant) goes 100, 150, 400 and player 5 (dire) 100, 90, 200.
    fights = ['{"start":0,"end":1,"deaths":2}', '{"start":0.5,"end":2}', '{"start":"x","end":2}', "broken", '{"start":-5,"end":2}']
    doc = document(7, teamfights=fights)
    doc = with_player(doc, 0, net_worth_t=[100, 150, 400], kills_log=['{"time":1,"key":"a"}', '{"time":2,"key":"b"}', '{"key":"c"}'])
    doc = with_player(doc, 5, net_worth_t=[100, 90, 200], kills_log=['{"time":0.4,"key":"a"}'])
    doc = with_player(doc, 1, net_worth_t=[None, 500, 900])
    for i in (2, 3, 4, 6, 7, 8, 9):
        doc = with_player(doc, i, net_worth_t=[5, 5, 5])
    doc = with_player(doc, 9, is_radiant=None, net_worth_t=[1, 1000, 2000])
    rows = sorted(teamfights.teamfight_report(builders.documents(frame(spark, [doc, doc]))).collect(), key=lambda r: r.fight_index)
    got = [(r.fight_index, r.deaths, r.radiant_kills, r.dire_kills, r.radiant_gain, r.dire_gain) for r in rows]
    # Nobody has a known worth before second 0, so the last fight has kills only.
    assert got == [(0, 2, 1, 1, 50, -10), (1, None, 2, 0, 300, 100), (4, None, 2, 1, 0, 0)]


def test_ratings_maximise_the_penalised_likelihood(spark):
    rng = np.random.default_rng(1)
    games = [(*map(int, rng.choice(8, 2, replace=False) + 100), bool(rng.random() < 0.6)) for _ in range(120)]
    odd = [(100, 100, True), (None, 101, True), (100, 101, None)]
    table = spark.createDataFrame(games + odd, "radiant_team_id long, dire_team_id long, radiant_win boolean")
    x = np.zeros((len(games), 9))
    for row, (a, b, _) in zip(x, games, strict=True):
        row[[0, a - 99, b - 99]] = 1, 1, -1
    won, w = np.array([g[2] for g in games], float), np.zeros(9)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(9), x.T @ (won - p) - w)
    rows = {r.team_id: r for r in ratings.team_ratings(table).collect()}
    assert [rows[100 + i].strength for i in range(8)] == pytest.approx(np.exp(w[1:]).tolist(), rel=1e-6)
    assert rows[100].radiant_edge == pytest.approx(np.exp(w[0]), rel=1e-6)
    for team, r in rows.items():
        mine = [(g[2] if g[0] == team else not g[2]) for g in games if team in g[:2]]
        assert (r.games, r.wins) == (len(mine), sum(mine))


def test_a_team_that_always_wins_has_a_finite_rating(spark):
    rows = ratings.team_ratings(spark.createDataFrame([(1, 2, True)], "radiant_team_id long, dire_team_id long, radiant_win boolean")).collect()
    strength = {r.team_id: r.strength for r in rows}
    assert 1 < strength[1] < 2 and strength[1] * strength[2] == pytest.approx(1)
    assert ratings.team_ratings(spark.createDataFrame([], "radiant_team_id long, dire_team_id long, radiant_win boolean")).count() == 0


def test_encounters_equal_all_pairs(spark):
    rng, rows = np.random.default_rng(3), []
    for player, radiant in ((0, True), (1, True), (5, False), (6, False)):
        at = rng.uniform(0, 4000, 2)
        for i in range(400):
            at = np.clip(at + rng.normal(0, 300, 2), 0, 4000)
            tick = 3000 + 30 * i + int(rng.integers(0, 12))
            rows.append((1, player, radiant, i, tick, tick / 30, float(at[0]), float(at[1]), 0, 0))
    odd = [(1, 7, None, 0, 3000, 100.0, 1.0, 1.0, 0, 0), (1, 8, False, 0, 3000, -1.0, 1.0, 1.0, 0, 0), (1, 9, False, 0, 3000, 1.0, None, 1.0, 0, 0)]
    found = encounters.player_encounters(spark.createDataFrame(rows + odd, SAMPLE)).collect()
    want = []
    for a, b in itertools.product((0, 1), (5, 6)):
        contacts = []
        for p in (r for r in rows if r[1] == a):
            near = [np.hypot(p[6] - q[6], p[7] - q[7]) for q in rows if q[1] == b and abs(q[4] - p[4]) <= 15]
            contacts += [(p[4], p[5], min(near))] if near and min(near) <= 1000 else []
        groups = []
        for c in contacts:
            if not groups or c[0] - groups[-1][-1][0] > 450:
                groups.append([])
            groups[-1].append(c)
        want += [(a, b, g[0][0], g[-1][0], g[0][1], pytest.approx(min(c[2] for c in g))) for g in groups]
    got = [(r.radiant_player_id, r.dire_player_id, r.from_tick, r.to_tick, r.from_second, r.closest) for r in found]
    assert len(want) > 8 and sorted(got) == sorted(want, key=lambda w: w[:3])


def test_planted_farming_places_become_zones(spark):
    # Gains in two touching cells (one only at a corner) and in one far away; small gains all over the map.
    places = [(5, 5, 500), (6, 6, 400), (30, 31, 600)] + [(i, 20, 10) for i in range(40)]
    rows, worth = [(1, 0, True, 0, 0, 0.0, 0.0, 0.0, 0, 0)], 0
    for i, (cx, cy, gain) in enumerate(places):
        worth += gain
        rows.append((1, 0, True, i + 1, i + 1, float(i + 1), cx * 10 + 5.0, cy * 10 + 5.0, worth, 0))
    bounds = {"xmin": 0.0, "xmax": 400.0, "ymin": 0.0, "ymax": 400.0}
    samples = spark.createDataFrame(rows, SAMPLE)
    found = derived_zones.derived_camp_zones(samples, bounds, share=0.7)
    got = [(r.zone_order, r.id, r.type, *r.center, *r.zone, r.growth) for r in found.orderBy("zone_order").collect()]
    assert got == [(0, 1, None, 60.0, 60.0, 10.0, 10.0, 900), (1, 2, None, 305.0, 315.0, 5.0, 5.0, 600)]
    assigned = zones.assign_camps(samples, flatten_camp_zones(found)).filter("camp_id IS NOT NULL").count()
    assert assigned == 3
    assert derived_zones.derived_camp_zones(samples.limit(1), bounds).count() == 0


def test_phases_have_the_least_total_of_all_cuts():
    rng = np.random.default_rng(4)
    for series in [rng.normal(0, 1, 9) + np.repeat([3, -3, 0], 3) for _ in range(20)] + [np.ones(6), np.array([2.0])]:
        n = len(series)
        price = 2 * np.log(n) * series.var()
        totals = {}
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = np.split(series, cuts)
            totals[(*cuts, n)] = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
        least = min(totals.values()) + 1e-9
        best = min((len(c), [-e for e in c]) for c, total in totals.items() if total <= least)
        assert phases.steady_phases(series) == [-e for e in best[1]]


def test_planted_turns_are_found(spark):
    rows, worth = [], 10_000
    for minute in range(40):
        worth += 500 if minute < 20 else -800
        for player, radiant, value in ((0, True, worth), (5, False, 5000)):
            rows.append((1, player, radiant, minute, minute * 1800, minute * 60.0, 0.0, 0.0, value, 0))
    rows.append((2, 0, True, 0, 0, 0.0, 0.0, 0.0, 5, 0))
    rows.append((1, 0, True, 99, 99 * 1800, 99 * 60.0, 0.0, 0.0, 5, 0))
    got = [tuple(r) for r in phases.comeback_points(spark.createDataFrame(rows, SAMPLE)).orderBy("phase").collect()]
    assert got == [(1, 0, 1, 19, 500.0, False), (1, 1, 20, 39, -800.0, True)]


def test_ward_survival_is_the_textbook_estimate(spark):
    # Five observers: removed after 1, 2 and 2 seconds, standing for 1 and 3 seconds until the end at second 10.
    placed = [(0.0, 1.0), (0.0, 2.0), (3.0, 5.0), (9.0, None), (7.0, None)]
    rows = [(1, i, "observer", a, b) for i, (a, b) in enumerate(placed)] + [(1, 9, None, 5.0, 4.0), (2, 0, "observer", 0.0, 1.0)]
    table = spark.createDataFrame(rows, "match_id long, ward_index long, ward_type string, placed_seconds double, removed_seconds double")
    matches = spark.createDataFrame([(1, 10.0), (2, 0.0)], "match_id long, duration_seconds double")
    got = {(r.ward_type, r.age_ticks): (r.at_risk, r.removed, round(r.survival, 9)) for r in wards.ward_lifetimes(table, matches).collect()}
    assert got == {("observer", 30): (5, 1, 0.8), ("observer", 60): (3, 2, round(0.8 / 3, 9)), (None, 0): (1, 1, 0.0)}
