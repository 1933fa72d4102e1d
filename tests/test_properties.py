"""Laws every player query keeps: independence of input order and partitioning, and per-player locality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.operators import spatial, timeseries, zones
from matchlens.sources.tables import bounds_values, camp_zones, map_bounds, read_table

from .compare import rows_of_spark
from .conftest import data_dir


@pytest.fixture(scope="module")
def stored(spark):
    folder = data_dir("sf0.01")
    return (read_table(spark, folder, "player_timeseries"), bounds_values(map_bounds(spark, folder)),
            camp_zones(spark, folder))


def rows(df):
    return rows_of_spark(df)


@pytest.mark.parametrize("op", [
    lambda s, b, z: spatial.spatial_growth(s, b),
    lambda s, b, z: spatial.efficiency_grid(s, b),
    lambda s, b, z: timeseries.minute_growth(s),
    lambda s, b, z: timeseries.delta_stats(s),
    lambda s, b, z: zones.camp_contribution(zones.assign_camps(s, z)),
])
def test_order_and_partitioning_do_not_matter(stored, op):
    s, b, z = stored
    shuffled = s.orderBy(F.rand(11)).repartition(13)
    assert rows(op(s, b, z)) == rows(op(shuffled, b, z))


def test_all_players_equal_single_player_runs(stored):
    s, b, _ = stored
    whole = rows(spatial.spatial_growth(s, b))
    keys = [tuple(r) for r in s.select("match_id", "player_id").distinct().orderBy("player_id").limit(3).collect()]
    for m, p in keys:
        one = s.filter((F.col("match_id") == m) & (F.col("player_id") == p))
        assert rows(spatial.spatial_growth(one, b)) == [r for r in whole if r[0] == m and r[1] == p]


def test_movement_histogram_equals_numpy(stored):
    s, b, _ = stored
    inb = spatial.normalize_positions(s, b).collect()
    got = {}
    for r in spatial.movement_density(s, b).collect():
        got[(r.match_id, r.player_id, r.grid_x, r.grid_y)] = r.seconds
    by_player = {}
    for r in inb:
        by_player.setdefault((r.match_id, r.player_id), []).append((r.normalized_x, r.normalized_y))
    edges = np.array([i * (1.0 / 10) for i in range(11)])
    for (m, p), pts in by_player.items():
        xs, ys = np.array(pts).T
        hist, _, _ = np.histogram2d(xs, ys, bins=[edges, edges])
        want = {(m, p, gx, gy): int(hist[gx, gy]) for gx in range(10) for gy in range(10) if hist[gx, gy] > 0}
        assert {k: v for k, v in got.items() if k[:2] == (m, p)} == want


def test_zone_growth_never_exceeds_total(stored):
    s, _, z = stored
    for r in zones.camp_contribution(zones.assign_camps(s, z)).collect():
        assert 0 <= r.camp_positive_growth <= r.total_positive_growth
