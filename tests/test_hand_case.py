"""A hand-computed player covering boundaries, ties, gaps and nulls.

One player; bounds 0 to 100 on both axes; grid 10. Zones in catalog order:
1 at (10, 5) radii (5, 5); 2 at (20, 5) radii (10, 5); 3 at (100, 100) radii (0, 5).
"""

import pytest
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import spatial, timeseries, zones

BOUNDS = {"xmin": 0.0, "xmax": 100.0, "ymin": 0.0, "ymax": 100.0}

# (sample_index, seconds, x, y, net_worth, xp)
SAMPLES = [
    (0, -1.0, 5.0, 5.0, 600, 0),
    (1, 0.0, 5.0, 5.0, 650, 0),
    (2, 30.0, 15.0, 5.0, 700, 10),
    (3, 59.0, 15.0, 5.0, 700, 20),
    (4, 60.0, 100.0, 100.0, 900, 50),
    (5, 61.0, 120.0, 50.0, 1000, 60),
    (6, 185.0, 30.0, 5.0, 950, 100),
    (7, 186.0, 30.0, 5.0, 1100, 130),
]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (1, 0, 7, "Anna", 5, "npc_dota_hero_axe", True, i, 3000 + int(s * 30), s, s / 60, x, y, nw, xp)
        for i, s, x, y, nw, xp in SAMPLES
    ]
    return spark.createDataFrame(rows, schemas.PLAYER_TIMESERIES)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(0, 1, "small", 10.0, 5.0, 5.0, 5.0), (1, 2, "large", 20.0, 5.0, 10.0, 5.0), (2, 3, "ancient", 100.0, 100.0, 0.0, 5.0)],
        "zone_order int, camp_id bigint, camp_type string, center_x double, center_y double, rx double, ry double",
    )


def test_coverage_includes_pre_game(samples):
    r = timeseries.player_coverage(samples).collect()[0]
    assert (r.first_second, r.last_second, r.samples) == (-1.0, 186.0, 8)


def test_minutes_skip_gaps(samples):
    rows = timeseries.minute_growth(samples).orderBy("minute").collect()
    assert [r.minute for r in rows] == [0, 1, 3]
    assert [r.net_worth for r in rows] == [700, 1000, 1100]
    assert [r.net_worth_gained for r in rows] == [None, 300, 100]
    assert [r.xp_gained for r in rows] == [None, 40, 70]


def test_delta_stats(samples):
    r = timeseries.delta_stats(samples).collect()[0]
    assert (r.snapshots, r.positive_snapshots, r.zero_snapshots, r.negative_snapshots) == (6, 4, 1, 1)
    assert r.total_positive_growth == 500


def test_normalized_range_is_unfiltered(samples):
    assert spatial.normalized_range(samples, BOUNDS).collect()[0].max_normalized_x == 1.2


def test_spatial_growth_and_concentration(samples):
    g = {(r.grid_x, r.grid_y): r for r in spatial.spatial_growth(samples, BOUNDS).collect()}
    assert set(g) == {(9, 9), (3, 0), (1, 0)}
    assert (g[(9, 9)].total_nw_growth, g[(9, 9)].growth_share_pct) == (200, 50.0)
    assert (g[(3, 0)].total_nw_growth, g[(3, 0)].growth_share_pct) == (150, 37.5)
    assert (g[(1, 0)].total_nw_growth, g[(1, 0)].growth_share_pct) == (50, 12.5)
    conc = spatial.spatial_concentration(spatial.spatial_growth(samples, BOUNDS)).collect()[0]
    assert conc.top_share == 100.0


def test_histogram_edges(samples):
    cells = {(r.grid_x, r.grid_y): r.seconds for r in spatial.movement_density(samples, BOUNDS).collect()}
    assert cells == {(0, 0): 1, (1, 0): 2, (2, 0): 2, (9, 9): 1}


def test_efficiency_needs_exposure(samples):
    grid = spatial.efficiency_grid(samples, BOUNDS)
    assert grid.count() == 100
    assert grid.filter(F.col("nw_per_second") != 0).count() == 0
    assert spatial.top_efficiency_cells(samples, BOUNDS).count() == 0
    top = spatial.top_efficiency_cells(samples, BOUNDS, min_exposure=2).orderBy("rank_no").collect()
    assert [(r.grid_x, r.grid_y, r.nw_per_second) for r in top] == [(2, 0, 75.0), (1, 0, 25.0)]


@pytest.mark.parametrize("strategy", ["inline", "cells"])
def test_camps(samples, catalog, strategy):
    assigned = zones.assign_camps(samples, catalog, strategy)
    camps = {r.sample_index: r.camp_id for r in assigned.collect()}
    assert camps == {1: 1, 2: 1, 3: 1, 4: None, 5: None, 6: 2, 7: 2}
    summary = {r.camp_id: r for r in zones.camp_summary(assigned).collect()}
    assert (summary[2].seconds_near_camp, summary[2].positive_nw_growth, summary[2].nw_growth_per_second) == (2, 150, 75.0)
    assert (summary[1].seconds_near_camp, summary[1].positive_nw_growth) == (3, 50)
    report = {r.camp_id: r for r in zones.camp_report(zones.camp_summary(assigned)).collect()}
    assert report[1].nw_growth_per_second == 16.67
    cov = zones.camp_coverage(assigned).collect()[0]
    assert (cov.gameplay_samples, cov.samples_in_zone) == (7, 5)
    c = zones.camp_contribution(assigned).collect()[0]
    assert (c.total_positive_growth, c.camp_positive_growth, c.camp_share) == (500, 200, 40.0)


def test_zone_pairs_include_overlaps(samples, catalog):
    pairs = zones.zone_containment(samples, catalog).collect()
    by_sample = {}
    for r in pairs:
        by_sample.setdefault(r.sample_index, set()).add(r.camp_id)
    assert by_sample == {1: {1}, 2: {1, 2}, 3: {1, 2}, 6: {2}, 7: {2}}


def test_zone_strategies_agree_on_stored_tables(spark):
    from matchlens.sources.tables import camp_zones, read_table

    from .conftest import data_dir

    folder = data_dir("sf0.01")
    s, z = read_table(spark, folder, "player_timeseries"), camp_zones(spark, folder)
    inline = sorted(map(tuple, zones.assign_camps(s, z, "inline").collect()))
    cells = sorted(map(tuple, zones.assign_camps(s, z, "cells").collect()))
    assert inline == cells
    pairs_inline = sorted(map(tuple, zones.zone_containment(s, z, "inline").collect()))
    pairs_cells = sorted(map(tuple, zones.zone_containment(s, z, "cells").collect()))
    assert pairs_inline == pairs_cells


@pytest.mark.parametrize("chunk", ["1", "3", "1000"])
def test_chunked_previous_sample_lookup_is_exact(spark, samples, chunk):
    from matchlens.operators.timeseries import LAG_CHUNK_CONF

    from .conftest import data_dir
    from matchlens.sources.tables import read_table

    stored = read_table(spark, data_dir("odd"), "player_timeseries")
    spark.conf.set(LAG_CHUNK_CONF, "0")
    want = [sorted(map(tuple, timeseries.sample_deltas(df).collect())) for df in (samples, stored)]
    want_stats = sorted(map(tuple, timeseries.delta_stats(stored).collect()))
    try:
        spark.conf.set(LAG_CHUNK_CONF, chunk)
        got = [sorted(map(tuple, timeseries.sample_deltas(df).collect())) for df in (samples, stored)]
        got_stats = sorted(map(tuple, timeseries.delta_stats(stored).collect()))
    finally:
        spark.conf.set(LAG_CHUNK_CONF, "0")
    assert got == want
    assert got_stats == want_stats
