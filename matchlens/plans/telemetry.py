"""Jobs over the stored telemetry: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls; each reads only the
tables it needs (with declared schemas, so scans are pruned to the used
columns) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import derived_zones, encounters, matchups, model, phases, sketches, spatial, timeseries, wards, zones
from ..session import checkpoint_dir
from ..sources.tables import bounds_values, camp_zones, map_bounds, read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_timeseries")


def _bounds(spark: SparkSession, root: str) -> dict:
    return bounds_values(map_bounds(spark, root))


def sample_deltas(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.sample_deltas(_samples(spark, root))


def player_coverage(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.player_coverage(_samples(spark, root))


def minute_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.minute_snapshots(_samples(spark, root))


def minute_growth(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.minute_growth(_samples(spark, root))


def best_minutes(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.best_minutes(_samples(spark, root))


def delta_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.delta_stats(_samples(spark, root))


def team_net_worth_advantage(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.team_net_worth_advantage(_samples(spark, root))


def coordinate_range(spark: SparkSession, root: str) -> DataFrame:
    return spatial.coordinate_range(_samples(spark, root))


def normalize_positions(spark: SparkSession, root: str) -> DataFrame:
    return spatial.normalize_positions(_samples(spark, root), _bounds(spark, root))


def normalized_range(spark: SparkSession, root: str) -> DataFrame:
    return spatial.normalized_range(_samples(spark, root), _bounds(spark, root))


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return spatial.grid_cells(_samples(spark, root), _bounds(spark, root))


def spatial_growth(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_growth(_samples(spark, root), _bounds(spark, root))


def spatial_concentration(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_concentration(spatial.spatial_growth(_samples(spark, root), _bounds(spark, root)))


def movement_density(spark: SparkSession, root: str) -> DataFrame:
    return spatial.movement_density(_samples(spark, root), _bounds(spark, root))


def growth_density(spark: SparkSession, root: str) -> DataFrame:
    return spatial.growth_density(_samples(spark, root), _bounds(spark, root))


def efficiency_grid(spark: SparkSession, root: str) -> DataFrame:
    return spatial.efficiency_grid(_samples(spark, root), _bounds(spark, root))


def top_efficiency_cells(spark: SparkSession, root: str) -> DataFrame:
    return spatial.top_efficiency_cells(_samples(spark, root), _bounds(spark, root))


def spatial_summary(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_summary(_samples(spark, root), _bounds(spark, root))


def heatmap_layers(spark: SparkSession, root: str) -> DataFrame:
    return spatial.heatmap_layers(_samples(spark, root), _bounds(spark, root))


def hero_movement_density(spark: SparkSession, root: str) -> DataFrame:
    return spatial.hero_movement_density(_samples(spark, root), _bounds(spark, root))


def map_bounds_table(spark: SparkSession, root: str) -> DataFrame:
    return map_bounds(spark, root)


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return camp_zones_table(spark, root)


def camp_zones_table(spark: SparkSession, root: str) -> DataFrame:
    return camp_zones(spark, root)


def zone_containment(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_containment(_samples(spark, root), _zones(spark, root))


def assign_camps(spark: SparkSession, root: str) -> DataFrame:
    return zones.assign_camps(_samples(spark, root), _zones(spark, root))


def camp_summary(spark: SparkSession, root: str) -> DataFrame:
    return zones.camp_summary(zones.assign_camps(_samples(spark, root), _zones(spark, root)))


def camp_report(spark: SparkSession, root: str) -> DataFrame:
    return zones.camp_report(zones.camp_summary(zones.assign_camps(_samples(spark, root), _zones(spark, root))))


def camp_coverage(spark: SparkSession, root: str) -> DataFrame:
    return zones.camp_coverage(zones.assign_camps(_samples(spark, root), _zones(spark, root)))


def camp_contribution(spark: SparkSession, root: str) -> DataFrame:
    return zones.camp_contribution(zones.assign_camps(_samples(spark, root), _zones(spark, root)))


def camp_share_by_hero(spark: SparkSession, root: str) -> DataFrame:
    return zones.camp_share_by_hero(_samples(spark, root), _zones(spark, root))


def farming_routes(spark: SparkSession, root: str) -> DataFrame:
    assigned = zones.assign_camps(_samples(spark, root), _zones(spark, root))
    return zones.farming_routes(assigned, read_table(spark, root, "player_matches"))


def lane_phase_economy(spark: SparkSession, root: str) -> DataFrame:
    return matchups.lane_phase_economy(read_table(spark, root, "player_matches"), _samples(spark, root))


def ward_coverage(spark: SparkSession, root: str) -> DataFrame:
    return wards.ward_coverage(read_table(spark, root, "ward_placements"), _bounds(spark, root))


def approx_unique_players(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_unique_players(_samples(spark, root))


def approx_net_worth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_net_worth_quantiles(_samples(spark, root))


def win_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return model.win_outcome_model(_samples(spark, root), read_table(spark, root, "matches"))


def player_encounters(spark: SparkSession, root: str) -> DataFrame:
    return encounters.player_encounters(_samples(spark, root))


def derived_camp_zones(spark: SparkSession, root: str) -> DataFrame:
    return derived_zones.derived_camp_zones(_samples(spark, root), _bounds(spark, root))


def comeback_points(spark: SparkSession, root: str) -> DataFrame:
    return phases.comeback_points(_samples(spark, root))


def ward_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return wards.ward_lifetimes(read_table(spark, root, "ward_placements"), read_table(spark, root, "matches"))
