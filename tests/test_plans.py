"""Plan shape: telemetry queries stay in the JVM, prune their scans and shuffle samples once."""

import pytest

from matchlens.plans import telemetry, warehouse

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    telemetry.spatial_growth, telemetry.efficiency_grid, telemetry.minute_growth, telemetry.delta_stats,
    telemetry.assign_camps, telemetry.camp_contribution, telemetry.heatmap_layers, warehouse.top_kills,
])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInArrow" not in plan


@pytest.mark.parametrize("job", [telemetry.spatial_growth, telemetry.efficiency_grid, telemetry.spatial_concentration,
                                 telemetry.assign_camps, telemetry.delta_stats])
def test_one_sample_shuffle(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job,exchanges", [(telemetry.grid_cells, 0), (telemetry.zone_containment, 0), (telemetry.movement_density, 1)])
def test_positions_are_not_sorted_by_player(spark, job, exchanges):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == exchanges and "Window" not in plan


def test_scan_is_pruned_and_filtered(spark):
    plan = plan_of(telemetry.spatial_growth(spark, data_dir("sf0.001")))
    assert "hero_name" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "GreaterThanOrEqual(game_time_seconds,0.0)" in plan


def test_leaderboard_limits_before_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(warehouse.top_kills(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
