"""Report jobs: one run computes a main table and the side tables that go with it.

Each report returns its main DataFrame. The side outputs are delivered in the
same run: written as Parquet tables below ``output`` when a folder is given,
otherwise checkpointed into the session's checkpoint folder, which computes
them and makes them available through ``last_side_outputs``. Shared
intermediates (the growth cells, the zone assignment, the efficiency grid) are
checkpointed once and reused by the parts that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import leaderboards, profile, spatial, timeseries, zones
from ..session import checkpoint_dir
from ..sources.tables import bounds_values, camp_zones, map_bounds, read_table
from .documents import DEFAULT_SEARCH, documents
from .outputs import deliver as _deliver


def leaderboard_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Dataset summary (returned) and the six leaderboards (side outputs); the two person
    leaderboards rank one checkpointed per-person aggregate."""
    pm = read_table(spark, root, "player_matches")
    m = read_table(spark, root, "matches")
    checkpoint_dir(spark)
    people = leaderboards.person_totals(pm).checkpoint(eager=True)
    side = {
        "top_kills": leaderboards.top_kills(pm, totals=people),
        "top_net_worth": leaderboards.top_net_worth(pm, m),
        "net_worth_per_minute": leaderboards.net_worth_per_minute(pm, m),
        "damage_efficiency": leaderboards.damage_efficiency(pm),
        "teamfight_participation": leaderboards.teamfight_participation(pm, totals=people),
        "low_economy_impact": leaderboards.low_economy_impact(pm),
    }
    return _deliver(spark, leaderboards.dataset_summary(m, pm), side, output)


def economy_timeline_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per-minute growth curves of every player (returned), with coverage and best minutes."""
    samples = read_table(spark, root, "player_timeseries")
    checkpoint_dir(spark)
    growth = timeseries.minute_growth(samples).checkpoint(eager=True)
    ranked = timeseries.top_per_player(
        growth.filter(F.col("net_worth_gained").isNotNull()),
        [F.col("net_worth_gained").desc(), F.col("minute").asc()], 10,
    ).select(*timeseries.KEY, "rank_no", "minute", "net_worth_gained", "net_worth", "x", "y")
    side = {"player_coverage": timeseries.player_coverage(samples), "best_minutes": ranked}
    return _deliver(spark, growth, side, output)


def spatial_growth_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Growth cells of every player (returned), with ranges, delta stats, concentration and the top 20.

    Cells and per-player figures come from one grouping-sets aggregate over the
    per-player deltas (one shuffle of the samples), checkpointed once.
    """
    samples = read_table(spark, root, "player_timeseries")
    bounds = bounds_values(map_bounds(spark, root))
    checkpoint_dir(spark)
    figures = spatial.growth_and_player_figures(samples, bounds).checkpoint(eager=True)
    growth = spatial.growth_cells_from(figures).checkpoint(eager=True)
    side = {
        **spatial.player_figures_from(figures),
        "spatial_concentration": spatial.spatial_concentration(growth),
        "top_growth_cells": spatial.top_growth_cells(growth, 20),
    }
    return _deliver(spark, growth, side, output)


def heatmap_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Dense heatmap layers (returned), the reconciled spatial summary and the most efficient cells.

    Cell totals and per-player sample totals come from one grouping-sets
    aggregate (one shuffle of the samples), checkpointed once; the dense grid,
    the summary and the ranking are derived from it.
    """
    samples = read_table(spark, root, "player_timeseries")
    bounds = bounds_values(map_bounds(spark, root))
    checkpoint_dir(spark)
    totals = spatial.cell_and_player_totals(samples, bounds).checkpoint(eager=True)
    cells = totals.filter(F.col("level") == "cell")
    grid = spatial.dense_grid(cells).checkpoint(eager=True)
    per_player = totals.filter(F.col("level") == "player").select(
        *timeseries.KEY, F.col("seconds").alias("in_bounds_samples"), "positive_events",
        F.coalesce(F.col("nw_growth"), F.lit(0)).cast("bigint").alias("positive_growth"),
    )
    grid_totals = cells.groupBy(*timeseries.KEY).agg(
        F.sum("seconds").cast("bigint").alias("movement_grid_total"),
        F.coalesce(F.sum("nw_growth"), F.lit(0)).cast("bigint").alias("growth_grid_total"),
    )
    summary = per_player.join(grid_totals, timeseries.KEY, "left").select(
        *timeseries.KEY, "in_bounds_samples", "positive_events", "positive_growth",
        F.coalesce(F.col("movement_grid_total"), F.lit(0)).cast("bigint").alias("movement_grid_total"),
        F.coalesce(F.col("growth_grid_total"), F.lit(0)).cast("bigint").alias("growth_grid_total"),
    ).checkpoint(eager=True)
    unreconciled = summary.filter(
        (F.col("movement_grid_total") != F.col("in_bounds_samples"))
        | (F.col("growth_grid_total") != F.col("positive_growth"))
    ).limit(1).count()
    if unreconciled:
        raise AssertionError("grid totals do not reconcile with sample totals")
    top = timeseries.top_per_player(
        grid.filter(F.col("seconds") >= F.lit(spatial.MIN_EXPOSURE)),
        [F.col("nw_per_second").desc(), F.col("grid_y").asc(), F.col("grid_x").asc()], 15,
    ).select(*timeseries.KEY, "rank_no", "grid_x", "grid_y", "seconds", "nw_growth", "nw_per_second")
    value = F.col("_l.v")
    layers = grid.select(
        *timeseries.KEY, "grid_x", "grid_y",
        F.explode(F.array(
            F.struct(F.lit("movement").alias("layer"), F.col("seconds").cast("double").alias("v")),
            F.struct(F.lit("growth").alias("layer"), F.col("nw_growth").cast("double").alias("v")),
            F.struct(F.lit("efficiency").alias("layer"), F.col("nw_per_second").alias("v")),
        )).alias("_l"),
    ).select(*timeseries.KEY, F.col("_l.layer").alias("layer"), "grid_x", "grid_y",
             F.when(value > 0, value).alias("cell_value"))
    return _deliver(spark, layers, {"spatial_summary": summary, "top_efficiency_cells": top}, output)


def camp_farming_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Top camps per player (returned), with zone coverage and the share of growth won in zones.

    Camp and player figures come from one grouping-sets aggregate of the
    assigned samples; only that aggregate (far smaller than the samples) is
    checkpointed.
    """
    samples = read_table(spark, root, "player_timeseries")
    catalog = camp_zones(spark, root)
    checkpoint_dir(spark)
    figures = zones.camp_and_player_figures(zones.assign_camps(samples, catalog)).checkpoint(eager=True)
    report = zones.camp_report(zones.camp_summary_from(figures))
    return _deliver(spark, report, zones.player_camp_figures_from(figures), output)


def replay_profile(spark: SparkSession, root: str, q: str = DEFAULT_SEARCH, output: str | None = None) -> DataFrame:
    """Profile of every decoded document (returned: match context with tick rate and the player hit),
    with series profiles, probes, player cards and log profiles as side outputs."""
    docs = documents(spark, root)
    ctx = profile.match_context(docs).join(
        profile.tick_rate(docs).select("source_file", "tick_span", "estimated_ticks_per_second"), "source_file", "left"
    ).join(
        profile.find_player(docs, q).select(
            "source_file", F.col("roster_position").alias("hit_position"), F.col("player_name").alias("hit_name"),
            "match_kind",
        ),
        "source_file", "left",
    )
    side = {
        "match_roster": profile.match_roster(docs, q),
        "series_profile": profile.series_profile(docs),
        "sample_probes": profile.sample_probes(docs),
        "player_card": profile.player_card(docs),
        "player_log_profile": profile.player_log_profile(docs),
    }
    return _deliver(spark, ctx, side, output)
