"""Spatial grid analytics: where on the map each player moves and gains net worth.

Positions are normalised to the unit square of the map bounds. Two binning rules
exist on purpose: ``grid_cells`` floors ``n * N`` (used by the growth report),
while the heatmaps follow histogram edges ``i * (1.0 / N)`` (see
``functions.histogram_cell``). Bounds are a one-row dimension inlined as
literals, so Catalyst folds them into the projection.

All operators start from the per-player lag of ``timeseries._deltas``; the cell
aggregates and per-player totals that follow are keyed by a superset of the
player key and therefore reuse its partitioning, giving one shuffle per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import GRID_SIZE, MIN_EXPOSURE, grid_cell, histogram_cell, normalized, r2, r4, safe_div
from .timeseries import KEY, _deltas, gameplay, player_window, top_per_player

Bounds = dict


def _with_normalized(df: DataFrame, bounds: Bounds) -> DataFrame:
    return df.withColumn("normalized_x", normalized(F.col("x"), bounds["xmin"], bounds["xmax"])).withColumn(
        "normalized_y", normalized(F.col("y"), bounds["ymin"], bounds["ymax"])
    )


def _in_unit_square(df: DataFrame) -> DataFrame:
    nx, ny = F.col("normalized_x"), F.col("normalized_y")
    return df.filter(nx.between(0.0, 1.0) & ny.between(0.0, 1.0))


def _in_bounds(samples: DataFrame, bounds: Bounds, extra: list[str] | None = None) -> DataFrame:
    """Gameplay samples inside the map with their delta computed before the bounds filter."""
    return _in_unit_square(_with_normalized(_deltas(samples, extra), bounds))


def _positions(samples: DataFrame, bounds: Bounds) -> DataFrame:
    """Gameplay samples inside the map, for figures that need no previous sample and so no order by player."""
    return _in_unit_square(_with_normalized(gameplay(samples), bounds))


def normalize_positions(samples: DataFrame, bounds: Bounds) -> DataFrame:
    """Gameplay positions scaled to the unit square, keeping samples inside it (ends included)."""
    return _in_bounds(samples, bounds).select(
        *KEY, "sample_index", "x", "y", "normalized_x", "normalized_y", "net_worth_delta"
    )


def coordinate_range(samples: DataFrame) -> DataFrame:
    """Bounding box of each player's gameplay positions, rounded to 2 decimals; off-map included."""
    return gameplay(samples).groupBy(*KEY).agg(
        r2(F.min("x")).alias("min_x"), r2(F.max("x")).alias("max_x"),
        r2(F.min("y")).alias("min_y"), r2(F.max("y")).alias("max_y"),
    )


def normalized_range(samples: DataFrame, bounds: Bounds) -> DataFrame:
    """Extremes of the normalised gameplay positions without the bounds filter (calibration check)."""
    g = _with_normalized(gameplay(samples), bounds)
    return g.groupBy(*KEY).agg(
        r4(F.min("normalized_x")).alias("min_normalized_x"),
        r4(F.max("normalized_x")).alias("max_normalized_x"),
        r4(F.min("normalized_y")).alias("min_normalized_y"),
        r4(F.max("normalized_y")).alias("max_normalized_y"),
    )


def grid_cells(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Cell of every in-bounds gameplay sample on an N x N grid; the upper edge is in the last cell."""
    return _positions(samples, bounds).select(
        *KEY, "sample_index",
        grid_cell(F.col("normalized_x"), size).alias("grid_x"),
        grid_cell(F.col("normalized_y"), size).alias("grid_y"),
    )


def spatial_growth(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Cells holding each player's positive net worth gains, with counts, totals, shares and centroids.

    Growth samples are in-bounds samples with a positive delta; off-map growth is
    excluded from every figure, including the player's total used for the share.
    """
    growth = _in_bounds(samples, bounds).filter(F.col("net_worth_delta") > 0)
    cells = growth.groupBy(
        *KEY,
        grid_cell(F.col("normalized_x"), size).alias("grid_x"),
        grid_cell(F.col("normalized_y"), size).alias("grid_y"),
    ).agg(
        F.count(F.lit(1)).alias("growth_events"),
        F.sum("net_worth_delta").alias("total_nw_growth"),
        F.max("net_worth_delta").alias("max_nw_growth"),
        F.sum("normalized_x").alias("_sum_x"),
        F.sum("normalized_y").alias("_sum_y"),
    )
    player_total = F.sum("total_nw_growth").over(player_window())
    events = F.col("growth_events")
    return cells.select(
        *KEY, "grid_x", "grid_y", "growth_events", "total_nw_growth",
        r2(F.lit(100) * F.col("total_nw_growth") / player_total).alias("growth_share_pct"),
        r2(F.col("total_nw_growth") / events).alias("avg_nw_growth"),
        "max_nw_growth",
        r4(F.col("_sum_x") / events).alias("avg_normalized_x"),
        r4(F.col("_sum_y") / events).alias("avg_normalized_y"),
    )


def growth_and_player_figures(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Growth cells and per-player figures from one grouping-sets aggregate over the gameplay deltas.

    ``level = 'cell'`` rows carry the growth-cell aggregates (in-bounds samples
    with a positive delta; other samples fall into a null cell that is dropped);
    ``level = 'player'`` rows carry, over all gameplay samples, the coordinate
    and normalised ranges and the delta counts. One shuffle of the samples
    serves the whole report.
    """
    d = _with_normalized(_deltas(samples), bounds)
    nx, ny, delta = F.col("normalized_x"), F.col("normalized_y"), F.col("net_worth_delta")
    growth = nx.between(0.0, 1.0) & ny.between(0.0, 1.0) & (delta > 0)
    d = d.withColumn("grid_x", F.when(growth, grid_cell(nx, size))).withColumn("grid_y", F.when(growth, grid_cell(ny, size)))
    has_prev = F.col("prev_net_worth").isNotNull()
    agg = d.groupingSets([[*KEY, "grid_x", "grid_y"], KEY], *KEY, "grid_x", "grid_y").agg(
        F.count(F.lit(1)).alias("growth_events"),
        F.sum("net_worth_delta").alias("total_nw_growth"),
        F.max("net_worth_delta").alias("max_nw_growth"),
        F.sum("normalized_x").alias("_sum_x"),
        F.sum("normalized_y").alias("_sum_y"),
        F.min("x").alias("_min_x"), F.max("x").alias("_max_x"), F.min("y").alias("_min_y"), F.max("y").alias("_max_y"),
        F.min("normalized_x").alias("_min_nx"), F.max("normalized_x").alias("_max_nx"),
        F.min("normalized_y").alias("_min_ny"), F.max("normalized_y").alias("_max_ny"),
        F.count_if(has_prev).alias("snapshots"),
        F.count_if(has_prev & (delta > 0)).alias("_pos"),
        F.count_if(has_prev & (delta == 0)).alias("_zero"),
        F.count_if(has_prev & (delta < 0)).alias("_neg"),
        F.sum(F.when(has_prev & (delta > 0), delta)).alias("_growth"),
        F.grouping_id().alias("_gid"),
    )
    return agg.withColumn("level", F.when(F.col("_gid") == 0, F.lit("cell")).otherwise(F.lit("player"))).drop("_gid")


def growth_cells_from(figures: DataFrame) -> DataFrame:
    """The ``spatial_growth`` rows from ``growth_and_player_figures``."""
    cells = figures.filter((F.col("level") == "cell") & F.col("grid_x").isNotNull())
    player_total = F.sum("total_nw_growth").over(player_window())
    events = F.col("growth_events")
    return cells.select(
        *KEY, "grid_x", "grid_y", "growth_events", "total_nw_growth",
        r2(F.lit(100) * F.col("total_nw_growth") / player_total).alias("growth_share_pct"),
        r2(F.col("total_nw_growth") / events).alias("avg_nw_growth"),
        "max_nw_growth",
        r4(F.col("_sum_x") / events).alias("avg_normalized_x"),
        r4(F.col("_sum_y") / events).alias("avg_normalized_y"),
    )


def player_figures_from(figures: DataFrame) -> dict[str, DataFrame]:
    """``coordinate_range``, ``normalized_range`` and ``delta_stats`` from ``growth_and_player_figures``."""
    p = figures.filter(F.col("level") == "player")
    some = F.col("snapshots") > 0
    return {
        "coordinate_range": p.select(
            *KEY, r2(F.col("_min_x")).alias("min_x"), r2(F.col("_max_x")).alias("max_x"),
            r2(F.col("_min_y")).alias("min_y"), r2(F.col("_max_y")).alias("max_y"),
        ),
        "normalized_range": p.select(
            *KEY, r4(F.col("_min_nx")).alias("min_normalized_x"), r4(F.col("_max_nx")).alias("max_normalized_x"),
            r4(F.col("_min_ny")).alias("min_normalized_y"), r4(F.col("_max_ny")).alias("max_normalized_y"),
        ),
        "delta_stats": p.select(
            *KEY, "snapshots",
            F.when(some, F.col("_pos")).alias("positive_snapshots"),
            F.when(some, F.col("_zero")).alias("zero_snapshots"),
            F.when(some, F.col("_neg")).alias("negative_snapshots"),
            F.when(some, F.col("_growth")).alias("total_positive_growth"),
        ),
    }


def top_growth_cells(growth: DataFrame, k: int = 20) -> DataFrame:
    """Each player's ``k`` cells with the largest growth (the displayed part of the report)."""
    order = [F.col("total_nw_growth").desc(), F.col("grid_y").asc(), F.col("grid_x").asc()]
    return top_per_player(growth, order, k)


def spatial_concentration(growth: DataFrame, k: int = 5) -> DataFrame:
    """Summed (already rounded) share of each player's ``k`` largest growth cells.

    The shares are added in rank order from a bounded array of ``k`` values, so the
    double sum does not depend on how rows arrive.
    """
    top = top_growth_cells(growth, k)
    return top.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("rank_no", "growth_share_pct"))).alias("_top")
    ).select(
        *KEY,
        F.aggregate(F.col("_top"), F.lit(0.0), lambda acc, e: acc + e["growth_share_pct"]).alias("top_share"),
    )


def _histogram(samples: DataFrame, bounds: Bounds, size: int, extra: list[str] | None = None) -> DataFrame:
    inb = _in_bounds(samples, bounds, extra)
    return inb.withColumn("grid_x", histogram_cell(F.col("normalized_x"), size)).withColumn(
        "grid_y", histogram_cell(F.col("normalized_y"), size)
    )


def _cell_totals(samples: DataFrame, bounds: Bounds, size: int) -> DataFrame:
    """Per player and non-empty histogram cell: samples and summed positive deltas."""
    delta = F.col("net_worth_delta")
    return _histogram(samples, bounds, size).groupBy(*KEY, "grid_x", "grid_y").agg(
        F.count(F.lit(1)).alias("seconds"),
        F.sum(F.when(delta > 0, delta)).alias("nw_growth"),
    )


def cell_and_player_totals(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Per-cell and per-player totals of the in-bounds samples in one aggregate (grouping sets).

    Rows with ``level = 'cell'`` hold a player's non-empty histogram cell
    (``seconds``, ``nw_growth``); rows with ``level = 'player'`` hold the
    player's own sample totals (``seconds`` = in-bounds samples,
    ``positive_events``, ``nw_growth`` = positive growth), counted from the
    samples rather than from the cells. One shuffle gives both.
    """
    delta = F.col("net_worth_delta")
    h = _histogram(samples, bounds, size)
    agg = h.groupingSets([[*KEY, "grid_x", "grid_y"], KEY], *KEY, "grid_x", "grid_y").agg(
        F.count(F.lit(1)).alias("seconds"),
        F.sum(F.when(delta > 0, delta)).alias("nw_growth"),
        F.count_if(delta > 0).alias("positive_events"),
        F.grouping_id().alias("_gid"),
    )
    return agg.withColumn("level", F.when(F.col("_gid") == 0, F.lit("cell")).otherwise(F.lit("player"))).drop("_gid")


def dense_grid(cells: DataFrame, size: int = GRID_SIZE, min_exposure: int = MIN_EXPOSURE) -> DataFrame:
    """All N x N cells per player from its non-empty cell totals (``seconds``, ``nw_growth``), with the rate."""
    per_player = cells.groupBy(*KEY).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    (F.col("grid_y") * F.lit(size) + F.col("grid_x")).alias("k"),
                    F.struct("seconds", "nw_growth").alias("v"),
                )
            )
        ).alias("_cells")
    )
    dense = per_player.select(*KEY, "_cells", F.explode(F.sequence(F.lit(0), F.lit(size * size - 1))).alias("_i"))
    hit = F.element_at(F.col("_cells"), F.col("_i"))
    out = dense.select(
        *KEY,
        (F.col("_i") % F.lit(size)).cast("int").alias("grid_x"),
        (F.col("_i") / F.lit(size)).cast("int").alias("grid_y"),
        F.coalesce(hit["seconds"], F.lit(0)).cast("bigint").alias("seconds"),
        F.coalesce(hit["nw_growth"], F.lit(0)).cast("bigint").alias("nw_growth"),
    )
    rate = F.when(
        F.col("seconds") >= F.lit(min_exposure), F.coalesce(safe_div(F.col("nw_growth"), F.col("seconds")), F.lit(0.0))
    ).otherwise(F.lit(0.0))
    return out.withColumn("nw_per_second", rate)


def movement_density(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """2-D histogram of each player's in-bounds gameplay samples ("seconds" are sample counts)."""
    return _positions(samples, bounds).groupBy(
        *KEY,
        histogram_cell(F.col("normalized_x"), size).alias("grid_x"),
        histogram_cell(F.col("normalized_y"), size).alias("grid_y"),
    ).agg(F.count(F.lit(1)).alias("seconds"))


def growth_density(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """2-D histogram of each player's positive in-bounds gains, weighted by the gain."""
    return (
        _cell_totals(samples, bounds, size)
        .filter(F.col("nw_growth").isNotNull())
        .select(*KEY, "grid_x", "grid_y", "nw_growth")
    )


def efficiency_grid(
    samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """All N x N cells of every player with an in-bounds sample: seconds, growth and growth per sample.

    The rate is 0 where a cell has fewer than ``min_exposure`` samples. The dense
    grid is built per player from at most N * N cell totals (a bound fixed by the
    grid, not by the data) and expanded with a generator, so no join is needed.
    """
    return dense_grid(_cell_totals(samples, bounds, size), size, min_exposure)


def top_efficiency_cells(
    samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE, min_exposure: int = MIN_EXPOSURE, k: int = 15
) -> DataFrame:
    """Each player's ``k`` most efficient cells among those with enough exposure (zero growth allowed)."""
    grid = efficiency_grid(samples, bounds, size, min_exposure).filter(F.col("seconds") >= F.lit(min_exposure))
    order = [F.col("nw_per_second").desc(), F.col("grid_y").asc(), F.col("grid_x").asc()]
    ranked = top_per_player(grid, order, k)
    return ranked.select(*KEY, "rank_no", "grid_x", "grid_y", "seconds", "nw_growth", "nw_per_second")


def spatial_summary(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Per-player sample totals next to the grid totals that must reconcile with them.

    The sample totals are counted from the in-bounds samples and the grid totals
    from the histogram cells, in one aggregate over the samples.
    """
    totals = cell_and_player_totals(samples, bounds, size)

    def of(level: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("level") == level, F.col(value))), F.lit(0)).cast("bigint")

    return totals.groupBy(*KEY).agg(
        of("player", "seconds").alias("in_bounds_samples"),
        of("player", "positive_events").alias("positive_events"),
        of("player", "nw_growth").alias("positive_growth"),
        of("cell", "seconds").alias("movement_grid_total"),
        of("cell", "nw_growth").alias("growth_grid_total"),
    )


def heatmap_layers(
    samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE, min_exposure: int = MIN_EXPOSURE
) -> DataFrame:
    """The dense movement, growth and efficiency layers of every player; values <= 0 are masked (null)."""
    grid = efficiency_grid(samples, bounds, size, min_exposure)
    layers = F.array(
        F.struct(F.lit("movement").alias("layer"), F.col("seconds").cast("double").alias("v")),
        F.struct(F.lit("growth").alias("layer"), F.col("nw_growth").cast("double").alias("v")),
        F.struct(F.lit("efficiency").alias("layer"), F.col("nw_per_second").cast("double").alias("v")),
    )
    exploded = grid.select(*KEY, "grid_x", "grid_y", F.explode(layers).alias("_l"))
    value = F.col("_l.v")
    return exploded.select(
        *KEY, F.col("_l.layer").alias("layer"), "grid_x", "grid_y",
        F.when(value > 0, value).alias("cell_value"),
    )


def hero_movement_density(samples: DataFrame, bounds: Bounds, size: int = GRID_SIZE) -> DataFrame:
    """Movement histograms summed over every player of each hero across all matches.

    Needs no per-player order, so it skips the player shuffle: samples are binned
    where they are read and partially counted per (hero, cell) before the only
    exchange, which keeps the hero present in most matches from becoming a hot key.
    """
    g = _in_unit_square(_with_normalized(gameplay(samples).select("hero_id", "x", "y"), bounds))
    return g.groupBy(
        "hero_id",
        histogram_cell(F.col("normalized_x"), size).alias("grid_x"),
        histogram_cell(F.col("normalized_y"), size).alias("grid_y"),
    ).agg(F.count(F.lit(1)).alias("seconds"))


# SQL over the stored tables (views named after them) stating what each
# operator returns, for the default grid of 10 cells and exposure of 60; the
# tests compare the operators with these in DuckDB.

def _histogram_cell_sql(v: str, size: int = GRID_SIZE) -> str:
    """Count of interior histogram edges ``i * (1.0 / size)`` that are ``<= v``."""
    edges = " + ".join(
        f"CASE WHEN CAST({i} AS DOUBLE) * (CAST(1 AS DOUBLE) / {size}) <= {v} THEN 1 ELSE 0 END"
        for i in range(1, size)
    )
    return f"CAST(({edges}) AS INTEGER)"


IN_BOUNDS_SQL = """
WITH g AS (
    SELECT DISTINCT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth
    FROM player_timeseries WHERE game_time_seconds >= 0
), d AS (
    SELECT *, net_worth - lag(net_worth) OVER w AS net_worth_delta
    FROM g WINDOW w AS (PARTITION BY match_id, player_id ORDER BY sample_index)
), n AS (
    SELECT d.*, (x - b.xmin) / (b.xmax - b.xmin) AS normalized_x, (y - b.ymin) / (b.ymax - b.ymin) AS normalized_y
    FROM d, map_bounds b
), inb AS (
    SELECT * FROM n WHERE normalized_x BETWEEN 0 AND 1 AND normalized_y BETWEEN 0 AND 1
)
"""

NORMALIZE_POSITIONS_SQL = IN_BOUNDS_SQL + """
SELECT match_id, player_id, sample_index, x, y, normalized_x, normalized_y, net_worth_delta FROM inb
"""

COORDINATE_RANGE_SQL = """
SELECT match_id, player_id,
       round(min(x) * 100) / 100 AS min_x, round(max(x) * 100) / 100 AS max_x,
       round(min(y) * 100) / 100 AS min_y, round(max(y) * 100) / 100 AS max_y
FROM player_timeseries WHERE game_time_seconds >= 0
GROUP BY match_id, player_id
"""

NORMALIZED_RANGE_SQL = IN_BOUNDS_SQL + """
SELECT match_id, player_id,
       round(min(normalized_x) * 10000) / 10000 AS min_normalized_x,
       round(max(normalized_x) * 10000) / 10000 AS max_normalized_x,
       round(min(normalized_y) * 10000) / 10000 AS min_normalized_y,
       round(max(normalized_y) * 10000) / 10000 AS max_normalized_y
FROM n GROUP BY match_id, player_id
"""

GRID_CELLS_SQL = IN_BOUNDS_SQL + """
SELECT match_id, player_id, sample_index,
       CAST(least(9, greatest(0, floor(normalized_x * 10))) AS INTEGER) AS grid_x,
       CAST(least(9, greatest(0, floor(normalized_y * 10))) AS INTEGER) AS grid_y
FROM inb
"""

SPATIAL_GROWTH_CELLS_SQL = IN_BOUNDS_SQL + """, cells AS (
    SELECT match_id, player_id,
           CAST(least(9, greatest(0, floor(normalized_x * 10))) AS INTEGER) AS grid_x,
           CAST(least(9, greatest(0, floor(normalized_y * 10))) AS INTEGER) AS grid_y,
           count(*) AS growth_events, CAST(sum(net_worth_delta) AS BIGINT) AS total_nw_growth,
           max(net_worth_delta) AS max_nw_growth,
           sum(normalized_x) AS sx, sum(normalized_y) AS sy
    FROM inb WHERE net_worth_delta > 0
    GROUP BY ALL
), growth AS (
    SELECT match_id, player_id, grid_x, grid_y, growth_events, total_nw_growth,
           round(100 * total_nw_growth / sum(total_nw_growth) OVER (PARTITION BY match_id, player_id) * 100) / 100
               AS growth_share_pct,
           round(total_nw_growth / growth_events * 100) / 100 AS avg_nw_growth,
           max_nw_growth,
           round(sx / growth_events * 10000) / 10000 AS avg_normalized_x,
           round(sy / growth_events * 10000) / 10000 AS avg_normalized_y
    FROM cells
)
"""

SPATIAL_GROWTH_SQL = SPATIAL_GROWTH_CELLS_SQL + "SELECT * FROM growth"

SPATIAL_CONCENTRATION_SQL = SPATIAL_GROWTH_CELLS_SQL + """
SELECT match_id, player_id,
       list_reduce(list(growth_share_pct ORDER BY rn), lambda a, b: a + b) AS top_share
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, player_id
                                   ORDER BY total_nw_growth DESC, grid_y, grid_x) AS rn FROM growth)
WHERE rn <= 5
GROUP BY match_id, player_id
"""

HISTOGRAM_SQL = IN_BOUNDS_SQL + f""", h AS (
    SELECT match_id, player_id, {_histogram_cell_sql("normalized_x")} AS grid_x,
           {_histogram_cell_sql("normalized_y")} AS grid_y, net_worth_delta
    FROM inb
), cells AS (
    SELECT match_id, player_id, grid_x, grid_y, count(*) AS seconds,
           CAST(sum(net_worth_delta) FILTER (WHERE net_worth_delta > 0) AS BIGINT) AS nw_growth
    FROM h GROUP BY ALL
), grid AS (
    SELECT p.match_id, p.player_id, CAST(gx.i AS INTEGER) AS grid_x, CAST(gy.i AS INTEGER) AS grid_y,
           coalesce(c.seconds, 0) AS seconds, CAST(coalesce(c.nw_growth, 0) AS BIGINT) AS nw_growth,
           CASE WHEN coalesce(c.seconds, 0) >= 60 THEN coalesce(c.nw_growth, 0) / c.seconds ELSE 0.0 END
               AS nw_per_second
    FROM (SELECT DISTINCT match_id, player_id FROM cells) p
    CROSS JOIN range(10) gx(i) CROSS JOIN range(10) gy(i)
    LEFT JOIN cells c ON c.match_id = p.match_id AND c.player_id = p.player_id
        AND c.grid_x = gx.i AND c.grid_y = gy.i
)
"""

MOVEMENT_DENSITY_SQL = HISTOGRAM_SQL + "SELECT match_id, player_id, grid_x, grid_y, seconds FROM cells"

GROWTH_DENSITY_SQL = HISTOGRAM_SQL + """
SELECT match_id, player_id, grid_x, grid_y, nw_growth FROM cells WHERE nw_growth IS NOT NULL
"""

EFFICIENCY_GRID_SQL = HISTOGRAM_SQL + "SELECT * FROM grid"

TOP_EFFICIENCY_CELLS_SQL = HISTOGRAM_SQL + """
SELECT match_id, player_id, CAST(rank_no AS INTEGER) AS rank_no, grid_x, grid_y, seconds, nw_growth, nw_per_second
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, player_id
                                   ORDER BY nw_per_second DESC, grid_y, grid_x) AS rank_no
      FROM grid WHERE seconds >= 60)
WHERE rank_no <= 15
"""

SPATIAL_SUMMARY_SQL = HISTOGRAM_SQL + """
SELECT s.match_id, s.player_id, s.in_bounds_samples, s.positive_events, s.positive_growth,
       c.movement_grid_total, c.growth_grid_total
FROM (SELECT match_id, player_id, count(*) AS in_bounds_samples,
             count(*) FILTER (WHERE net_worth_delta > 0) AS positive_events,
             CAST(coalesce(sum(net_worth_delta) FILTER (WHERE net_worth_delta > 0), 0) AS BIGINT) AS positive_growth
      FROM inb GROUP BY ALL) s
JOIN (SELECT match_id, player_id, CAST(sum(seconds) AS BIGINT) AS movement_grid_total,
             CAST(coalesce(sum(nw_growth), 0) AS BIGINT) AS growth_grid_total
      FROM cells GROUP BY ALL) c USING (match_id, player_id)
"""

HEATMAP_LAYERS_SQL = HISTOGRAM_SQL + """
SELECT match_id, player_id, layer, grid_x, grid_y, CASE WHEN v > 0 THEN v END AS cell_value
FROM (
    SELECT match_id, player_id, 'movement' AS layer, grid_x, grid_y, CAST(seconds AS DOUBLE) AS v FROM grid
    UNION ALL
    SELECT match_id, player_id, 'growth', grid_x, grid_y, CAST(nw_growth AS DOUBLE) FROM grid
    UNION ALL
    SELECT match_id, player_id, 'efficiency', grid_x, grid_y, nw_per_second FROM grid
)
"""

HERO_MOVEMENT_DENSITY_SQL = f"""
WITH n AS (
    SELECT hero_id, (x - b.xmin) / (b.xmax - b.xmin) AS nx, (y - b.ymin) / (b.ymax - b.ymin) AS ny
    FROM player_timeseries, map_bounds b WHERE game_time_seconds >= 0
)
SELECT hero_id, {_histogram_cell_sql("nx")} AS grid_x, {_histogram_cell_sql("ny")} AS grid_y, count(*) AS seconds
FROM n WHERE nx BETWEEN 0 AND 1 AND ny BETWEEN 0 AND 1
GROUP BY ALL
"""
