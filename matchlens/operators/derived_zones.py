"""A zone catalog made from where players gain net worth, for when none is supplied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import grid_cell
from .spatial import Bounds, _in_bounds

CELLS = 40
HOT_SHARE = 0.2

_ZONE = "zone_order int, id bigint, type string, center struct<x:double,y:double>, zone struct<rx:double,ry:double>, growth bigint"


def touching_groups(cells: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Cells grouped by touching at a side or corner, in the order of each group's first cell."""
    left, groups = dict.fromkeys(cells), []
    while left:
        group = [next(iter(left))]
        del left[group[0]]
        for x, y in group:
            around = [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
            found = [c for c in around if c in left]
            group += found
            for c in found:
                del left[c]
        groups.append(group)
    return groups


def derived_camp_zones(samples: DataFrame, bounds: Bounds, size: int = CELLS, share: float = HOT_SHARE) -> DataFrame:
    """Zones around the cells that hold the most growth, in the form of the camp zone catalog.

    The fewest cells of a ``size`` by ``size`` grid that hold ``share`` of all positive gains are hot;
    those that touch form a zone. A zone is the ellipse in the rectangle around its cells, ``zone_order``
    its rank by ``growth``. All samples are reduced to the grid's cells in Spark, of which there are at most
    ``size * size``; only these are grouped in one place. Without growth there are no zones.
    """
    spark = samples.sparkSession
    gains = _in_bounds(samples, bounds).filter("net_worth_delta > 0")
    cells = gains.groupBy(
        grid_cell(F.col("normalized_x"), size).alias("grid_x"), grid_cell(F.col("normalized_y"), size).alias("grid_y")
    ).agg(F.sum("net_worth_delta").alias("growth"))
    ranked = sorted(cells.collect(), key=lambda r: (-r["growth"], r["grid_y"], r["grid_x"]))
    total, held, hot = sum(r["growth"] for r in ranked), 0, {}
    for r in ranked:
        if held >= share * total:
            break
        hot[(r["grid_x"], r["grid_y"])] = r["growth"]
        held += r["growth"]
    groups = sorted(touching_groups(list(hot)), key=lambda g: -sum(hot[c] for c in g))

    def span(places: list[int], low: float, high: float) -> tuple[float, float]:
        """Middle and half width of these cells along one axis."""
        step = (high - low) / size
        return low + (min(places) + max(places) + 1) / 2 * step, (max(places) + 1 - min(places)) / 2 * step

    zones = []
    for order, group in enumerate(groups):
        x, rx = span([c[0] for c in group], bounds["xmin"], bounds["xmax"])
        y, ry = span([c[1] for c in group], bounds["ymin"], bounds["ymax"])
        zones.append((order, order + 1, None, (x, y), (rx, ry), sum(hot[c] for c in group)))
    return spark.createDataFrame(zones, _ZONE)


# SQL over the stored tables (views named after them) stating what the operator
# returns; the tests compare it with this in DuckDB.

DERIVED_CAMP_ZONES_SQL = f"""
WITH RECURSIVE g AS (
    SELECT match_id, player_id, sample_index, x, y, net_worth - lag(net_worth) OVER (PARTITION BY match_id, player_id ORDER BY sample_index) AS delta
    FROM player_timeseries WHERE game_time_seconds >= 0
), n AS (
    SELECT (x - xmin) / (xmax - xmin) AS nx, (y - ymin) / (ymax - ymin) AS ny, delta FROM g, map_bounds
), cells AS (
    SELECT least(floor(nx * {CELLS}), {CELLS - 1})::INT AS cx, least(floor(ny * {CELLS}), {CELLS - 1})::INT AS cy, sum(delta) AS growth
    FROM n WHERE nx BETWEEN 0 AND 1 AND ny BETWEEN 0 AND 1 AND delta > 0 GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(growth) OVER w - growth AS before, sum(growth) OVER () AS total
    FROM cells WINDOW w AS (ORDER BY growth DESC, cy, cx ROWS UNBOUNDED PRECEDING)
), hot AS (
    SELECT * FROM ranked WHERE before < {HOT_SHARE} * total
), linked AS (
    SELECT place, place AS other FROM hot
    UNION
    SELECT l.place, b.place FROM linked l JOIN hot a ON a.place = l.other JOIN hot b ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1
), zones AS (
    SELECT first, sum(growth) AS growth, min(cx) AS x0, max(cx) + 1 AS x1, min(cy) AS y0, max(cy) + 1 AS y1
    FROM hot JOIN (SELECT other AS place, min(place) AS first FROM linked GROUP BY other) USING (place) GROUP BY first
), numbered AS (
    SELECT *, CAST(row_number() OVER (ORDER BY growth DESC, first) - 1 AS INTEGER) AS zone_order FROM zones
)
SELECT zone_order, CAST(zone_order + 1 AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS type,
       {{'x': xmin + (x0 + x1) / 2 * ((xmax - xmin) / {CELLS}), 'y': ymin + (y0 + y1) / 2 * ((ymax - ymin) / {CELLS})}} AS center,
       {{'rx': (x1 - x0) / 2 * ((xmax - xmin) / {CELLS}), 'ry': (y1 - y0) / 2 * ((ymax - ymin) / {CELLS})}} AS zone,
       CAST(growth AS BIGINT) AS growth
FROM numbered, map_bounds
"""
