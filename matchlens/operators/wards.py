"""Which parts of the map a team's wards watch, when, and how long wards last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import TICKS_PER_SECOND

CELLS = 10


def _centre(cell: Column, low: float, high: float, size: int) -> Column:
    return F.lit(low) + (cell + 0.5) * F.lit(high - low) / F.lit(size)


def _near(at: Column, low: float, high: float, size: int) -> Column:
    """Grid positions whose centre may lie within the vision radius along one axis."""
    def cell(position: Column) -> Column:
        return F.floor((position - low) / F.lit((high - low) / size))

    first = F.greatest(cell(at - F.col("vision_radius")) - 1, F.lit(0))
    last = F.least(cell(at + F.col("vision_radius")) + 1, F.lit(size - 1))
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))


def ward_coverage(wards: DataFrame, bounds: dict[str, float], size: int = CELLS) -> DataFrame:
    """Unbroken periods in which a team's observer wards cover a map cell.

    A ward covers the cells whose centre it sees, from its placing to its removal
    (null: to the end of the match, and so is ``to_second``). Each ward meets only the
    cells around it. Periods that overlap or touch are one, and ``wards`` counts its
    wards. Wards without side, position or radius, or removed when placed, cover nothing.
    """
    seen = wards.filter(
        "ward_type = 'observer' AND is_radiant IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL "
        "AND vision_radius IS NOT NULL AND (removed_seconds IS NULL OR removed_seconds > placed_seconds)"
    )
    x, y = F.col("x"), F.col("y")
    across = (bounds["xmin"], bounds["xmax"], size)
    up = (bounds["ymin"], bounds["ymax"], size)
    cells = seen.withColumn("grid_x", F.explode(_near(x, *across))).withColumn("grid_y", F.explode(_near(y, *up)))
    dx, dy = _centre(F.col("grid_x"), *across) - x, _centre(F.col("grid_y"), *up) - y
    cells = cells.filter(F.sqrt(dx * dx + dy * dy) <= F.col("vision_radius")).select(
        "match_id", "is_radiant", "grid_x", "grid_y", F.col("placed_seconds").alias("start"),
        F.coalesce("removed_seconds", F.lit(float("inf"))).alias("end"),
    )
    key = ["match_id", "is_radiant", "grid_x", "grid_y"]
    order = Window.partitionBy(*key).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = cells.withColumn("opens", (before.isNull() | (F.col("start") > before)).cast("int"))
    periods = marked.withColumn("period", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = periods.groupBy(*key, "period").agg(
        F.min("start").alias("from_second"), F.max("end").alias("last"), F.count(F.lit(1)).alias("wards")
    )
    end = F.when(F.col("last") < float("inf"), F.col("last"))
    return merged.select(*key, "from_second", end.alias("to_second"), "wards")


def ward_lifetimes(wards: DataFrame, matches: DataFrame, ticks_per_second: float = TICKS_PER_SECOND) -> DataFrame:
    """The share of each ward type that survives every age at which a ward was removed (Kaplan-Meier estimate).

    A ward still standing at the end of its match is known to have reached that age, and counts among the wards at
    risk until then, but not as removed. Matches without a positive duration are left out. The windows
    run over one row per type and age in ticks, so their size is bounded by the length of a match.
    """
    played = matches.filter("duration_seconds > 0").select("match_id", "duration_seconds")
    lived = F.coalesce("removed_seconds", "duration_seconds") - F.col("placed_seconds")
    age = F.greatest(F.floor(lived * F.lit(float(ticks_per_second)) + F.lit(0.5)), F.lit(0))
    ages = wards.join(played, "match_id").groupBy("ward_type", age.alias("age_ticks")).agg(
        F.count(F.lit(1)).alias("wards"), F.count("removed_seconds").alias("removed")
    )
    by_age = Window.partitionBy("ward_type").orderBy("age_ticks")
    at_risk = F.sum("wards").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = ages.withColumn("at_risk", at_risk).filter("removed > 0")
    survival = F.product(1 - F.col("removed") / F.col("at_risk")).over(by_age)
    return rows.select("ward_type", "age_ticks", "at_risk", "removed", survival.alias("survival"))


# SQL over the stored tables (views named after them) stating what each operator
# returns. Coverage: a period starts where no other ward of the team covers the cell just before.

WARD_LIFETIMES_SQL = """
WITH w AS (
    SELECT ward_type, removed_seconds IS NOT NULL AS gone,
           CAST(greatest(floor((coalesce(removed_seconds, duration_seconds) - placed_seconds) * 30 + 0.5::DOUBLE), 0) AS BIGINT) AS age_ticks
    FROM ward_placements JOIN matches USING (match_id) WHERE duration_seconds > 0
), a AS (
    SELECT ward_type, age_ticks, count(*) AS n, count(*) FILTER (WHERE gone) AS removed FROM w GROUP BY ward_type, age_ticks
), r AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY ward_type ORDER BY age_ticks DESC) AS BIGINT) AS at_risk FROM a
)
SELECT ward_type, age_ticks, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY ward_type ORDER BY age_ticks) AS survival
FROM r WHERE removed > 0
"""

WARD_COVERAGE_SQL = """
WITH c AS (
    SELECT match_id, is_radiant, ward_index, CAST(gx AS INTEGER) AS grid_x, CAST(gy AS INTEGER) AS grid_y,
           placed_seconds AS s, coalesce(removed_seconds, 'inf'::DOUBLE) AS e
    FROM ward_placements, map_bounds, range(10) a(gx), range(10) b(gy)
    WHERE ward_type = 'observer' AND is_radiant IS NOT NULL AND coalesce(removed_seconds, 'inf'::DOUBLE) > placed_seconds
      AND sqrt((xmin + (gx + 0.5::DOUBLE) * (xmax - xmin) / 10 - x) ** 2
             + (ymin + (gy + 0.5::DOUBLE) * (ymax - ymin) / 10 - y) ** 2) <= vision_radius
), starts AS (
    SELECT DISTINCT match_id, is_radiant, grid_x, grid_y, s FROM c
    WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.match_id = c.match_id AND o.is_radiant = c.is_radiant
                      AND o.grid_x = c.grid_x AND o.grid_y = c.grid_y AND o.s < c.s AND o.e >= c.s)
), held AS (
    SELECT c.*, (SELECT max(t.s) FROM starts t WHERE t.match_id = c.match_id AND t.is_radiant = c.is_radiant
                 AND t.grid_x = c.grid_x AND t.grid_y = c.grid_y AND t.s <= c.s) AS from_second
    FROM c
)
SELECT match_id, is_radiant, grid_x, grid_y, from_second,
       CASE WHEN max(e) < 'inf'::DOUBLE THEN max(e) END AS to_second, count(*) AS wards
FROM held GROUP BY match_id, is_radiant, grid_x, grid_y, from_second
"""
