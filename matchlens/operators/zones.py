"""Attribution of gameplay samples and net worth gains to neutral camp zones.

Zones are ellipses from a catalog; catalog order breaks distance ties. No
map-bounds filter applies here.

Two strategies give the same rows:

* ``cells`` (the default): zones are bucketed by the square cells their bounding
  box covers and broadcast (the bucketed catalog's row count is checked first;
  a larger one is joined without broadcast). Each sample is joined to the zones
  of its own cell with the ellipse test as join condition, and the nearest
  zone per sample is picked with a window keyed by the sample. Samples arrive
  partitioned by player from the delta computation, so that window adds a
  local sort but no shuffle, and the work per sample grows with the zones near
  it, not with the catalog size.
* ``inline`` (catalogs up to ``INLINE_MAX_ZONES``): every zone becomes one
  containment ``CASE`` expression with literal geometry and the nearest is their
  ``least`` over (distance, catalog order); no join at all, but the generated
  code grows with the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import centre_distance, h2, inside_ellipse, non_negative
from .timeseries import KEY, _deltas, gameplay, top_per_player

INLINE_MAX_ZONES = 256
ZONE_CELL = 1024.0
CELL_BROADCAST_MAX = 1_000_000
PAD = 1e-6
SAMPLE_COLUMNS = KEY + ["sample_index", "game_time_seconds", "x", "y", "net_worth", "net_worth_delta"]
ZONE_COLUMNS = ["zone_order", "camp_id", "camp_type", "center_x", "center_y", "rx", "ry"]


def _catalog_rows(zones: DataFrame) -> list | None:
    """The catalog rows in catalog order, or None when it has more than ``INLINE_MAX_ZONES`` zones."""
    rows = zones.select(*ZONE_COLUMNS).limit(INLINE_MAX_ZONES + 1).collect()
    if len(rows) > INLINE_MAX_ZONES:
        return None
    return sorted(rows, key=lambda r: r["zone_order"])


_HIT = "struct<dist:double,zone_order:int,camp_id:bigint,camp_type:string>"


def _num(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _text(v: str | None) -> str:
    return "CAST(NULL AS STRING)" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _inline_hits(rows: list) -> list[str]:
    """One SQL expression per zone that can contain anything: the hit struct when inside, else null.

    The expressions are generated as SQL text with the zone geometry as literals
    and parsed once on the JVM side, which keeps plan building cheap for
    hundreds of zones.
    """
    hits = []
    for r in rows:
        if None in (r["rx"], r["ry"], r["center_x"], r["center_y"]) or r["rx"] <= 0 or r["ry"] <= 0:
            continue
        cx, cy, rx, ry = _num(r["center_x"]), _num(r["center_y"]), _num(r["rx"]), _num(r["ry"])
        box = (
            f"x >= {_num(r['center_x'] - r['rx'])} AND x <= {_num(r['center_x'] + r['rx'])} AND "
            f"y >= {_num(r['center_y'] - r['ry'])} AND y <= {_num(r['center_y'] + r['ry'])}"
        )
        inside = (
            f"x IS NOT NULL AND y IS NOT NULL AND {box} AND "
            f"((x - {cx}) / {rx}) * ((x - {cx}) / {rx}) + ((y - {cy}) / {ry}) * ((y - {cy}) / {ry}) <= CAST(1 AS DOUBLE)"
        )
        hit = (
            f"named_struct('dist', sqrt((x - {cx}) * (x - {cx}) + (y - {cy}) * (y - {cy})), "
            f"'zone_order', CAST({int(r['zone_order'])} AS INT), 'camp_id', CAST({int(r['camp_id'])} AS BIGINT), "
            f"'camp_type', {_text(r['camp_type'])})"
        )
        hits.append(f"CASE WHEN {inside} THEN {hit} END")
    return hits


def _with_nearest(d: DataFrame, hits: list[str], name: str = "_best") -> DataFrame:
    """``d`` with the nearest containing zone in column ``name``.

    Each zone's test is its own projected column, so the generated code stays
    split into small methods; the nearest is then ``least`` over those columns.
    """
    if not hits:
        return d.withColumn(name, F.lit(None).cast(_HIT))
    cols = [f"_z{i}" for i in range(len(hits))]
    tested = d.select("*", *[F.expr(h).alias(c) for h, c in zip(hits, cols)])
    best = F.col(cols[0]) if len(cols) == 1 else F.least(*[F.col(c) for c in cols])
    return tested.withColumn(name, best).drop(*cols)


def _zone_cells(zones: DataFrame, cell: float) -> DataFrame:
    """Every (cell, zone) pair where the zone's bounding box touches the cell.

    The box is widened by a millionth of a cell so that a sample exactly on the
    ellipse's extreme point cannot fall into an unlisted neighbouring cell
    through rounding.
    """
    valid = zones.filter((F.col("rx") > 0) & (F.col("ry") > 0))
    c = F.lit(cell)
    return (
        valid.withColumn("_x0", F.floor((F.col("center_x") - F.col("rx")) / c - F.lit(PAD)))
        .withColumn("_x1", F.floor((F.col("center_x") + F.col("rx")) / c + F.lit(PAD)))
        .withColumn("_y0", F.floor((F.col("center_y") - F.col("ry")) / c - F.lit(PAD)))
        .withColumn("_y1", F.floor((F.col("center_y") + F.col("ry")) / c + F.lit(PAD)))
        .withColumn("_cx", F.explode(F.sequence("_x0", "_x1")))
        .withColumn("_cy", F.explode(F.sequence("_y0", "_y1")))
        .select("_cx", "_cy", *ZONE_COLUMNS)
    )


def _zone_cell_side(zones: DataFrame, cell: float) -> DataFrame:
    """The (cell, zone) table, broadcast when its row count is within ``CELL_BROADCAST_MAX`` (checked)."""
    z = _zone_cells(zones, cell)
    n = z.limit(CELL_BROADCAST_MAX + 1).count()
    return F.broadcast(z) if n <= CELL_BROADCAST_MAX else z


def _cell_join(samples: DataFrame, zones: DataFrame, cell: float, how: str) -> DataFrame:
    """Samples joined to the zones of their cell whose ellipse contains them (``how``: inner or left)."""
    c = F.lit(cell)
    s = samples.withColumn("_sx", F.floor(F.col("x") / c)).withColumn("_sy", F.floor(F.col("y") / c))
    z = _zone_cell_side(zones, cell).withColumnRenamed("_cx", "_zx").withColumnRenamed("_cy", "_zy")
    cond = (
        (F.col("_sx") == F.col("_zx")) & (F.col("_sy") == F.col("_zy"))
        & inside_ellipse(F.col("x"), F.col("y"), F.col("center_x"), F.col("center_y"), F.col("rx"), F.col("ry"))
    )
    return s.join(z, cond, how).drop("_sx", "_sy", "_zx", "_zy")


def _pairs_by_cells(samples: DataFrame, zones: DataFrame, cell: float) -> DataFrame:
    """(sample, containing zone) pairs by a cell equi-join."""
    return _cell_join(samples, zones, cell, "inner")


def _strategy(zones: DataFrame, strategy: str) -> tuple[str, list | None]:
    if strategy not in ("auto", "inline", "cells"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy in ("cells", "auto"):
        return "cells", None
    rows = _catalog_rows(zones)
    if rows is None:
        if strategy == "inline":
            raise ValueError(f"catalog exceeds {INLINE_MAX_ZONES} zones; use the cells strategy")
        return "cells", None
    return "inline", rows


def zone_containment(
    samples: DataFrame, zones: DataFrame, strategy: str = "auto", cell: float = ZONE_CELL
) -> DataFrame:
    """Every (gameplay sample, zone) pair whose ellipse contains the sample; overlaps give several rows."""
    d = gameplay(samples).select(*KEY, "sample_index", "x", "y")
    kind, rows = _strategy(zones, strategy)
    if kind == "inline":
        hits = _inline_hits(rows)
        if not hits:
            return d.select(*KEY, "sample_index", F.lit(None).cast("bigint").alias("camp_id"),
                            F.lit(None).cast("int").alias("zone_order")).limit(0)
        cols = [f"_z{i}" for i in range(len(hits))]
        tested = d.select(*KEY, "sample_index", *[F.expr(h).alias(c) for h, c in zip(hits, cols)])
        exploded = tested.select(*KEY, "sample_index", F.explode(F.array(*cols)).alias("z")).filter(F.col("z").isNotNull())
        return exploded.select(*KEY, "sample_index", F.col("z.camp_id").alias("camp_id"),
                               F.col("z.zone_order").alias("zone_order"))
    return _pairs_by_cells(d, zones, cell).select("match_id", "player_id", "sample_index", "camp_id", "zone_order")


def _assign(d: DataFrame, zones: DataFrame, strategy: str, cell: float) -> DataFrame:
    """Nearest containing zone for every row of ``d`` (which holds sample columns and any extras)."""
    keep = d.columns
    kind, rows = _strategy(zones, strategy)
    if kind == "inline":
        nearest = _with_nearest(d, _inline_hits(rows))
        return nearest.select(*keep, F.col("_best.camp_id").alias("camp_id"), F.col("_best.camp_type").alias("camp_type"))
    joined = _cell_join(d, zones, cell, "left").withColumn(
        "_dist", centre_distance(F.col("x"), F.col("y"), F.col("center_x"), F.col("center_y"))
    )
    w = Window.partitionBy(*KEY, "sample_index").orderBy(F.col("_dist").asc_nulls_last(), F.col("zone_order").asc())
    nearest = joined.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return nearest.select(*keep, "camp_id", "camp_type")


def assign_camps(
    samples: DataFrame, zones: DataFrame, strategy: str = "auto", cell: float = ZONE_CELL
) -> DataFrame:
    """Every gameplay sample with its nearest containing zone (ties to catalog order), or nulls."""
    return _assign(_deltas(samples).select(*SAMPLE_COLUMNS), zones, strategy, cell)


def camp_summary(assigned: DataFrame) -> DataFrame:
    """Per player and camp: samples, positive growth, largest gain, first/last second and rate.

    A zone without a type drops out; negative and null deltas count as 0.
    """
    g = non_negative(F.col("net_worth_delta"))
    camps = assigned.filter(F.col("camp_id").isNotNull() & F.col("camp_type").isNotNull())
    return camps.groupBy(*KEY, "camp_id", "camp_type").agg(
        F.count(F.lit(1)).alias("seconds_near_camp"),
        F.sum(g).cast("bigint").alias("positive_nw_growth"),
        F.max(g).cast("bigint").alias("max_positive_delta"),
        F.min("game_time_seconds").alias("first_second"),
        F.max("game_time_seconds").alias("last_second"),
    ).withColumn("nw_growth_per_second", F.col("positive_nw_growth") / F.col("seconds_near_camp"))


def camp_and_player_figures(assigned: DataFrame) -> DataFrame:
    """Per-camp and per-player figures of assigned samples in one aggregate (grouping sets).

    ``level = 'camp'`` rows are the ``camp_summary`` aggregates (typed zones
    only; other samples fall into a null camp that is dropped); ``level =
    'player'`` rows hold the coverage and contribution counts over all of the
    player's gameplay samples.
    """
    delta = F.col("net_worth_delta")
    typed = F.col("camp_id").isNotNull() & F.col("camp_type").isNotNull()
    a = assigned.withColumn("_camp", F.when(typed, F.col("camp_id"))).withColumn("_type", F.when(typed, F.col("camp_type")))
    g = non_negative(delta)
    agg = a.groupingSets([[*KEY, "_camp", "_type"], KEY], *KEY, "_camp", "_type").agg(
        F.count(F.lit(1)).alias("seconds_near_camp"),
        F.sum(g).cast("bigint").alias("positive_nw_growth"),
        F.max(g).cast("bigint").alias("max_positive_delta"),
        F.min("game_time_seconds").alias("first_second"),
        F.max("game_time_seconds").alias("last_second"),
        F.count("camp_id").alias("samples_in_zone"),
        F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).cast("bigint").alias("total_positive_growth"),
        F.coalesce(F.sum(F.when(typed, g)), F.lit(0)).cast("bigint").alias("camp_positive_growth"),
        F.grouping_id().alias("_gid"),
    )
    return agg.withColumn("level", F.when(F.col("_gid") == 0, F.lit("camp")).otherwise(F.lit("player"))).drop("_gid")


def camp_summary_from(figures: DataFrame) -> DataFrame:
    """The ``camp_summary`` rows from ``camp_and_player_figures``."""
    c = figures.filter((F.col("level") == "camp") & F.col("_camp").isNotNull())
    return c.select(
        *KEY, F.col("_camp").alias("camp_id"), F.col("_type").alias("camp_type"), "seconds_near_camp",
        "positive_nw_growth", "max_positive_delta", "first_second", "last_second",
        (F.col("positive_nw_growth") / F.col("seconds_near_camp")).alias("nw_growth_per_second"),
    )


def player_camp_figures_from(figures: DataFrame) -> dict[str, DataFrame]:
    """``camp_coverage`` and ``camp_contribution`` from ``camp_and_player_figures``."""
    p = figures.filter(F.col("level") == "player")
    return {
        "camp_coverage": p.select(*KEY, F.col("seconds_near_camp").alias("gameplay_samples"), "samples_in_zone"),
        "camp_contribution": p.select(
            *KEY, "total_positive_growth", "camp_positive_growth",
            _share(F.col("camp_positive_growth"), F.col("total_positive_growth")).alias("camp_share"),
        ),
    }


def camp_report(summary: DataFrame, k: int = 20) -> DataFrame:
    """Each player's top ``k`` camps by positive growth, rate and minutes rounded half to even."""
    ranked = top_per_player(summary, [F.col("positive_nw_growth").desc(), F.col("camp_id").asc()], k)
    return ranked.select(
        *KEY, "rank_no", "camp_id", "camp_type", "seconds_near_camp", "positive_nw_growth",
        h2(F.col("nw_growth_per_second")).alias("nw_growth_per_second"),
        "max_positive_delta",
        h2(F.col("first_second") / F.lit(60.0)).alias("first_minute"),
        h2(F.col("last_second") / F.lit(60.0)).alias("last_minute"),
    )


def camp_coverage(assigned: DataFrame) -> DataFrame:
    """Per player: gameplay samples and how many fall inside some zone (untyped zones included)."""
    return assigned.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("gameplay_samples"),
        F.count("camp_id").alias("samples_in_zone"),
    )


def _contribution_totals(assigned: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    delta = F.col("net_worth_delta")
    in_camp = F.col("camp_id").isNotNull() & F.col("camp_type").isNotNull()
    return assigned.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).cast("bigint").alias("total_positive_growth"),
        F.coalesce(F.sum(F.when(in_camp, non_negative(delta))), F.lit(0)).cast("bigint").alias("camp_positive_growth"),
        *(extra or []),
    )


def _share(camp: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(camp / total * F.lit(100.0))


def camp_contribution(assigned: DataFrame) -> DataFrame:
    """Share of each player's positive growth earned inside camp zones (0 when there is no growth).

    The in-zone part sums every camp of the player, not only the reported top camps.
    """
    t = _contribution_totals(assigned)
    return t.select(
        *KEY, "total_positive_growth", "camp_positive_growth",
        _share(F.col("camp_positive_growth"), F.col("total_positive_growth")).alias("camp_share"),
    )


def farming_routes(assigned: DataFrame, player_matches: DataFrame) -> DataFrame:
    """How often and how quickly players of each hero move from one camp to the next.

    A visit is an unbroken run of a player's samples in one camp; a move leads to the
    player's next visit, the same camp included. Moves are counted per player first,
    so a popular hero's moves are few rows when they meet.
    """
    w = Window.partitionBy(*KEY).orderBy("sample_index")
    camp = F.col("camp_id")
    edges = assigned.select(
        *KEY, "sample_index", "camp_id", F.col("game_time_seconds").alias("second"),
        (~camp.eqNullSafe(F.lag("camp_id").over(w))).alias("enters"),
        (~camp.eqNullSafe(F.lead("camp_id").over(w))).alias("leaves"),
    ).filter(camp.isNotNull() & (F.col("enters") | F.col("leaves")))
    left = edges.select(
        *KEY, "enters", F.col("camp_id").alias("to_camp_id"), F.lag("camp_id").over(w).alias("from_camp_id"),
        (F.col("second") - F.lag("second").over(w)).alias("seconds"),
    ).filter(F.col("enters") & F.col("from_camp_id").isNotNull())
    per_player = left.groupBy(*KEY, "from_camp_id", "to_camp_id").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("seconds").alias("seconds")
    )
    return per_player.join(player_matches.select(*KEY, "hero_id"), KEY).groupBy("hero_id", "from_camp_id", "to_camp_id").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("players"), (F.sum("seconds") / F.sum("moves")).alias("avg_seconds")
    )


def camp_share_by_hero(
    samples: DataFrame, zones: DataFrame, strategy: str = "auto", cell: float = ZONE_CELL
) -> DataFrame:
    """Per hero across all matches: players, total and in-zone positive growth and the share.

    The hero rides along with the samples through the player pass, so the per-hero
    roll-up needs only a small second aggregation over one row per player.
    """
    d = _deltas(samples, ["hero_id"]).select(*SAMPLE_COLUMNS, "hero_id")
    per_player = _contribution_totals(_assign(d, zones, strategy, cell), [F.max("hero_id").alias("hero_id")])
    per_hero = per_player.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("total_positive_growth").cast("bigint").alias("total_positive_growth"),
        F.sum("camp_positive_growth").cast("bigint").alias("camp_positive_growth"),
    )
    return per_hero.withColumn(
        "camp_share", _share(F.col("camp_positive_growth"), F.col("total_positive_growth"))
    )


# SQL over the stored tables (views named after them) stating what each
# operator returns; the tests compare the operators with these in DuckDB.

ASSIGNED_SQL = """
WITH g AS (
    SELECT DISTINCT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth, hero_id
    FROM player_timeseries WHERE game_time_seconds >= 0
), d AS (
    SELECT *, net_worth - lag(net_worth) OVER w AS net_worth_delta
    FROM g WINDOW w AS (PARTITION BY match_id, player_id ORDER BY sample_index)
), z AS (
    SELECT zone_order, id AS camp_id, type AS camp_type, center.x AS cx, center.y AS cy, zone.rx AS rx, zone.ry AS ry
    FROM camp_zones
), pairs AS (
    SELECT d.match_id, d.player_id, d.sample_index, z.zone_order, z.camp_id, z.camp_type,
           sqrt((d.x - z.cx) * (d.x - z.cx) + (d.y - z.cy) * (d.y - z.cy)) AS dist
    FROM d JOIN z ON z.rx > 0 AND z.ry > 0 AND d.x IS NOT NULL AND d.y IS NOT NULL
        AND ((d.x - z.cx) / z.rx) * ((d.x - z.cx) / z.rx) + ((d.y - z.cy) / z.ry) * ((d.y - z.cy) / z.ry) <= 1
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, player_id, sample_index ORDER BY dist, zone_order) AS rn
        FROM pairs) WHERE rn = 1
), a AS (
    SELECT d.*, best.camp_id, best.camp_type
    FROM d LEFT JOIN best USING (match_id, player_id, sample_index)
), summary AS (
    SELECT match_id, player_id, camp_id, camp_type, count(*) AS seconds_near_camp,
           CAST(sum(greatest(coalesce(net_worth_delta, 0), 0)) AS BIGINT) AS positive_nw_growth,
           CAST(max(greatest(coalesce(net_worth_delta, 0), 0)) AS BIGINT) AS max_positive_delta,
           min(game_time_seconds) AS first_second, max(game_time_seconds) AS last_second,
           positive_nw_growth / seconds_near_camp AS nw_growth_per_second
    FROM a WHERE camp_id IS NOT NULL AND camp_type IS NOT NULL
    GROUP BY match_id, player_id, camp_id, camp_type
), contribution AS (
    SELECT match_id, player_id, max(hero_id) AS hero_id,
           CAST(coalesce(sum(net_worth_delta) FILTER (WHERE net_worth_delta > 0), 0) AS BIGINT) AS total_positive_growth,
           CAST(coalesce(sum(greatest(coalesce(net_worth_delta, 0), 0))
                FILTER (WHERE camp_id IS NOT NULL AND camp_type IS NOT NULL), 0) AS BIGINT) AS camp_positive_growth
    FROM a GROUP BY match_id, player_id
)
"""

ZONE_CONTAINMENT_SQL = ASSIGNED_SQL + "SELECT match_id, player_id, sample_index, camp_id, zone_order FROM pairs"

ASSIGN_CAMPS_SQL = ASSIGNED_SQL + """
SELECT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth, net_worth_delta, camp_id, camp_type FROM a
"""

FARMING_ROUTES_SQL = ASSIGNED_SQL + """, runs AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, player_id ORDER BY sample_index)
            - row_number() OVER (PARTITION BY match_id, player_id, camp_id ORDER BY sample_index) AS run
    FROM a
), visits AS (
    SELECT match_id, player_id, camp_id, min(sample_index) AS first_index, arg_min(game_time_seconds, sample_index) AS first_second,
           arg_max(game_time_seconds, sample_index) AS last_second
    FROM runs WHERE camp_id IS NOT NULL GROUP BY match_id, player_id, camp_id, run
), moves AS (
    SELECT match_id, player_id, camp_id AS to_camp_id, lag(camp_id) OVER w AS from_camp_id,
           first_second - lag(last_second) OVER w AS seconds
    FROM visits WINDOW w AS (PARTITION BY match_id, player_id ORDER BY first_index)
)
SELECT hero_id, from_camp_id, to_camp_id, count(*) AS moves, count(DISTINCT (match_id, player_id)) AS players,
       avg(seconds) AS avg_seconds
FROM moves JOIN player_matches USING (match_id, player_id) WHERE from_camp_id IS NOT NULL
GROUP BY hero_id, from_camp_id, to_camp_id
"""

CAMP_SUMMARY_SQL = ASSIGNED_SQL + "SELECT * FROM summary"

CAMP_REPORT_SQL = ASSIGNED_SQL + """
SELECT match_id, player_id, CAST(rank_no AS INTEGER) AS rank_no, camp_id, camp_type, seconds_near_camp,
       positive_nw_growth, round_even(nw_growth_per_second * 100, 0) / 100 AS nw_growth_per_second,
       max_positive_delta,
       round_even(first_second / 60 * 100, 0) / 100 AS first_minute,
       round_even(last_second / 60 * 100, 0) / 100 AS last_minute
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, player_id
                                   ORDER BY positive_nw_growth DESC, camp_id) AS rank_no FROM summary)
WHERE rank_no <= 20
"""

CAMP_COVERAGE_SQL = ASSIGNED_SQL + """
SELECT match_id, player_id, count(*) AS gameplay_samples, count(camp_id) AS samples_in_zone
FROM a GROUP BY match_id, player_id
"""

CAMP_CONTRIBUTION_SQL = ASSIGNED_SQL + """
SELECT match_id, player_id, total_positive_growth, camp_positive_growth,
       CASE WHEN total_positive_growth = 0 THEN 0.0
            ELSE camp_positive_growth / total_positive_growth * 100 END AS camp_share
FROM contribution
"""

CAMP_SHARE_BY_HERO_SQL = ASSIGNED_SQL + """
SELECT hero_id, count(*) AS players,
       CAST(sum(total_positive_growth) AS BIGINT) AS total_positive_growth,
       CAST(sum(camp_positive_growth) AS BIGINT) AS camp_positive_growth,
       CASE WHEN sum(total_positive_growth) = 0 THEN 0.0
            ELSE sum(camp_positive_growth) / sum(total_positive_growth) * 100 END AS camp_share
FROM contribution GROUP BY hero_id
"""

CAMP_ZONES_SQL = """
SELECT CAST(zone_order AS INTEGER) AS zone_order, id AS camp_id, type AS camp_type,
       center.x AS center_x, center.y AS center_y, zone.rx AS rx, zone.ry AS ry
FROM camp_zones
"""
