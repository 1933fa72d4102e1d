"""Per-player time-series operators over ``player_timeseries``.

A player is ``(match_id, player_id)``. Every operator works on all players of all
matches at once; one player is just a filter on the result. Samples are
partitioned by player once, and the per-minute and per-cell aggregates that
follow reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import r2

KEY = ["match_id", "player_id"]


def player_window() -> Window:
    return Window.partitionBy(*KEY)


def gameplay(samples: DataFrame) -> DataFrame:
    """Samples at or after the horn (``game_time_seconds >= 0``; null seconds are not gameplay)."""
    return samples.filter(F.col("game_time_seconds") >= F.lit(0.0))


LAG_CHUNK_CONF = "matchlens.lag.chunkSamples"


def _chunk_size(samples: DataFrame) -> int:
    """Samples per chunk for the chunked previous-sample lookup; 0 (the default) means one window per player."""
    value = samples.sparkSession.conf.get(LAG_CHUNK_CONF, "0")
    return int(value or 0)


def _previous_by_player(g: DataFrame) -> DataFrame:
    """Previous gameplay sample's index and net worth by one window per player (one shuffle, by player)."""
    w = player_window().orderBy("sample_index")
    return g.withColumn("_prev_index", F.lag("sample_index").over(w)).withColumn(
        "prev_net_worth", F.lag("net_worth").over(w)
    )


def _previous_by_chunk(g: DataFrame, chunk: int) -> DataFrame:
    """The same lookup with each player's samples split into chunks of ``chunk`` indexes.

    The samples are shuffled by (player, chunk), so a player holding a large
    share of all rows is spread over many tasks. Inside a chunk the lag is a
    window; the first row of a chunk takes the last row of the player's nearest
    earlier non-empty chunk from a per-chunk summary (one row per chunk), which
    is joined back by (player, chunk).
    """
    g = g.withColumn("_chunk", F.floor(F.col("sample_index") / F.lit(chunk)).cast("bigint"))
    w = Window.partitionBy(*KEY, "_chunk").orderBy("sample_index")
    inner = g.withColumn("_prev_index", F.lag("sample_index").over(w)).withColumn(
        "prev_net_worth", F.lag("net_worth").over(w)
    )
    last = F.max(F.struct(F.col("sample_index").alias("i"), F.col("net_worth").alias("nw"))).alias("_last")
    summary = g.groupBy(*KEY, "_chunk").agg(last)
    earlier = summary.withColumn("_before", F.lag("_last").over(player_window().orderBy("_chunk"))).select(
        *KEY, "_chunk", "_before"
    )
    joined = inner.join(earlier, KEY + ["_chunk"], "left")
    first = F.col("_prev_index").isNull()
    return joined.select(
        *[c for c in g.columns if c != "_chunk"],
        F.when(first, F.col("_before.i")).otherwise(F.col("_prev_index")).alias("_prev_index"),
        F.when(first, F.col("_before.nw")).otherwise(F.col("prev_net_worth")).alias("prev_net_worth"),
    )


def _deltas(samples: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Gameplay samples with the previous gameplay sample's net worth and the delta.

    Pre-game rows are removed before the lag, so the first gameplay delta is null.
    Identical repeated rows of one sample are dropped after the lag: a copy sits
    directly after its original in ``sample_index`` order and carries the same
    values, so dropping it gives the same deltas as de-duplicating first, without
    a second shuffle.

    By default the lookup is one window per player, whose partitioning the
    later per-player aggregates reuse. Setting ``matchlens.lag.chunkSamples``
    to a positive size switches to the chunked lookup, for data where a single
    player could hold a large share of all samples.
    """
    cols = KEY + ["sample_index", "game_time_seconds", "x", "y", "net_worth"] + (extra or [])
    g = gameplay(samples).select(*cols)
    chunk = _chunk_size(samples)
    with_prev = _previous_by_chunk(g, chunk) if chunk > 0 else _previous_by_player(g)
    return (
        with_prev
        .filter(F.col("_prev_index").isNull() | (F.col("_prev_index") != F.col("sample_index")))
        .withColumn("net_worth_delta", F.col("net_worth") - F.col("prev_net_worth"))
        .drop("_prev_index")
    )


def sample_deltas(samples: DataFrame) -> DataFrame:
    """Net worth change between consecutive gameplay samples of each player.

    One row per gameplay sample: match_id, player_id, sample_index,
    game_time_seconds, x, y, net_worth and net_worth_delta (null for a player's
    first gameplay sample or when either value is null). Off-map samples are kept.
    """
    return _deltas(samples).select(
        *KEY, "sample_index", "game_time_seconds", "x", "y", "net_worth", "net_worth_delta"
    )


def player_coverage(samples: DataFrame) -> DataFrame:
    """First and last game second and sample count per player, pre-game included.

    Grouped by the player's identity columns exactly as stored, so a name or side
    that changes within a match gives separate rows.
    """
    keys = KEY + ["account_id", "player_name", "hero_name", "is_radiant"]
    return samples.groupBy(*keys).agg(
        F.min("game_time_seconds").alias("first_second"),
        F.max("game_time_seconds").alias("last_second"),
        F.count(F.lit(1)).alias("samples"),
    )


def _minute_last_samples(samples: DataFrame) -> DataFrame:
    """The last gameplay sample of every player and minute (latest second, then highest index).

    A grouped ``max`` over a struct ordered by (seconds, sample_index) aggregates
    partially on the map side, so at most one row per player-minute and input
    partition crosses the shuffle instead of every sample.
    """
    last = F.max(
        F.struct(
            F.col("game_time_seconds").alias("s"), F.col("sample_index").alias("i"),
            F.col("net_worth").alias("net_worth"), F.col("xp").alias("xp"),
            F.col("x").alias("x"), F.col("y").alias("y"), F.col("is_radiant").alias("is_radiant"),
        )
    ).alias("last")
    return (
        gameplay(samples)
        .withColumn("minute", F.floor(F.col("game_time_seconds") / F.lit(60.0)).cast("bigint"))
        .groupBy(*KEY, "minute")
        .agg(last)
    )


def minute_snapshots(samples: DataFrame) -> DataFrame:
    """Last gameplay sample of each minute for every player: net worth, XP and rounded position."""
    snap = _minute_last_samples(samples)
    return snap.select(
        *KEY, "minute",
        r2(F.col("last.s")).alias("game_second"),
        F.col("last.net_worth").alias("net_worth"),
        F.col("last.xp").alias("xp"),
        r2(F.col("last.x")).alias("x"),
        r2(F.col("last.y")).alias("y"),
    )


def minute_growth(samples: DataFrame) -> DataFrame:
    """Net worth and XP gained since the previous minute that has a sample.

    Missing minutes are not filled, so one gain can span several minutes; the
    first minute's gains are null, and gains may be negative.
    """
    snap = _minute_last_samples(samples)
    w = player_window().orderBy("minute")
    nw, xp = F.col("last.net_worth"), F.col("last.xp")
    return snap.select(
        *KEY, "minute",
        nw.alias("net_worth"),
        (nw - F.lag(nw).over(w)).alias("net_worth_gained"),
        xp.alias("xp"),
        (xp - F.lag(xp).over(w)).alias("xp_gained"),
        r2(F.col("last.x")).alias("x"),
        r2(F.col("last.y")).alias("y"),
    )


def top_per_player(df: DataFrame, order: list[Column], k: int, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of every player in the given order, numbered from 1."""
    w = player_window().orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )


def best_minutes(samples: DataFrame, k: int = 10) -> DataFrame:
    """Each player's ``k`` minutes with the largest net worth gain, ties to the earlier minute."""
    growth = minute_growth(samples).filter(F.col("net_worth_gained").isNotNull())
    ranked = top_per_player(growth, [F.col("net_worth_gained").desc(), F.col("minute").asc()], k)
    return ranked.select(*KEY, "rank_no", "minute", "net_worth_gained", "net_worth", "x", "y")


def delta_stats(samples: DataFrame) -> DataFrame:
    """Counts of positive, zero and negative sample-to-sample changes and the total positive growth.

    Counted over gameplay samples whose previous gameplay sample has a net worth;
    the predicate sits inside the aggregates so that players without such a sample
    still get a row (with a zero count and null figures).
    """
    d = _deltas(samples)
    has_prev = F.col("prev_net_worth").isNotNull()
    delta = F.col("net_worth_delta")
    snapshots = F.count_if(has_prev)
    agg = d.groupBy(*KEY).agg(
        snapshots.alias("snapshots"),
        F.count_if(has_prev & (delta > 0)).alias("_pos"),
        F.count_if(has_prev & (delta == 0)).alias("_zero"),
        F.count_if(has_prev & (delta < 0)).alias("_neg"),
        F.sum(F.when(has_prev & (delta > 0), delta)).alias("_growth"),
    )
    some = F.col("snapshots") > 0
    return agg.select(
        *KEY, "snapshots",
        F.when(some, F.col("_pos")).alias("positive_snapshots"),
        F.when(some, F.col("_zero")).alias("zero_snapshots"),
        F.when(some, F.col("_neg")).alias("negative_snapshots"),
        F.when(some, F.col("_growth")).alias("total_positive_growth"),
    )


def team_net_worth_advantage(samples: DataFrame) -> DataFrame:
    """Per match and minute: each side's summed snapshot net worth and the radiant advantage."""
    snap = _minute_last_samples(samples)
    nw = F.col("last.net_worth")
    side = F.col("last.is_radiant")
    radiant = nw.isNotNull() & (side == F.lit(True))
    dire = nw.isNotNull() & (side == F.lit(False))
    agg = snap.groupBy("match_id", "minute").agg(
        F.count_if(radiant).alias("radiant_players"),
        F.count_if(dire).alias("dire_players"),
        F.coalesce(F.sum(F.when(radiant, nw)), F.lit(0)).cast("bigint").alias("radiant_net_worth"),
        F.coalesce(F.sum(F.when(dire, nw)), F.lit(0)).cast("bigint").alias("dire_net_worth"),
    )
    return agg.withColumn("advantage", F.col("radiant_net_worth") - F.col("dire_net_worth"))


# SQL over the stored tables (views named after them) stating what each
# operator returns; the tests compare the operators with these in DuckDB.

GAMEPLAY_DELTAS_SQL = """
WITH g AS (
    SELECT DISTINCT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth
    FROM player_timeseries
    WHERE game_time_seconds >= 0
), d AS (
    SELECT *,
           lag(net_worth) OVER w AS prev_net_worth,
           net_worth - lag(net_worth) OVER w AS net_worth_delta
    FROM g
    WINDOW w AS (PARTITION BY match_id, player_id ORDER BY sample_index)
)
"""

SAMPLE_DELTAS_SQL = GAMEPLAY_DELTAS_SQL + """
SELECT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth, net_worth_delta FROM d
"""

PLAYER_COVERAGE_SQL = """
SELECT match_id, player_id, account_id, player_name, hero_name, is_radiant,
       min(game_time_seconds) AS first_second, max(game_time_seconds) AS last_second,
       count(*) AS samples
FROM player_timeseries
GROUP BY ALL
"""

MINUTE_LAST_SQL = """
WITH s AS (
    SELECT *, CAST(floor(game_time_seconds / 60) AS BIGINT) AS minute
    FROM player_timeseries WHERE game_time_seconds >= 0
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id, player_id, minute ORDER BY game_time_seconds DESC, sample_index DESC) AS rn
        FROM s) WHERE rn = 1
)
"""

MINUTE_SNAPSHOTS_SQL = MINUTE_LAST_SQL + """
SELECT match_id, player_id, minute, round(game_time_seconds * 100) / 100 AS game_second,
       net_worth, xp, round(x * 100) / 100 AS x, round(y * 100) / 100 AS y
FROM last
"""

MINUTE_GROWTH_SQL = MINUTE_LAST_SQL + """, g AS (
SELECT match_id, player_id, minute, net_worth,
       net_worth - lag(net_worth) OVER w AS net_worth_gained,
       xp, xp - lag(xp) OVER w AS xp_gained,
       round(x * 100) / 100 AS x, round(y * 100) / 100 AS y
FROM last
WINDOW w AS (PARTITION BY match_id, player_id ORDER BY minute)
)
SELECT * FROM g
"""

BEST_MINUTES_SQL = MINUTE_GROWTH_SQL.replace("SELECT * FROM g", """
SELECT match_id, player_id, CAST(rank_no AS INTEGER) AS rank_no, minute, net_worth_gained, net_worth, x, y
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, player_id
                                   ORDER BY net_worth_gained DESC, minute) AS rank_no
      FROM g WHERE net_worth_gained IS NOT NULL)
WHERE rank_no <= 10
""")

DELTA_STATS_SQL = GAMEPLAY_DELTAS_SQL + """
SELECT match_id, player_id,
       count(*) FILTER (WHERE prev_net_worth IS NOT NULL) AS snapshots,
       CASE WHEN snapshots > 0 THEN count(*) FILTER (WHERE net_worth_delta > 0) END AS positive_snapshots,
       CASE WHEN snapshots > 0 THEN count(*) FILTER (WHERE net_worth_delta = 0) END AS zero_snapshots,
       CASE WHEN snapshots > 0 THEN count(*) FILTER (WHERE net_worth_delta < 0) END AS negative_snapshots,
       CAST(sum(net_worth_delta) FILTER (WHERE net_worth_delta > 0) AS BIGINT) AS total_positive_growth
FROM d
GROUP BY match_id, player_id
"""

TEAM_NET_WORTH_ADVANTAGE_SQL = MINUTE_LAST_SQL + """
SELECT match_id, minute,
       count(*) FILTER (WHERE net_worth IS NOT NULL AND is_radiant) AS radiant_players,
       count(*) FILTER (WHERE net_worth IS NOT NULL AND NOT is_radiant) AS dire_players,
       CAST(coalesce(sum(net_worth) FILTER (WHERE is_radiant), 0) AS BIGINT) AS radiant_net_worth,
       CAST(coalesce(sum(net_worth) FILTER (WHERE NOT is_radiant), 0) AS BIGINT) AS dire_net_worth,
       radiant_net_worth - dire_net_worth AS advantage
FROM last
GROUP BY match_id, minute
"""
