"""Approximate aggregates, for questions where an exact answer is not needed.

Both are mergeable sketches (HyperLogLog++ and a quantile summary) computed
partially on the map side, so a heavy group costs one sketch per input partition
rather than shipping its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .timeseries import _minute_last_samples

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_unique_players(samples: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null account ids (relative standard deviation ``rsd``)."""
    return samples.agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("unique_players_estimate"))


def approx_net_worth_quantiles(samples: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per game minute: exact snapshot count and approximate 10th, 50th and 90th net worth percentiles.

    Values are the players' minute-snapshot net worths (last gameplay sample of the minute).
    """
    snap = _minute_last_samples(samples).select("minute", F.col("last.net_worth").alias("net_worth"))
    snap = snap.filter(F.col("net_worth").isNotNull())
    q = F.percentile_approx("net_worth", [0.1, 0.5, 0.9], accuracy)
    g = snap.groupBy("minute").agg(F.count(F.lit(1)).alias("snapshots"), q.alias("q"))
    return g.select("minute", "snapshots", F.get("q", 0).alias("p10"), F.get("q", 1).alias("p50"), F.get("q", 2).alias("p90"))
