"""Following the net worth lead of matches while their telemetry arrives.

The stream keeps, per match, every player's last sample of each minute: about 1,500
small entries for a long match, whatever the number of samples. Each micro-batch adds
its samples, works out the match's lead again and writes the whole list of changes, so
late samples also correct minutes that were reported before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..session import ship_package
from ..sources.tables import path_exists

# worth is positive on the radiant side and negative on the dire side.
SAMPLES = ["player_id", "minute", "second", "place", "worth"]
_STATE = "player_id array<long>, minute array<long>, second array<double>, place array<long>, worth array<long>"
_REPORT = "match_id long, minutes array<long>, leads array<long>"


def lead_changes(samples: pd.DataFrame) -> pd.Series:
    """The lead in every minute in which another side leads than in the last minute with a leader.

    ``samples`` holds each player's last sample of every minute. A player without a
    sample in a minute keeps the worth of the minute before.
    """
    worth = samples.pivot(index="minute", columns="player_id", values="worth").sort_index()
    lead = worth.ffill().sum(axis=1).astype(np.int64)
    lead = lead[lead != 0]
    side = np.sign(lead)
    return lead[(side != side.shift()) & side.shift().notna()]


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = pd.DataFrame(dict(zip(SAMPLES, state.get, strict=True))) if state.exists else None
    samples = pd.concat([known, *(frame[SAMPLES] for frame in frames)])
    samples = samples.sort_values(["second", "place", "worth"]).drop_duplicates(["player_id", "minute"], keep="last")
    state.update(tuple(samples[c].tolist() for c in SAMPLES))
    changes = lead_changes(samples)
    yield pd.DataFrame({"match_id": [key[0]], "minutes": [changes.index.tolist()], "leads": [changes.tolist()]})


def live_economy(
    spark: SparkSession, source: str, schema: StructType, report: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all telemetry files available under ``source``, then stop; every change of the lead so far.

    Samples before the horn and those without a net worth or side are left out. A run with
    the same ``checkpoint`` and ``report`` folders goes on where the last one ended. The
    rows don't depend on the order in which samples arrive. Returns ``match_id``,
    ``minute``, ``leader`` ('radiant' or 'dire') and ``lead`` (radiant minus dire).
    """
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    samples = reader.parquet(source).filter("game_time_seconds >= 0 AND net_worth IS NOT NULL AND is_radiant IS NOT NULL").select(
        "match_id", "player_id", F.floor(F.col("game_time_seconds") / 60).alias("minute"),
        F.col("game_time_seconds").alias("second"), F.col("sample_index").alias("place"),
        F.when(F.col("is_radiant"), F.col("net_worth")).otherwise(-F.col("net_worth")).alias("worth"),
    )
    followed = samples.groupBy("match_id").applyInPandasWithState(_follow, _REPORT, _STATE, "update", GroupStateTimeout.NoTimeout)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{report.rstrip('/')}/epoch={epoch_id}")

    query = (
        followed.writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not path_exists(spark, report):
        return spark.createDataFrame([], "match_id long, minute long, leader string, lead long")
    written = spark.read.schema(_REPORT + ", epoch long").parquet(report)
    last = written.groupBy("match_id").agg(F.max_by(F.arrays_zip("minutes", "leads"), "epoch").alias("changes"))
    rows = last.select("match_id", F.inline("changes").alias("minute", "lead"))
    return rows.select("match_id", "minute", F.when(F.col("lead") > 0, "radiant").otherwise("dire").alias("leader"), "lead")
