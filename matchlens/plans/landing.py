"""What landed files allow for each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import landed_documents, landed_replay_files
from .outputs import deliver


def landing_intake(spark: SparkSession, matches: str, replays: str, output: str | None = None) -> DataFrame:
    """What each match's landed files allow: its replay is ``ready``, ``unusable``, ``to_download`` or has ``no_url``.

    ``matches`` and ``replays`` are the landing folders; files with other names are ignored. One row
    per match with a file in either. The side output ``downloads`` lists URL and target file name
    of the replays to download.
    """
    both = landed_documents(spark, matches).join(landed_replay_files(spark, replays), "match_id", "full")
    status = (
        F.when(F.col("codec").isNotNull(), "ready")
        .when(F.col("replay_bytes").isNotNull(), "unusable")
        .when(F.col("replay_url").isNotNull(), "to_download")
        .otherwise("no_url")
    )
    intake = both.select("match_id", "replay_url", "replay_bytes", "codec", status.alias("status"))
    target = F.concat(F.col("match_id").cast("string"), F.lit(".dem.bz2"))
    downloads = intake.filter("status = 'to_download'").select("match_id", "replay_url", target.alias("target_path"))
    return deliver(spark, intake, {"downloads": downloads}, output)
