"""Streaming ingest: decoded documents arriving as files, ingested micro-batch by micro-batch.

Each micro-batch runs the batch ingest (``plans.ingest.ingest_documents``) with
the epoch as its run id. A re-executed epoch after a failure rewrites the same
log partition and the same match partitions, so it changes nothing; the
checkpoint makes a restarted query continue after the last committed epoch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans.ingest import ingest_documents, read_ingest_log


def stream_ingest(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest every decoded-document file available under ``source``, then stop.

    Returns one row per match processed by this stream (its latest outcome):
    match_id, status, errors, warnings.
    """
    reader = spark.readStream.schema(schemas.PARSED_MATCH)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.parquet(source)
    tag = checkpoint.rstrip("/").replace("/", "_").replace(":", "_")

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_documents(spark, batch, store, run=f"stream{tag}-{epoch_id:012d}", run_seq=epoch_id)

    query = (
        docs.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_ingest_log(spark, store).filter(F.col("run").rlike(f"^stream{re.escape(tag)}-[0-9]{{12}}$"))
    last = log.groupBy("match_id").agg(F.max_by(F.struct("status", "errors", "warnings"), "run_seq").alias("s"))
    return last.select("match_id", "s.status", "s.errors", "s.warnings")
