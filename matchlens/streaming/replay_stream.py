"""Streaming decompression of replays as their files land.

The replay file listing is read as a stream; each micro-batch decompresses its
landed ``.dem.bz2`` files, appends the result rows to a results table
partitioned by epoch (a re-run epoch replaces its own partition) and publishes
successful replays to the staging table. The checkpoint makes a restart resume
after the last committed epoch, so no file is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..operators.blobs import ARROW_BATCH_CONF, REPLAYS_PER_BATCH, decompress_replays, staged_replays
from ..session import session_conf
from ..sources.sinks import write_partitions


def replay_landing_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Decompress every replay file available under ``source``, then stop; returns all result rows."""
    base = output.rstrip("/")
    results_path = f"{base}/results"
    staging_path = f"{base}/staged_replays"
    files = spark.readStream.schema(schemas.REPLAY_FILES).parquet(source)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        epoch_path = f"{results_path}/epoch={epoch_id}"
        with session_conf(spark, ARROW_BATCH_CONF, REPLAYS_PER_BATCH):
            decompress_replays(batch).write.mode("overwrite").parquet(epoch_path)
        stored = spark.read.schema(schemas.DECOMPRESSED).parquet(epoch_path)
        write_partitions(staged_replays(stored), staging_path)

    query = (
        files.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    with_epoch = StructType(schemas.DECOMPRESSED.fields + [StructField("epoch", LongType())])
    rows = spark.read.schema(with_epoch).parquet(results_path)
    last = rows.groupBy("path").agg(F.max_by(F.struct(*[c for c in schemas.DECOMPRESSED.fieldNames() if c != "path"]), "epoch").alias("r"))
    return last.select("path", "r.*")
