"""Reading match documents and compressed replays as files from the folders they land in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blobs import codec_of
from ..operators.discovery import document_url

DOCUMENT = r"^(\d+)\.json$"
REPLAY = r"^(\d+)\.dem\.bz2$"


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of the files without content, which Spark's readers leave out.

    Only their names are kept, but the folder's listing passes through the driver, as it does
    for any read of the folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [(f.getPath().getName(),) for f in store.listStatus(path) if f.getLen() == 0 and f.isFile()]
    return spark.createDataFrame(names, "file_name string")


def _with_id(files: DataFrame, pattern: str) -> DataFrame:
    digits = F.regexp_extract("file_name", pattern, 1)
    return files.withColumn("match_id", F.when(digits != "", digits).try_cast("bigint")).filter("match_id IS NOT NULL")


def landed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``match_id`` and ``replay_url`` of every ``<match_id>.json`` in ``folder``; an unreadable or missing URL is null."""
    whole = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    files = whole.select(F.col("_metadata.file_name").alias("file_name"), F.nullif(document_url(F.col("value")), F.lit("")).alias("replay_url"))
    empty = empty_files(spark, folder).withColumn("replay_url", F.lit(None).cast("string"))
    return _with_id(files.unionByName(empty), DOCUMENT).select("match_id", "replay_url")


def landed_replay_files(spark: SparkSession, folder: str) -> DataFrame:
    """``match_id``, ``replay_bytes`` and ``codec`` (by content) of every ``<match_id>.dem.bz2`` in ``folder``.

    The codec is told where a file is read, so no replay leaves its task.
    """
    whole = spark.read.format("binaryFile").option("pathGlobFilter", "*.dem.bz2").load(folder)
    name = F.regexp_extract("path", "([^/]*)$", 1)
    files = whole.select(name.alias("file_name"), F.col("length").alias("replay_bytes"), codec_of(F.col("content")).alias("codec"))
    empty = empty_files(spark, folder).select("file_name", F.lit(0).cast("bigint").alias("replay_bytes"), F.lit(None).cast("string").alias("codec"))
    return _with_id(files.unionByName(empty), REPLAY).select("match_id", "replay_bytes", "codec")
