"""Writers for the validated tables, the raw document store and the compacted copy.

The validated tables live in a store folder, one sub-folder per table,
partitioned by ``match_id``. Writes use dynamic partition overwrite: a write
replaces exactly the partitions of the matches it contains and leaves every
other match untouched, so rerunning a batch is idempotent and a half-written
match is repaired by writing it again. ``matches`` is written last and serves
as the commit marker (a match counts as ingested only when it is present in all
three tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .tables import path_exists

WRITE_ORDER = ["player_timeseries", "player_matches", "matches"]


def silver_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store with its declared schema; empty when it was never written."""
    schema = schemas.TABLES[name]
    path = silver_path(store, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    return {name: read_store_table(spark, store, name) for name in schemas.SILVER}


def write_partitions(df: DataFrame, path: str, partition: str = "match_id", check_empty: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; one file set per partition.

    An empty batch writes nothing: Spark would otherwise leave a schema-only file
    at the table root, outside every partition. Callers that already know the
    batch is not empty pass ``check_empty=False`` to skip the extra scan.
    """
    if check_empty and df.isEmpty():
        return
    (
        df.repartition(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def write_silver(tables: dict[str, DataFrame], store: str, check_empty: bool = True) -> None:
    """Write the three tables, replacing only the matches they hold, ``matches`` last."""
    for name in WRITE_ORDER:
        schema = schemas.SILVER[name]
        write_partitions(tables[name].select(*schema.fieldNames()), silver_path(store, name), check_empty=check_empty)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` is not stored yet; stored rows are never changed.

    Returns the stored table after the append.
    """
    if _exists(spark, path):
        stored_keys = spark.read.parquet(path).select(key)
        new = rows.join(stored_keys, key, "left_anti")
    else:
        new = rows
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _content(df: DataFrame) -> tuple[int, str]:
    """Row count of ``df`` and a fingerprint of its rows that does not depend on their order."""
    row = F.xxhash64(*df.columns)
    found = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(F.shiftrightunsigned(row, 40)).alias("s")).first()
    return found["n"], f"{(found['x'] or 0) & (2**64 - 1):016x}{(found['s'] or 0) & (2**64 - 1):016x}"


def compact(spark: SparkSession, tables: dict[str, DataFrame], target: str, rows_per_file: int = 4_000_000) -> dict[str, DataFrame]:
    """Rewrite tables into a read-optimised copy with fewer, larger files, sorted by key.

    Each copy is range-partitioned on its key into files of about
    ``rows_per_file`` rows, so a match's rows sit together and scans filtered by
    match skip the rest by row-group statistics. The sources are only read. A
    copy's folder is named for the content of its rows, so running again on the
    same rows gives the same copy, changed rows give a new one, and an existing
    folder is never replaced.
    """
    keys = {
        "matches": ["match_id"],
        "player_matches": ["match_id", "player_id"],
        "player_timeseries": ["match_id", "player_id", "sample_index"],
    }
    out = {}
    for name, df in tables.items():
        schema = schemas.SILVER[name]
        n, content = _content(df)
        path = f"{target.rstrip('/')}/{name}-{n}-{content}"
        if not _exists(spark, f"{path}/_SUCCESS"):
            files = max(1, -(-n // rows_per_file))
            ordered = df.repartitionByRange(files, *[F.col(k) for k in keys[name]]).sortWithinPartitions(*keys[name])
            ordered.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return out
