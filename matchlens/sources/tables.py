"""Readers for the stored tables, always with a declared schema.

A table is addressed by a root folder and a name. It may be stored either as one
Parquet file ``<root>/<name>.parquet`` or as a folder ``<root>/<name>`` (for example
partitioned by ``match_id``); both read with the same declared schema and column
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the session's Hadoop file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Path of a stored table below ``root``: ``<name>.parquet`` when it exists, else the folder ``<name>``."""
    base = root.rstrip("/")
    single = f"{base}/{name}.parquet"
    if spark is not None and not path_exists(spark, single) and path_exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema and declared column order."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name, spark))
    return df.select(*schema.fieldNames())


def read_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three validated tables below ``root``."""
    return {name: read_table(spark, root, name) for name in schemas.SILVER}


def map_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The world rectangle as one row of doubles, unchanged."""
    return read_table(spark, root, "map_bounds").select(
        *[F.col(c).cast("double").alias(c) for c in ("xmin", "xmax", "ymin", "ymax")]
    )


def bounds_values(bounds: DataFrame) -> dict[str, float]:
    """The single bounds row as plain floats, to be inlined as literals.

    The bounds table is one row by definition; anything else is an error rather
    than a silent pick.
    """
    rows = bounds.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"map bounds must be exactly one row, found {len(rows)}")
    row = rows[0]
    return {k: float(row[k]) for k in ("xmin", "xmax", "ymin", "ymax")}


def camp_zones(spark: SparkSession, root: str) -> DataFrame:
    """The camp zone catalog as flat rows, keeping catalog order for tie-breaks."""
    return flatten_camp_zones(read_table(spark, root, "camp_zones"))


def flatten_camp_zones(zones: DataFrame) -> DataFrame:
    """Flatten the nested catalog rows: zone_order, camp_id, camp_type, centre and radii."""
    return zones.select(
        F.col("zone_order").cast("int").alias("zone_order"),
        F.col("id").alias("camp_id"),
        F.col("type").alias("camp_type"),
        F.col("center.x").alias("center_x"),
        F.col("center.y").alias("center_y"),
        F.col("zone.rx").alias("rx"),
        F.col("zone.ry").alias("ry"),
    )


# SQL over the stored tables (views named after them) stating what the loaders
# return; the tests compare them with these in DuckDB.

MAP_BOUNDS_SQL = "SELECT xmin, xmax, ymin, ymax FROM map_bounds"
