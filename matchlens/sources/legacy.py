"""Import validated tables stored in the legacy single-machine layout.

That layout holds one folder per match (``<table>/match_id=<id>/part-00000.parquet``)
written by pandas, so types are inferred per file: an integer column holding a null
becomes DOUBLE in that file, and ``match_id`` may be only in the path. Spark
cannot read such files under one schema, so each task reads its share of the
files with Arrow, casts every column to the declared type and adds a missing
``match_id`` from the path. The file listing comes from Spark's binary-file
source without reading the contents.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .. import schemas
from ..session import ship_package

_MATCH_DIR = re.compile(r"match_id=(-?\d+)")


def _open(path: str):
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem, inner


def _cast_column(col: pa.ChunkedArray, target: pa.DataType) -> pa.ChunkedArray:
    if col.type == target:
        return col
    if pa.types.is_integer(target) and pa.types.is_floating(col.type):
        return pc.cast(col, target, safe=True)
    return pc.cast(col, target, safe=False)


def _reader(arrow_schema: pa.Schema):
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                filesystem, inner = _open(path)
                with filesystem.open_input_file(inner) as handle:
                    table = pq.ParquetFile(handle).read()
                m = _MATCH_DIR.search(path)
                cols = []
                for field in arrow_schema:
                    if field.name in table.column_names:
                        cols.append(_cast_column(table.column(field.name), field.type))
                    elif field.name == "match_id" and m:
                        cols.append(pa.chunked_array([pa.array([int(m.group(1))] * table.num_rows, pa.int64())]))
                    else:
                        cols.append(pa.chunked_array([pa.nulls(table.num_rows, field.type)]))
                out = pa.Table.from_arrays(cols, schema=arrow_schema)
                yield from out.to_batches()

    return read


def import_legacy_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One legacy table below ``root`` in its declared schema."""
    ship_package(spark)
    schema = schemas.SILVER[name]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root.rstrip('/')}/{name}")
        .select("path")
    )
    files = files.repartition(max(1, spark.sparkContext.defaultParallelism), F.col("path"))
    return files.mapInArrow(_reader(to_arrow_schema(schema)), schema)


def import_legacy_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three legacy tables below ``root`` in their declared schemas."""
    return {name: import_legacy_table(spark, root, name) for name in schemas.SILVER}
