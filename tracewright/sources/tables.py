"""Reading the typed trace tables.

A table lives at ``<root>/<name>.parquet``: either one Parquet file or a
directory of Parquet files partitioned by ``shard`` (as written by the
ingest job). Both read the same way, and a filter on ``shard`` becomes
partition pruning on the directory layout or a pushed-down row-group
filter on a single file.

A root may name several folders, separated by commas: their tables are read as one, with the
schema of the first. So new shards extend a trace without a copy of what is there.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.sources.stored import exists

SHARDS_CONF = "spark.tracewright.shards"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _whole_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    first, *more = (table_path(folder, name) for folder in root.split(","))
    df = spark.read.parquet(first)
    for path in more:
        # A table that got no new row may have no files to tell its schema, or be absent.
        if exists(spark, path):
            # Folders by shard add that column to tables that may not have it.
            df = df.unionByName(spark.read.schema(df.schema).parquet(path).select(df.columns))
    return df


def _shard_range(spark: SparkSession) -> tuple[int, int] | None:
    shards = spark.conf.get(SHARDS_CONF, None)
    return tuple(map(int, shards.split("-"))) if shards else None


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Reads one trace table. ``columns`` narrows the scan to those columns.

    If the session sets ``spark.tracewright.shards`` to a range such as ``0-99``, a sharded table is
    read for those shards only.
    """
    df = _whole_table(spark, root, name)
    shards = _shard_range(spark)
    if shards and "shard" in df.columns:
        df = df.where(F.col("shard").between(*shards))
    if columns:
        df = df.select(*columns)
    return df


def read_shards(spark: SparkSession, root: str, name: str, first: int, last: int,
                columns=None) -> DataFrame:
    """Reads shards ``first..last`` (inclusive) of a sharded table as one table.

    Only the requested columns are read; the shard range is a filter that
    Spark pushes into the scan, so untouched shards are skipped.
    """
    df = _whole_table(spark, root, name).where(F.col("shard").between(first, last))
    if columns:
        df = df.select(*columns)
    return df


def list_shards(spark: SparkSession, root: str, name: str) -> list[int]:
    """The shards that :func:`read_table` reads of a sharded table.

    Where each shard has a folder, their names tell it without reading a row; otherwise the column does.
    """
    folders = [re.search(r"/shard=(\d+)/", file) for file in _whole_table(spark, root, name).inputFiles()]
    if not folders or not all(folders):
        return sorted(row[0] for row in read_table(spark, root, name, ["shard"]).distinct().collect())
    first, last = _shard_range(spark) or (0, float("inf"))
    return sorted({shard for folder in folders if first <= (shard := int(folder[1])) <= last})
