"""Reading the trace in its original layout: headerless comma-separated shards
``<folder>/<table>/part-NNNNN-of-MMMMM.csv[.gz]``.

The CSV reader decompresses gzip shards itself, takes the table's fixed
schema (no inference pass), treats quotes as ordinary characters, and reads
an empty field as null. A shard range becomes an explicit list of paths, so
a missing shard fails the read instead of silently shrinking the table, and
``shard`` is taken from each row's file name.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.schema import CSV_TABLES
from tracewright.sources.stored import exists

_SHARD = r"part-([0-9]+)-of-[0-9]+[.]csv"


def shard_file_name(shard: int, total: int = 500, gzip: bool = True) -> str:
    """File name of one shard, e.g. ``part-00007-of-00500.csv.gz``."""
    return f"part-{shard:05d}-of-{total:05d}.csv" + (".gz" if gzip else "")


def _reader(spark: SparkSession, table: str):
    return (spark.read.schema(CSV_TABLES[table])
            .option("header", "false").option("quote", "\u0000").option("escape", "\u0000")
            .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true"))


def _with_shard(df: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return df.withColumn("shard", F.regexp_extract(name, _SHARD, 1).try_cast("int"))


def shard_paths(spark: SparkSession, folder: str, table: str) -> list:
    """The files of a raw table, one per shard: the gzip one where a shard is there in both forms."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{table}/part-*.csv*").select("path")
    chosen = {}
    for path in sorted(r["path"] for r in files.collect()):  # .csv sorts before .csv.gz
        chosen[path.removesuffix(".gz")] = path
    return list(chosen.values())


def read_csv_table(spark: SparkSession, folder: str, table: str, columns=None) -> DataFrame:
    """Every shard of one raw table once, typed, with its ``shard`` number.

    ``columns`` narrows the scan; Spark then parses only those fields.
    """
    df = _with_shard(_reader(spark, table).csv(shard_paths(spark, folder, table)))
    return df.select(*columns) if columns else df


def read_shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw tables under ``folder`` as text: ``source_table, file_name, line_number, line``.

    Each shard is read once, and lines are numbered from 1 within their file.
    """
    paths = [path for table in CSV_TABLES if exists(spark, f"{folder.rstrip('/')}/{table}")
             for path in shard_paths(spark, folder, table)]
    name = F.col("_metadata.file_path")
    lines = (spark.read.text(paths).select(
        F.element_at(F.split(name, "/"), -2).alias("source_table"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line")))
    number = F.row_number().over(Window.partitionBy("source_table", "file_name").orderBy("block", "order"))
    return lines.select("source_table", "file_name", number.cast("long").alias("line_number"), "line")


def read_csv_shards(spark: SparkSession, folder: str, table: str, shards, total: int = 500,
                    gzip: bool = True, columns=None) -> DataFrame:
    """The listed shards of one raw table as one DataFrame (a missing shard raises)."""
    paths = [f"{folder.rstrip('/')}/{table}/{shard_file_name(s, total, gzip)}" for s in shards]
    df = _with_shard(_reader(spark, table).csv(paths))
    return df.select(*columns) if columns else df
