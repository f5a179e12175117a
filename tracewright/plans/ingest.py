"""Jobs that load raw trace shards: line counts, quarantine and the typed load."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import ingest as ops
from tracewright.plans.common import run_dest
from tracewright.schema import CSV_TABLES
from tracewright.sources import read_shard_lines, read_table, store, table_path


def _lines(spark, root):
    return read_table(spark, root, "shard_lines")


def raw_shard_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.raw_shard_line_counts(_lines(spark, root))


def ingest_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.rejected_lines(ops.validate_lines(_lines(spark, root)))


def check_shards_present(validated_files: DataFrame, required: dict) -> None:
    """Raises if a requested (table -> shard numbers) file is absent from the input.

    The list of present files is at most a few thousand rows (files, not lines).
    """
    present = {(r.source_table, r.shard) for r in
               validated_files.select("source_table", "shard").distinct().collect()}
    missing = sorted((t, s) for t, shards in required.items() for s in shards
                     if (t, s) not in present)
    if missing:
        raise FileNotFoundError(f"requested shard files are missing: {missing[:20]}")


def load_shards(lines: DataFrame, dest: str, required: dict = None) -> DataFrame:
    """Validates raw lines and loads them as a set of trace tables at ``dest``.

    Writes four typed tables partitioned by shard, which every analysis can read with ``dest`` as its
    root, a ``quarantine`` of rejected lines, and ``ingest_counts`` per table and shard, which are
    returned. Each table is replaced as a whole, so a rerun after a stop, or with mended
    files, leaves nothing of the load before. The lines are parsed once, into a stored table.
    """
    spark = lines.sparkSession
    if required:
        files = lines.select("source_table", "file_name").distinct().withColumn("shard", ops.shard_of())
        check_shards_present(files, required)
    validated = store(ops.validate_lines(lines).hint("rebalance", "source_table", "shard"))
    for table in CSV_TABLES:
        (ops.typed_rows(validated, table).hint("rebalance", "shard")
         .write.mode("overwrite").partitionBy("shard").parquet(table_path(dest, table)))
    ops.rejected_lines(validated).write.mode("overwrite").parquet(table_path(dest, "quarantine"))
    counts = table_path(dest, "ingest_counts")
    ops.ingest_counts(validated).write.mode("overwrite").parquet(counts)
    return spark.read.parquet(counts)


def load_raw_folder(spark: SparkSession, folder: str, dest: str, required: dict = None) -> DataFrame:
    """Loads the raw files under ``folder`` (``<table>/part-NNNNN-of-MMMMM.csv[.gz]``) as :func:`load_shards`."""
    return load_shards(read_shard_lines(spark, folder), dest, required)


def trace_shard_ingest(spark: SparkSession, root: str, dest: str = None,
                       required: dict = None) -> DataFrame:
    """Loads every raw shard of the input's shard_lines into typed tables.

    ``dest`` defaults to a new folder for each run, under ``trace`` in the session's output folder.
    ``required`` maps a table to shard numbers that must be present.
    """
    return load_shards(_lines(spark, root), dest or run_dest(spark, "trace"), required)
