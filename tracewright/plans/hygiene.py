"""Jobs that check the trace tables themselves: shard counts, repeats, late rows
and entities missing from one table or another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators import hygiene as ops
from tracewright.plans.common import run_dest
from tracewright.schema import SHARDED_TABLES
from tracewright.sources import read_shards, read_table


def shard_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.shard_row_counts(
        {name: read_table(spark, root, name, ["shard"]) for name in SHARDED_TABLES})


def task_event_pruned_read(spark: SparkSession, root: str, first: int = 0,
                           last: int = 172) -> DataFrame:
    """Job, event type and priority of task events in shards first..last, one table."""
    return read_shards(spark, root, "task_events", first, last,
                       ["job_id", "event_type", "priority"])


def event_log_dedup(spark: SparkSession, root: str, dest: str = None) -> DataFrame:
    """Writes the task-event log without exact repeats and returns the written table."""
    dest = dest or run_dest(spark, "clean/task_events")
    clean = ops.event_log_dedup(read_table(spark, root, "task_events"))
    # Rows of a shard go together, so each file covers few shards and a shard
    # filter skips most row groups; AQE splits a large shard over several files.
    (clean.hint("rebalance", "shard").sortWithinPartitions("shard")
     .write.mode("overwrite").parquet(dest))
    return spark.read.schema(clean.schema).parquet(dest)


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    times = {"job_events": "time", "task_events": "time", "task_usage": "start_time"}
    return ops.late_row_audit(
        {name: read_table(spark, root, name, ["shard", col]).withColumnRenamed(col, "t")
         for name, col in times.items()})


def job_task_consistency(spark: SparkSession, root: str) -> DataFrame:
    return ops.job_task_consistency(read_table(spark, root, "job_events", ["job_id"]),
                                    read_table(spark, root, "task_events", ["job_id"]))


def class_mismatch_tasks(spark: SparkSession, root: str) -> DataFrame:
    return ops.class_mismatch_tasks(
        read_table(spark, root, "task_events", ["job_id", "task_index", "scheduling_class"]),
        read_table(spark, root, "job_events", ["job_id", "scheduling_class"]))
