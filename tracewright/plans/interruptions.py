"""Jobs over tasks that machines lose, and over changes that chance doesn't explain."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import changes
from tracewright.operators import interruptions as ops
from tracewright.sources import read_table

_TASK = ["job_id", "task_index", "time", "event_type"]


def eviction_successor_priority(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", [*_TASK, "machine_id", "priority"])
    return ops.eviction_successor_priority(te).orderBy("priority")


def machine_removal_interrupted_tasks(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", [*_TASK, "machine_id", "cpu_request", "memory_request"])
    return ops.machine_removal_interrupted_tasks(
        read_table(spark, root, "machine_events", ["machine_id", "time", "event_type"]), te)


def task_survival_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_survival_by_priority(read_table(spark, root, "task_events", [*_TASK, "priority"]))


def eviction_rate_change_points(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", ["time", "event_type", "priority"])
    return changes.eviction_rate_change_points(te).orderBy("priority", "start_day")


def machines_failing_together(spark: SparkSession, root: str) -> DataFrame:
    return changes.machines_failing_together(
        read_table(spark, root, "machine_events", ["machine_id", "time", "event_type"]))
