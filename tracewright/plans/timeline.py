"""Jobs over machine time lines: downtime, hourly capacity, capacity history, utilization."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import timeline as ops
from tracewright.operators.interruptions import task_states
from tracewright.schema import SUBMIT
from tracewright.sources import read_table

_MACHINE_COLS = ["time", "machine_id", "event_type", "cpu_capacity", "memory_capacity"]


def machine_downtime_share(spark: SparkSession, root: str) -> DataFrame:
    me = read_table(spark, root, "machine_events", ["time", "machine_id", "event_type"])
    return ops.machine_downtime_share(me)


def cluster_capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    me = read_table(spark, root, "machine_events", _MACHINE_COLS)
    return ops.cluster_capacity_timeline(me, ops.window_hours(spark)).orderBy("hour")


def machine_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_capacity_history(read_table(spark, root, "machine_events"))


def machine_hourly_utilization(spark: SparkSession, root: str) -> DataFrame:
    me = read_table(spark, root, "machine_events", ["time", "machine_id", "cpu_capacity"])
    return ops.machine_hourly_utilization(read_table(spark, root, "task_usage"), me)


def cluster_allocation_timeline(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events",
                    ["job_id", "task_index", "time", "event_type", "machine_id", "cpu_request", "memory_request"])
    return ops.cluster_allocation_timeline(task_states(te, SUBMIT), cluster_capacity_timeline(spark, root)).orderBy("hour")
