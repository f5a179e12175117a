"""Jobs that estimate instead of counting exactly: distinct tasks, quantiles,
heavy hitters and a sampled eviction rate."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import approximate as ops
from tracewright.sources import list_shards, read_table


def approx_distinct_tasks_by_class(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", ["scheduling_class", "job_id", "task_index"])
    return ops.approx_distinct_tasks_by_class(te)


def approx_usage_quantiles_by_priority(spark: SparkSession, root: str) -> DataFrame:
    tu = read_table(spark, root, "task_usage", ["job_id", "task_index", "cpu_rate"])
    te = read_table(spark, root, "task_events", ["job_id", "task_index", "priority"])
    return ops.approx_usage_quantiles_by_priority(tu, te)


def approx_top_users_by_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_top_users_by_events(read_table(spark, root, "task_events", ["user_name"]))


def sampled_eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    te = read_table(spark, root, "task_events", ["priority", "event_type", "shard"])
    return ops.sampled_eviction_rate_by_priority(te, list_shards(spark, root, "task_events")).orderBy("priority")
