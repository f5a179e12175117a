"""Jobs over task and job events: evictions, kills and scheduling classes."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import scheduling as ops
from tracewright.plans.common import publish
from tracewright.sources import read_shards, read_table


def _te(spark, root, columns=None):
    return read_table(spark, root, "task_events", columns)


def _je(spark, root):
    return read_table(spark, root, "job_events")


def eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Reads every task-event shard and writes the eviction rate per priority, sorted."""
    return publish(spark, "eviction_rate_by_priority",
                   ops.eviction_rate_by_priority(_te(spark, root)), sort_by=["priority"])


def eviction_rate_evicted_only(spark: SparkSession, root: str) -> DataFrame:
    """Reads only job, event type and priority of task events; priorities with an eviction."""
    te = _te(spark, root, ["job_id", "event_type", "priority"])
    return ops.eviction_rate_evicted_only(te).orderBy("priority")


def eviction_rate_by_priority_and_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.eviction_rate_by_priority_and_class(_te(spark, root))


def eviction_rate_per_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.eviction_rate_per_job(_te(spark, root))


def priority_eviction_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.priority_eviction_daily(_te(spark, root))


def events_at_priority(spark: SparkSession, root: str, priority: int = 11) -> DataFrame:
    return ops.events_at_priority(_te(spark, root), priority)


def task_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reads every task-event shard and writes the task distribution over classes."""
    return publish(spark, "task_class_distribution",
                   ops.task_class_distribution(_te(spark, root)), sort_by=["scheduling_class"])


def task_class_distribution_as_coded(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_class_distribution(_te(spark, root), as_coded=True).orderBy("scheduling_class")


def job_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reads every job-event shard and writes the job distribution over classes."""
    return publish(spark, "job_class_distribution",
                   ops.job_class_distribution(_je(spark, root)), sort_by=["scheduling_class"])


def shard_class_distribution(spark: SparkSession, root: str, task_shard: int = 190,
                             job_shard: int = 0) -> DataFrame:
    """Reads only one task-event shard and one job-event shard."""
    te = read_shards(spark, root, "task_events", task_shard, task_shard,
                     ["job_id", "scheduling_class", "shard"])
    je = read_shards(spark, root, "job_events", job_shard, job_shard,
                     ["job_id", "scheduling_class", "shard"])
    return ops.shard_class_distribution(te, je, task_shard, job_shard)


def kill_evict_event_rate(spark: SparkSession, root: str) -> DataFrame:
    """Reads every task-event shard and writes the kill-or-evict rate per class."""
    return publish(spark, "kill_evict_event_rate",
                   ops.kill_evict_event_rate(_te(spark, root)), sort_by=["scheduling_class"])


def kill_evict_event_rate_as_coded(spark: SparkSession, root: str) -> DataFrame:
    return ops.kill_evict_event_rate(_te(spark, root), as_coded=True).orderBy("scheduling_class")


def kill_evict_task_share(spark: SparkSession, root: str) -> DataFrame:
    """Reads every task-event shard and writes the evicted-or-killed task share per class."""
    return publish(spark, "kill_evict_task_share",
                   ops.kill_evict_task_share(_te(spark, root)), sort_by=["scheduling_class"])


def top_users_by_evictions(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_users_by_evictions(_te(spark, root))


def top_jobs_by_task_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_jobs_by_task_count(_te(spark, root))
