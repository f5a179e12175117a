"""Jobs on how well the cluster's capacity is used."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import efficiency as ops
from tracewright.plans.common import publish
from tracewright.plans.timeline import cluster_capacity_timeline, machine_hourly_utilization
from tracewright.sources import read_table


def machine_removal_downtime_loss(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the capacity-hours lost while machines were down, per cause."""
    return publish(spark, "machine_removal_downtime_loss",
                   ops.machine_removal_downtime_loss(read_table(spark, root, "machine_events")), sort_by=["cause"])


def job_runtime_by_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.job_runtime_by_class(read_table(spark, root, "job_events"))


def user_resource_fairness(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_resource_fairness(read_table(spark, root, "task_usage"), read_table(spark, root, "task_events"),
                                      cluster_capacity_timeline(spark, root))


def attempt_work_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the work of task attempts by priority and outcome."""
    return publish(spark, "attempt_work_by_outcome",
                   ops.attempt_work_by_outcome(read_table(spark, root, "task_usage"), read_table(spark, root, "task_events")),
                   sort_by=["priority", "outcome"])


def event_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.event_transition_counts(*(read_table(spark, root, name)
                                         for name in ("machine_events", "job_events", "task_events")))


def machine_load_at_evictions(spark: SparkSession, root: str) -> DataFrame:
    return ops.machine_load_at_evictions(machine_hourly_utilization(spark, root), read_table(spark, root, "task_events"))
