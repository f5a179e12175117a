"""Jobs over task usage: totals, time-weighted use and what failed tasks consumed."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import usage as ops
from tracewright.plans.common import publish
from tracewright.sources import read_table


def _tu(spark, root):
    return read_table(spark, root, "task_usage")


def _te(spark, root):
    return read_table(spark, root, "task_events")


def task_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_usage_totals(_tu(spark, root))


def failed_tasks(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_tasks(_te(spark, root))


def failed_task_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_task_usage_rows(_tu(spark, root), _te(spark, root))


def failed_task_resource_loss(spark: SparkSession, root: str) -> DataFrame:
    """Reads every usage and task-event shard and writes the one-row failed-task usage report."""
    return publish(spark, "failed_task_resource_loss",
                   ops.failed_task_resource_loss(_tu(spark, root), _te(spark, root)))


def failed_task_resource_loss_as_coded(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_task_resource_loss(_tu(spark, root), _te(spark, root), as_coded=True)


def time_weighted_task_usage(spark: SparkSession, root: str) -> DataFrame:
    return ops.time_weighted_task_usage(_tu(spark, root))


def failed_task_cpu_seconds(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_task_cpu_seconds(_tu(spark, root), _te(spark, root))


def usage_after_failure(spark: SparkSession, root: str) -> DataFrame:
    return ops.usage_after_failure(_tu(spark, root), _te(spark, root))


def request_vs_usage_by_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.request_vs_usage_by_class(_te(spark, root), _tu(spark, root))


def user_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_usage_share(_te(spark, root), _tu(spark, root))


def task_usage_without_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.task_usage_without_events(_tu(spark, root), _te(spark, root))
