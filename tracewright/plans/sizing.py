"""Jobs over what tasks request, what machines have and what the tasks use."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import sizing as ops
from tracewright.plans.common import publish
from tracewright.sources import read_table

_REQUESTS = ["job_id", "task_index", "cpu_request", "memory_request"]


def machine_overcommitment_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns how long each machine's tasks together requested more than it had."""
    return publish(spark, "machine_overcommitment_report", ops.machine_overcommitment(
        read_table(spark, root, "task_events", [*_REQUESTS, "time", "event_type", "machine_id"]),
        read_table(spark, root, "machine_events")))


def request_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ops.request_usage_correlation(read_table(spark, root, "task_events", _REQUESTS),
                                         read_table(spark, root, "task_usage"))


def request_rightsizing_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the requests that each recurring program needs, against those it made."""
    return publish(spark, "request_rightsizing_report", ops.request_rightsizing(
        read_table(spark, root, "job_events", ["job_id", "logical_job_name"]), read_table(spark, root, "task_events", _REQUESTS),
        read_table(spark, root, "task_usage", ["job_id", "task_index", "cpu_rate", "canonical_memory"])))
