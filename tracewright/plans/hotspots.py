"""Jobs that find where work goes wrong: stragglers, failing machines and noisy neighbours."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import hotspots as ops
from tracewright.plans.common import publish
from tracewright.sources import read_table

_TASK = ["job_id", "task_index", "time", "event_type"]


def job_straggler_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.job_stragglers(read_table(spark, root, "task_events", _TASK))


def machine_failure_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the failures on each machine against those that its jobs let expect."""
    return publish(spark, "machine_failure_hotspots",
                   ops.machine_failure_hotspots(read_table(spark, root, "task_events", [*_TASK, "machine_id"])))


def noisy_neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the jobs beside which other jobs' tasks are slow."""
    return publish(spark, "noisy_neighbour_report", ops.noisy_neighbours(read_table(spark, root, "task_usage")))
