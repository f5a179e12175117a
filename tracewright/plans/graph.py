"""Jobs over the machine graph."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.operators import graph as ops
from tracewright.sources import read_table


def job_machine_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of machines linked by shared jobs."""
    return ops.connected_machine_components(
        read_table(spark, root, "task_events", ["job_id", "machine_id"]))
