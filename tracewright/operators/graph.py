"""Graph views of the trace: machines linked by the jobs they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.operators.components import connected_components
from tracewright.sources.stored import store


def connected_machine_components(task_events: DataFrame) -> DataFrame:
    """``machine_id, component_id, component_size`` for every machine that ran a task.

    Two machines connect if one job placed tasks on both; ``component_id`` is the
    smallest machine id of the component. Each job links its machines to the smallest
    of them, so a job on thousands of machines adds as many links and no pairs.
    """
    placed = store(task_events.where("machine_id is not null").select("job_id", "machine_id").distinct())
    first = placed.groupBy("job_id").agg(F.min("machine_id").alias("first"))
    components = connected_components(placed.join(first, "job_id"), "machine_id", "first")
    labels = (placed.select("machine_id").distinct()
              .join(components.withColumnRenamed("node", "machine_id"), "machine_id", "left")
              .select("machine_id", F.coalesce("component", "machine_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("machine_id", "component_id", "component_size")
