"""Loading newly downloaded shards next to the trace tables, and what they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators import machines, scheduling, usage
from tracewright.plans.common import publish, run_dest
from tracewright.plans.ingest import load_shards
from tracewright.sources import read_table

TABLES = ("machine_events", "job_events", "task_events", "task_usage")


def headline_figures(machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame,
                     task_usage: DataFrame) -> DataFrame:
    """``report, group_value, value``: one figure of each headline report, per group of that report."""
    figures = [
        (scheduling.eviction_rate_by_priority(task_events), "eviction_rate_by_priority", "priority", "eviction_pct"),
        (scheduling.kill_evict_event_rate(task_events), "kill_evict_event_rate", "scheduling_class", "rate_pct"),
        (scheduling.task_class_distribution(task_events), "task_class_distribution", "scheduling_class", "share_pct"),
        (scheduling.job_class_distribution(job_events), "job_class_distribution", "scheduling_class", "share_pct"),
        (machines.cpu_loss_all_removals(machine_events), "cpu_loss_all_removals", None, "loss_pct"),
        (usage.failed_task_resource_loss(task_usage, task_events), "failed_task_resource_loss", None, "cpu_lost"),
    ]
    rows = [report.select(F.lit(name).alias("report"), (F.col(key) if key else F.lit(None)).cast("int").alias("group_value"),
                          F.col(value).cast("double").alias("value")) for report, name, key, value in figures]
    whole = rows[0]
    for row in rows[1:]:
        whole = whole.unionByName(row)
    return whole


def add_shards(spark: SparkSession, root: str, lines: DataFrame) -> str:
    """Loads raw ``lines`` as typed tables beside those in ``root``, and returns the root of both together.

    Every job takes that root and so sees the extended trace. The lines go to a new folder for each run, and the tables
    in ``root`` stay as they are, so running again adds no line twice.
    """
    loaded = run_dest(spark, "refresh")
    load_shards(lines, loaded)
    return f"{root},{loaded}"


def trace_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Adds the raw ``shard_lines`` in ``root`` to its tables and reports the headline figures before and after."""
    extended = add_shards(spark, root, read_table(spark, root, "shard_lines"))
    before, after = ({name: read_table(spark, folder, name) for name in TABLES} for folder in (root, extended))
    keys = ["report", "group_value"]
    report = (headline_figures(**before).withColumn("state", F.lit("before"))
              .unionByName(headline_figures(**after).withColumn("state", F.lit("after")))
              .groupBy(*keys).agg(*[F.max(F.when(F.col("state") == state, F.col("value"))).alias(f"value_{state}")
                                    for state in ("before", "after")]))
    return publish(spark, "trace_refresh_report", report, sort_by=keys)
