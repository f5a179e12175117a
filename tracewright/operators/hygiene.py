"""Data-quality views of the trace: shard counts, repeated and late rows, and
entities that appear in one table but not in another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, in_window


def shard_row_counts(tables: dict) -> DataFrame:
    """Row count per (table_name, shard) of the sharded tables.

    ``tables`` maps a table name to its DataFrame (each with a ``shard`` column).
    """
    parts = [df.groupBy("shard").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "shard", "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_log_dedup(task_events: DataFrame) -> DataFrame:
    """Each distinct row once, all columns unchanged; nulls compare equal to nulls."""
    return task_events.dropDuplicates()


def late_row_audit(tables: dict) -> DataFrame:
    """Per (table, shard): rows taking part and how many of them arrived late.

    A row is late when its time is earlier than the largest time already seen
    in a lower-numbered shard of the same table. Sentinel times take no part.
    ``tables`` maps a table name to a DataFrame with columns ``shard`` and ``t``.

    The per-shard maxima are a small table (one row per shard); the running
    maximum over earlier shards runs on it, and it is broadcast back to the
    rows, whose count is bounded by the number of source files.
    """
    rows = None
    for name, df in tables.items():
        part = df.where(in_window("t")).select(F.lit(name).alias("table_name"), "shard", "t")
        rows = part if rows is None else rows.unionByName(part)
    per_shard = rows.groupBy("table_name", "shard").agg(F.max("t").alias("shard_max"))
    earlier = (Window.partitionBy("table_name").orderBy("shard")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_shard.select("table_name", "shard",
                             F.max("shard_max").over(earlier).alias("prior_max"))
    return (rows.join(F.broadcast(prior), ["table_name", "shard"])
            .groupBy("table_name", "shard")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 count_where(F.col("t") < F.col("prior_max")).alias("late_rows")))


def job_task_consistency(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Jobs with task events but no job events, and jobs with job events but no tasks.

    Each side is reduced to its distinct job ids before the anti joins.
    """
    jobs = job_events.select("job_id").distinct()
    task_jobs = task_events.select("job_id").distinct()
    return (task_jobs.join(jobs, "job_id", "left_anti")
            .select(F.lit("tasks_without_job").alias("issue"), "job_id")
            .unionByName(jobs.join(task_jobs, "job_id", "left_anti")
                         .select(F.lit("job_without_tasks").alias("issue"), "job_id")))


def class_mismatch_tasks(task_events: DataFrame, job_events: DataFrame) -> DataFrame:
    """Tasks whose events carry a scheduling class their job never had in job events.

    Jobs without job events are left out.
    """
    job_classes = job_events.select("job_id", "scheduling_class").distinct()
    known_jobs = job_classes.select("job_id").distinct()
    tasks = task_events.select("job_id", "task_index", "scheduling_class").distinct()
    return (tasks.join(known_jobs, "job_id", "left_semi")
            .join(job_classes, ["job_id", "scheduling_class"], "left_anti")
            .select("job_id", "task_index", "scheduling_class"))
