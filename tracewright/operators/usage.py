"""Resource usage of tasks, and what failed tasks consumed.

Usage rows hold per-window means. "Totals" are plain sums of those means, as
in the original study; "seconds" weight each mean by its window length.
Every analysis aggregates usage per task before it meets task events, so the
join sees one row per task rather than one per measurement window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions import in_window, pct, seconds, sum_or_zero
from tracewright.schema import FAILURE_EVENTS

TASK = ["job_id", "task_index"]


def task_usage_totals(task_usage: DataFrame) -> DataFrame:
    """Per task: sums of mean CPU rate and mean canonical memory over its usage rows.

    Nulls are skipped; a task whose values are all null gets 0.
    """
    return task_usage.groupBy(*TASK).agg(
        sum_or_zero("cpu_rate").alias("cpu_total"),
        sum_or_zero("canonical_memory").alias("memory_total"))


def failed_tasks(task_events: DataFrame) -> DataFrame:
    """Distinct (task, failure type) pairs: FAIL, KILL or LOST. EVICT is not a failure."""
    return (task_events.where(F.col("event_type").isin(*FAILURE_EVENTS))
            .select(*TASK, "event_type").distinct())


def failed_task_usage_rows(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Usage totals of every failed task, once per failure type it had."""
    return (task_usage_totals(task_usage).join(failed_tasks(task_events), TASK)
            .select(*TASK, "event_type", "cpu_total", "memory_total"))


def failed_task_resource_loss(task_usage: DataFrame, task_events: DataFrame,
                              as_coded: bool = False) -> DataFrame:
    """Total CPU and memory usage recorded by failed, killed or lost tasks, as one row.

    Each failed task counts once. With ``as_coded=True`` a task counts once per
    distinct failure type it had, which is what the published figures summed.
    Usage after the failure is included; nothing is weighted by time.
    The per-task usage totals and per-task failure counts are both keyed by
    task, so the join needs no further shuffle of either side.
    """
    # Distinct failure types per task as a sum of per-type flags: one aggregation
    # and one shuffle, where a distinct count would need two.
    et = F.col("event_type")
    kinds = sum(F.max((et == code).cast("int")) for code in FAILURE_EVENTS)
    failures = (task_events.where(et.isin(*FAILURE_EVENTS))
                .groupBy(*TASK).agg(kinds.alias("k")))
    weight = F.col("k") if as_coded else F.lit(1)
    return (task_usage_totals(task_usage).join(failures, TASK)
            .agg(sum_or_zero(weight * F.col("cpu_total")).alias("cpu_lost"),
                 sum_or_zero(weight * F.col("memory_total")).alias("memory_lost")))


def _window_seconds():
    return seconds(F.col("end_time") - F.col("start_time"))


def time_weighted_task_usage(task_usage: DataFrame) -> DataFrame:
    """Per task: resource-seconds consumed, each window's mean weighted by its length.

    Exact repeated rows are one measurement and count once. Null rates add
    nothing, but their windows still count as observed time.
    """
    d = _window_seconds()
    # Dealt out by task first, so that repeats and sums need no shuffle of their own.
    return (task_usage.repartition(*TASK).dropDuplicates()
            .groupBy(*TASK)
            .agg(F.count(F.lit(1)).alias("windows"),
                 sum_or_zero(d).alias("observed_seconds"),
                 sum_or_zero(F.col("cpu_rate") * d).alias("cpu_seconds"),
                 sum_or_zero(F.col("canonical_memory") * d).alias("memory_seconds")))


def failed_task_cpu_seconds(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per failure type: tasks with usage and their time-weighted CPU and memory.

    A task with two failure types counts in both rows.
    """
    per_task = time_weighted_task_usage(task_usage)
    return (per_task.join(failed_tasks(task_events), TASK)
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("tasks"),
                 sum_or_zero("cpu_seconds").alias("cpu_seconds"),
                 sum_or_zero("memory_seconds").alias("memory_seconds")))


def usage_after_failure(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per failed task: usage it kept reporting from its first failure, kill or loss on.

    ``first_failure_time, rows_after, cpu_after``; tasks without later usage
    are absent.
    """
    first = (task_events
             .where(F.col("event_type").isin(*FAILURE_EVENTS) & in_window("time"))
             .groupBy(*TASK).agg(F.min("time").alias("first_failure_time")))
    return (task_usage.select(*TASK, "start_time", "cpu_rate")
            .join(first, TASK)
            .where(F.col("start_time") >= F.col("first_failure_time"))
            .groupBy(*TASK, "first_failure_time")
            .agg(F.count(F.lit(1)).alias("rows_after"),
                 sum_or_zero("cpu_rate").alias("cpu_after")))


def request_vs_usage_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per scheduling class: mean requested against mean used CPU and memory per task.

    A task's request is its largest non-null request, its use the mean of its
    non-null usage means; only tasks with all four known take part, and a
    task in two classes counts in both.
    """
    requests = (task_events.groupBy(*TASK)
                .agg(F.max("cpu_request").alias("cpu_req"), F.max("memory_request").alias("mem_req"),
                     F.collect_set("scheduling_class").alias("classes")))
    used = (task_usage.groupBy(*TASK)
            .agg(F.avg("cpu_rate").alias("cpu_used"),
                 F.avg("canonical_memory").alias("mem_used")))
    qualifying = (requests.join(used, TASK)
                  .where(F.col("cpu_req").isNotNull() & F.col("mem_req").isNotNull()
                         & F.col("cpu_used").isNotNull() & F.col("mem_used").isNotNull()))
    return (qualifying.withColumn("scheduling_class", F.explode("classes"))
            .groupBy("scheduling_class")
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.avg("cpu_req").alias("avg_cpu_request"),
                 F.avg("cpu_used").alias("avg_cpu_used"),
                 F.avg("mem_req").alias("avg_memory_request"),
                 F.avg("mem_used").alias("avg_memory_used")))


def user_usage_share(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per user: tasks with usage, their summed CPU rate and its share of all users' CPU.

    A task belongs to every user seen on its events (null is a user). Usage is
    summed per task first, so the fan-out to users multiplies tasks, not rows.
    """
    users = task_events.select(*TASK, "user_name").distinct()
    per_task = task_usage.groupBy(*TASK).agg(sum_or_zero("cpu_rate").alias("cpu_total"))
    per_user = (users.join(per_task, TASK)
                .groupBy("user_name")
                .agg(F.count(F.lit(1)).alias("tasks"),
                     sum_or_zero("cpu_total").alias("cpu_total")))
    # Users can be many, so the grand total is a scalar subquery rather than
    # a window that would gather every user row into one partition.
    grand_total = per_user.agg(F.sum("cpu_total")).scalar()
    return per_user.withColumn("share_pct", pct("cpu_total", grand_total))


def task_usage_without_events(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Tasks that report usage but have no task events, with how much they report."""
    per_task = task_usage.groupBy(*TASK).agg(F.count(F.lit(1)).alias("usage_rows"),
                                            sum_or_zero("cpu_rate").alias("cpu_total"))
    known = task_events.select(*TASK).distinct()
    return per_task.join(known, TASK, "left_anti")
