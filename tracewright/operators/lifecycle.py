"""Task and job life cycles: how they end, how long they wait and run, how often
they are rescheduled, and how a job's tasks spread over machines.

All per-task work is partitioned by the task key (job_id, task_index), never by
job alone, so a job with many thousands of tasks spreads over many partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, in_window, pct, seconds
from tracewright.schema import EVICT, FAIL, LOST, SCHEDULE, SUBMIT

TASK = ["job_id", "task_index"]


def _final_outcome(events: DataFrame, keys, count_name: str) -> DataFrame:
    """Counts entities by the class and type of their final row, with each
    type's share within the class.

    The final row is the one with the largest time (sentinel 2^63-1 is largest);
    ties go to the larger event type, then the larger class.
    """
    last = F.max(F.struct("time", "event_type", "scheduling_class"))
    finals = events.groupBy(*keys).agg(last.alias("f")).select(
        F.col("f.scheduling_class").alias("scheduling_class"),
        F.col("f.event_type").alias("final_event_type"))
    counts = finals.groupBy("scheduling_class", "final_event_type").agg(
        F.count(F.lit(1)).alias(count_name))
    per_class = Window.partitionBy("scheduling_class")
    return counts.withColumn("share_pct", pct(count_name, F.sum(count_name).over(per_class)))


def task_final_outcome_by_class(task_events: DataFrame) -> DataFrame:
    """How tasks end, per scheduling class: tasks by the type of their last event."""
    return _final_outcome(task_events, TASK, "tasks")


def job_outcome_by_class(job_events: DataFrame) -> DataFrame:
    """How jobs end, per scheduling class: jobs by the type of their last job event."""
    return _final_outcome(job_events, ["job_id"], "jobs")


def _clean_events(task_events: DataFrame) -> DataFrame:
    """Distinct rows with a real time (no before/after sentinels), dealt out by task.

    What follows per task then needs no shuffle of its own.
    """
    return task_events.where(in_window("time")).repartition(*TASK).dropDuplicates()


def task_wait_time_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: how long SCHEDULE events waited since the task's latest SUBMIT.

    Each SCHEDULE row is paired with the latest SUBMIT row of the same task at
    or before it; unpaired SCHEDULE rows are left out. Times in seconds.
    """
    ev = (_clean_events(task_events)
          .where(F.col("event_type").isin(SUBMIT, SCHEDULE))
          .select(*TASK, "time", "event_type", "priority"))
    # SUBMIT (0) sorts before SCHEDULE (1) at the same time, so "at or before" holds.
    w = (Window.partitionBy(*TASK).orderBy("time", "event_type")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    submit_time = F.when(F.col("event_type") == SUBMIT, F.col("time"))
    paired = (ev.withColumn("submitted", F.last(submit_time, ignorenulls=True).over(w))
              .where((F.col("event_type") == SCHEDULE) & F.col("submitted").isNotNull())
              .withColumn("wait", seconds(F.col("time") - F.col("submitted"))))
    return paired.groupBy("priority").agg(
        F.count(F.lit(1)).alias("schedules"),
        F.avg("wait").alias("avg_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"))


def task_runtime_by_outcome(task_events: DataFrame) -> DataFrame:
    """Per kind of ending (evict, fail, finish, kill, lost): how long attempts ran.

    Each SCHEDULE row is paired with the task's earliest ending row (types 2-6)
    at or after it, ties going to the smaller type.
    """
    ev = (_clean_events(task_events)
          .where(F.col("event_type").between(SCHEDULE, LOST))
          .select(*TASK, "time", "event_type"))
    is_end = F.col("event_type") != SCHEDULE
    # Backwards in time the ending seen last is the next one; endings come before a SCHEDULE row at their time.
    w = (Window.partitionBy(*TASK).orderBy(F.desc("time"), is_end.desc(), F.desc("event_type"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ending = F.when(is_end, F.struct(F.col("time").alias("t"), F.col("event_type").alias("e")))
    paired = (ev.withColumn("end", F.last(ending, ignorenulls=True).over(w))
              .where(~is_end & F.col("end").isNotNull())
              .select(F.col("end.e").alias("event_type"),
                      seconds(F.col("end.t") - F.col("time")).alias("runtime")))
    return paired.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("runtime").alias("avg_runtime_seconds"),
        F.max("runtime").alias("max_runtime_seconds"))


def task_reschedule_counts(task_events: DataFrame) -> DataFrame:
    """Histogram of how many distinct SCHEDULE rows tasks had (0 for never scheduled).

    Only SCHEDULE rows need de-duplicating, so the wide shuffle covers that
    slice of the log; every task is found from a two-column distinct.
    """
    scheduled = (task_events.where(F.col("event_type") == SCHEDULE).dropDuplicates()
                 .groupBy(*TASK).agg(F.count(F.lit(1)).alias("schedules")))
    tasks = task_events.select(*TASK).distinct()
    per_task = (tasks.join(scheduled, TASK, "left")
                .select(F.coalesce(F.col("schedules"), F.lit(0)).alias("schedules")))
    return per_task.groupBy("schedules").agg(F.count(F.lit(1)).alias("tasks"))


def task_resubmission_chains(task_events: DataFrame) -> DataFrame:
    """Per task: attempts (SCHEDULE rows) and the longest chain of attempts where each
    was ended by an eviction or failure and followed by the next attempt.

    Attempt a leads to the next attempt b when an EVICT or FAIL row of the task
    lies in [time of a, time of b]. Counting such rows with two running
    counts over time (at or before b, strictly before a) tests each link
    without pairing rows; the longest chain is then the longest run of links.
    """
    ev = (_clean_events(task_events)
          .where(F.col("event_type").isin(SCHEDULE, EVICT, FAIL))
          .select(*TASK, "time", "event_type"))
    is_break = F.col("event_type").isin(EVICT, FAIL).cast("int")
    by_time = Window.partitionBy(*TASK).orderBy("time")
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_time.rangeBetween(Window.unboundedPreceding, -1)
    counted = (ev.withColumn("breaks_upto", F.sum(is_break).over(upto))
               .withColumn("breaks_before", F.coalesce(F.sum(is_break).over(before), F.lit(0)))
               .where(F.col("event_type") == SCHEDULE))
    attempts = Window.partitionBy(*TASK).orderBy("time", "breaks_before")
    linked = (counted
              .withColumn("next_upto", F.lead("breaks_upto").over(attempts))
              .withColumn("link", (F.col("next_upto") - F.col("breaks_before") > 0).cast("int")))
    # Gaps and islands: a new island starts after every attempt that does not link on.
    islands = linked.withColumn(
        "island", F.sum(1 - F.coalesce(F.col("link"), F.lit(0))).over(
            attempts.rowsBetween(Window.unboundedPreceding, -1)))
    runs = (islands.groupBy(*TASK, F.coalesce("island", F.lit(0)).alias("island"))
            .agg(F.count(F.lit(1)).alias("chain")))
    return runs.groupBy(*TASK).agg(F.sum("chain").alias("attempts"),
                                   F.max("chain").alias("longest_chain"))


def task_colocation_per_job(task_events: DataFrame) -> DataFrame:
    """Per job: distinct tasks and machines, the most tasks on one machine, and tasks
    that shared a machine with another task of the same job at any time.

    Placements are (job, task, machine) triples, counted per (job, machine), then per task and
    per job, so a huge job spreads over its machines and tasks. The first placement on each
    machine stands for the machine.
    """
    pair = Window.partitionBy("job_id", "machine_id")
    placed = (task_events.where(F.col("machine_id").isNotNull())
              .select("job_id", "task_index", "machine_id").distinct()
              .withColumn("n", F.count(F.lit(1)).over(pair))
              .withColumn("first", (F.row_number().over(pair.orderBy("task_index")) == 1).cast("bigint")))
    return (placed.groupBy(*TASK)
            .agg(F.max("n").alias("n"), F.sum("first").alias("machines"))
            .groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("tasks"), F.sum("machines").alias("machines"),
                 F.max("n").alias("max_tasks_per_machine"),
                 count_where(F.col("n") > 1).alias("colocated_tasks")))
