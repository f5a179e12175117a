"""Tasks that a machine loses: to evictions, to its own removal, and after how long.

State is followed in the order of events, with running windows per machine or per task. Instants and
the intervals that hold them are matched by a sweep over both, never by pairing all of a machine's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, in_window, pct, seconds
from tracewright.schema import EVICT, LOST, MACHINE_REMOVE, SCHEDULE, TIME_AFTER, WINDOW_END

TASK = ["job_id", "task_index"]
MINUTE = 60_000_000


def eviction_successor_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: whether evicted tasks made room for more important ones.

    An eviction's successor is the first other task scheduled on the machine at or after it, at equal
    times the one of the highest priority. The evicted task may come back first, so each machine's
    schedules also carry the next schedule of a different task. Repeated rows count once.
    """
    rows = (task_events.where(F.col("machine_id").isNotNull() & in_window("time")
                              & F.col("event_type").isin(SCHEDULE, EVICT))
            .select("machine_id", "time", "event_type", "priority", *TASK).distinct())
    is_eviction = F.col("event_type") == EVICT
    task = F.struct(*TASK)
    # Backwards in time, so that the row seen last is the next one; schedules first, since they may be simultaneous.
    order = Window.partitionBy("machine_id").orderBy(F.desc("time"), is_eviction, "priority", *TASK)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    schedule = F.when(~is_eviction, F.struct(task.alias("task"), "priority", "time"))
    found = (rows.withColumn("next", F.last(schedule, ignorenulls=True).over(before))
             .withColumn("change", F.when(~is_eviction & (F.col("next.task") != task), F.col("next")))
             .withColumn("other", F.last("change", ignorenulls=True).over(upto))
             .where(is_eviction)
             .select("priority", "time", F.when(F.col("next.task") != task, F.col("next"))
                     .otherwise(F.col("other")).alias("successor")))
    after = F.col("successor.priority")
    return (found.groupBy("priority").agg(
        F.count(F.lit(1)).alias("evictions"),
        count_where(after > F.col("priority")).alias("higher_priority"),
        count_where(after == F.col("priority")).alias("same_priority"),
        count_where(after < F.col("priority")).alias("lower_priority"),
        count_where(after.isNull()).alias("no_successor"),
        F.avg(seconds(F.col("successor.time") - F.col("time"))).alias("avg_gap_seconds"))
        .select("priority", "evictions", "higher_priority", "same_priority", "lower_priority", "no_successor",
                pct("higher_priority", F.col("evictions") - F.col("no_successor")).alias("higher_pct"),
                "avg_gap_seconds"))


def task_states(task_events: DataFrame, first_type: int) -> DataFrame:
    """Each task's state from one of its event times to the next, with the task's largest requests.

    Rows with event types from ``first_type`` to LOST set the state; at equal times the larger type counts,
    then the larger machine. ``until`` is null for the last state, ``last_schedule`` the task's latest start.
    """
    sets_state = F.col("event_type").between(first_type, LOST) & (F.col("time") != TIME_AFTER)
    per_time = (task_events.repartition(*TASK).groupBy(*TASK, "time").agg(
        F.max(F.when(sets_state, F.struct("event_type", "machine_id"))).alias("state"),
        F.max(F.when(sets_state & (F.col("event_type") == SCHEDULE), F.col("time"))).alias("scheduled"),
        F.max("cpu_request").alias("cpu"), F.max("memory_request").alias("memory")))
    task = Window.partitionBy(*TASK)
    requests = per_time.select(
        *TASK, "time", "state", F.max("scheduled").over(task).alias("last_schedule"),
        *(F.coalesce(F.max(c).over(task), F.lit(0.0)).alias(c) for c in ("cpu", "memory")))
    return requests.where("state is not null").select(
        *TASK, "time", F.lead("time").over(task.orderBy("time")).alias("until"), "state.event_type",
        "state.machine_id", "last_schedule", "cpu", "memory")


def machine_removal_interrupted_tasks(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per machine removal: the tasks then running there, their requests, and how many were scheduled again.

    A task that ends at the very time of the removal is interrupted, one scheduled at that time isn't.
    """
    removals = (machine_events.where((F.col("event_type") == MACHINE_REMOVE) & in_window("time"))
                .select("machine_id", F.col("time").alias("removal_time")).distinct())
    running = (task_states(task_events, SCHEDULE)
               .where((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()))
    # Backwards in time, each start sees the machine's next removal; few tasks are still running by then.
    order = (Window.partitionBy("machine_id").orderBy(F.desc("time"), F.col("removal_time").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    swept = (running.unionByName(removals.withColumn("time", F.col("removal_time")), allowMissingColumns=True)
             .withColumn("next_removal", F.last("removal_time", ignorenulls=True).over(order)))
    ends = F.coalesce("until", F.lit(TIME_AFTER))
    interrupted = (swept.where(F.col("removal_time").isNull() & (F.col("next_removal") <= ends))
                   .drop("removal_time").join(removals, "machine_id")
                   .where((F.col("removal_time") > F.col("time")) & (F.col("removal_time") <= ends))
                   .groupBy("machine_id", "removal_time")
                   .agg(F.count(F.lit(1)).alias("tasks"), F.sum("cpu").alias("cpu"), F.sum("memory").alias("memory"),
                        count_where(F.col("last_schedule") > F.col("removal_time")).alias("again")))
    return removals.join(interrupted, ["machine_id", "removal_time"], "left").select(
        "machine_id", "removal_time", F.coalesce("tasks", F.lit(0)).alias("interrupted_tasks"),
        F.coalesce("cpu", F.lit(0.0)).alias("cpu_requested"), F.coalesce("memory", F.lit(0.0)).alias("memory_requested"),
        F.coalesce("again", F.lit(0)).alias("rescheduled_tasks"))


def task_survival_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority and minute at which attempts were evicted: the chance to run longer than that.

    Attempts that end otherwise, or still run when the window ends, leave the group at risk at their length
    without counting as evicted, as in the Kaplan-Meier estimate. Repeated rows count once.
    """
    rows = (task_events.where((F.col("time") > 0) & (F.col("time") < WINDOW_END) & F.col("event_type").between(SCHEDULE, LOST))
            .repartition(*TASK).groupBy(*TASK, "time", "event_type").agg(F.max("priority").alias("priority")))
    is_end = F.col("event_type") != SCHEDULE
    # Backwards in time, a start comes before endings at its own time, and small types are seen last.
    order = (Window.partitionBy(*TASK).orderBy(F.desc("time"), is_end, F.desc("event_type"))
             .rowsBetween(Window.unboundedPreceding, 0))
    end = F.last(F.when(is_end, F.struct("time", "event_type")), ignorenulls=True).over(order)
    length = F.floor((F.coalesce("end.time", F.lit(WINDOW_END)) - F.col("time")) / F.lit(MINUTE))
    # At most one row a minute of the window and priority is left for the running figures.
    lengths = (rows.withColumn("end", end).where(~is_end)
               .groupBy("priority", length.alias("minutes"))
               .agg(F.count(F.lit(1)).alias("attempts"), count_where(F.col("end.event_type") == EVICT).alias("evictions")))
    by_length = Window.partitionBy("priority").orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("attempts").over(by_length)).where("evictions > 0")
    shorter = Window.partitionBy("priority").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("priority", "minutes", "at_risk", "evictions",
                          (F.lit(100) * F.product(1 - F.col("evictions") / F.col("at_risk")).over(shorter)).alias("survival_pct"))
