"""Time-weighted views of machines: when they were up, what capacity was online
hour by hour, how long each capacity lasted, and how busy each machine was.

Machine state follows its ADD (up) and REMOVE (down) rows; UPDATE rows change
capacity only. Everything is computed from each machine's own ordered rows
(windows partitioned by machine) or from per-hour deltas, so no step pairs
machines with hours or rows with rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import pct, seconds, sum_or_zero
from tracewright.schema import (HOUR, HOURS_IN_WINDOW, MACHINE_ADD, MACHINE_REMOVE, SCHEDULE, SUBMIT,
                                TIME_AFTER, WINDOW_END, WINDOW_START)


def machine_downtime_share(machine_events: DataFrame) -> DataFrame:
    """Per machine: seconds up and down within the trace window, and the down share.

    Rows at the "after" sentinel are ignored; earlier times act at the window
    start. A machine's rows are walked by (time, event_type): ADD makes it up,
    REMOVE down, UPDATE keeps the state; before its first ADD or REMOVE it is
    neither. Each row's state lasts until the machine's next row (or the
    window end). ``downtime_pct`` is null when the machine was never up or down.
    """
    t = F.least(F.greatest(F.col("time"), F.lit(WINDOW_START)), F.lit(WINDOW_END))
    rows = (machine_events.where(F.col("time") != TIME_AFTER)
            .select("machine_id", t.alias("t"), "event_type"))
    order = Window.partitionBy("machine_id").orderBy("t", "event_type")
    state = F.last(F.when(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE),
                          F.col("event_type")), ignorenulls=True)
    spans = (rows
             .withColumn("state", state.over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("until", F.coalesce(F.lead("t").over(order), F.lit(WINDOW_END)))
             .withColumn("d", seconds(F.col("until") - F.col("t"))))
    per_machine = spans.groupBy("machine_id").agg(
        sum_or_zero(F.when(F.col("state") == MACHINE_ADD, F.col("d"))).alias("up_seconds"),
        sum_or_zero(F.when(F.col("state") == MACHINE_REMOVE, F.col("d"))).alias("down_seconds"))
    return per_machine.withColumn(
        "downtime_pct", pct("down_seconds", F.col("up_seconds") + F.col("down_seconds")))


def _running_machine_state(machine_events: DataFrame) -> DataFrame:
    """Per machine and distinct event time: the state in force from that time on.

    ``up`` (true/false/null), ``cpu`` and ``memory`` (latest non-null values,
    ties to the larger value) and ``until`` (the machine's next event time,
    null for the last). Rows at the "after" sentinel are ignored.
    """
    ar = F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE)
    at_time = (machine_events.where(F.col("time") != TIME_AFTER)
               .groupBy("machine_id", "time")
               .agg(F.max(F.when(ar, F.struct("time", "event_type"))).alias("ar"),
                    F.max(F.when(F.col("cpu_capacity").isNotNull(),
                                 F.struct("time", "cpu_capacity"))).alias("cpu"),
                    F.max(F.when(F.col("memory_capacity").isNotNull(),
                                 F.struct("time", "memory_capacity"))).alias("mem")))
    order = Window.partitionBy("machine_id").orderBy("time")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return at_time.select(
        "machine_id", "time",
        F.lead("time").over(order).alias("until"),
        (F.max("ar").over(upto).getField("event_type") == MACHINE_ADD).alias("up"),
        F.max("cpu").over(upto).getField("cpu_capacity").alias("cpu"),
        F.max("mem").over(upto).getField("memory_capacity").alias("memory"))


def _first_hour_at_or_after(t):
    """Index of the first hourly instant (window start + h hours) at or after ``t``."""
    return F.greatest(F.ceil((t - F.lit(WINDOW_START)) / F.lit(HOUR)), F.lit(0)).cast("int")


def cluster_capacity_timeline(machine_events: DataFrame, hours: DataFrame) -> DataFrame:
    """Per hourly instant of the window: machines up and their CPU and memory capacity.

    ``hours`` is a one-column DataFrame ``hour`` holding 0..695 (see
    :func:`window_hours`). Each span of constant machine state adds its
    machine at the first hour it covers and takes it away after the last, so
    the hourly figures are running sums of small per-hour deltas.
    """
    spans = _running_machine_state(machine_events).where(F.col("up"))
    first = _first_hour_at_or_after(F.col("time"))
    # greatest() skips nulls, so the open end of a machine's last span is mapped explicitly.
    after_last = (F.when(F.col("until").isNull(), F.lit(HOURS_IN_WINDOW))
                  .otherwise(_first_hour_at_or_after(F.col("until"))))
    cpu = F.coalesce(F.col("cpu"), F.lit(0.0))
    mem = F.coalesce(F.col("memory"), F.lit(0.0))
    deltas = (spans.where(first < after_last)
              .select(F.explode(F.array(
                  F.struct(first.alias("hour"), F.lit(1).alias("n"), cpu.alias("c"),
                           mem.alias("m")),
                  F.struct(after_last.alias("hour"), F.lit(-1).alias("n"), (-cpu).alias("c"),
                           (-mem).alias("m")))).alias("d"))
              .select("d.*")
              .where(F.col("hour") < HOURS_IN_WINDOW)
              .groupBy("hour").agg(F.sum("n").alias("n"), F.sum("c").alias("c"),
                                   F.sum("m").alias("m")))
    # At most one row per hour of the window: the running sum runs in one small partition.
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.join(deltas, "hour", "left")
            .select("hour",
                    F.coalesce(F.sum("n").over(running), F.lit(0)).cast("bigint")
                    .alias("machines_up"),
                    F.coalesce(F.sum("c").over(running), F.lit(0.0)).alias("cpu_capacity_up"),
                    F.coalesce(F.sum("m").over(running), F.lit(0.0))
                    .alias("memory_capacity_up")))


def cluster_allocation_timeline(states: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per hourly instant: tasks running and pending, and the running ones' requests against the capacity up.

    ``states`` has each task's state from ``time`` to ``until`` (null: for good) and its requests, ``capacity`` the result
    of :func:`cluster_capacity_timeline`. A state adds to the first hour that it covers and takes away after the last.
    """
    first = _first_hour_at_or_after(F.col("time"))
    after_last = (F.when(F.col("until").isNull(), F.lit(HOURS_IN_WINDOW))
                  .otherwise(_first_hour_at_or_after(F.col("until"))))
    running = (F.col("event_type") == SCHEDULE).cast("int")
    weights = {"running": running, "pending": 1 - running, "cpu": running * F.col("cpu"), "memory": running * F.col("memory")}
    deltas = (states.where(F.col("event_type").isin(SUBMIT, SCHEDULE) & (first < after_last))
              .select(F.explode(F.array(*[
                  F.struct(hour.alias("hour"), *[(sign * weight).alias(name) for name, weight in weights.items()])
                  for hour, sign in ((first, 1), (after_last, -1))])).alias("d"))
              .select("d.*").groupBy("hour").agg(*[F.sum(name).alias(name) for name in weights]))
    # At most one row per hour of the window: the running sum runs in one small partition.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    summed = capacity.join(deltas, "hour", "left").select(
        "hour", "cpu_capacity_up", "memory_capacity_up",
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in weights])
    # Sums that end at no task at all end at nothing.
    requested = {name: F.when(F.col("running") > 0, F.col(name)).otherwise(F.lit(0.0)) for name in ("cpu", "memory")}
    return summed.select(
        "hour", F.col("running").cast("bigint").alias("running_tasks"), F.col("pending").cast("bigint").alias("pending_tasks"),
        *[value.alias(f"{name}_requested") for name, value in requested.items()],
        *[pct(value, f"{name}_capacity_up").alias(f"{name}_allocated_pct")
          for name, value in requested.items()])


def window_hours(spark) -> DataFrame:
    """The hours 0..695 of the trace window as a one-column ``hour`` DataFrame."""
    return spark.range(HOURS_IN_WINDOW).select(F.col("id").cast("int").alias("hour"))


def machine_capacity_history(machine_events: DataFrame) -> DataFrame:
    """Per machine, the periods during which its (CPU, memory) capacity stayed the same.

    Rows with a known CPU and a real time, exact repeats once, ordered by
    (time, event_type, cpu, memory with null first). A new period starts at
    every row whose pair differs (null memory equal to null) from the row
    before; ``valid_to`` is the next period's start, null for the last.
    """
    rows = (machine_events
            .where(F.col("cpu_capacity").isNotNull() & (F.col("time") != TIME_AFTER))
            .dropDuplicates()
            .select("machine_id", "time", "event_type", "cpu_capacity", "memory_capacity"))
    order = Window.partitionBy("machine_id").orderBy(
        "time", "event_type", "cpu_capacity", F.col("memory_capacity").asc_nulls_first())
    prev_cpu = F.lag("cpu_capacity").over(order)
    prev_mem = F.lag("memory_capacity").over(order)
    changed = ~(prev_cpu.eqNullSafe(F.col("cpu_capacity"))
                & prev_mem.eqNullSafe(F.col("memory_capacity")))
    starts = (rows.withColumn("starts", changed)
              .where("starts")
              .select("machine_id", F.col("time").alias("valid_from"),
                      "event_type", "cpu_capacity", "memory_capacity"))
    period_order = Window.partitionBy("machine_id").orderBy(
        "valid_from", "event_type", "cpu_capacity", F.col("memory_capacity").asc_nulls_first())
    return starts.select("machine_id", "valid_from",
                         F.lead("valid_from").over(period_order).alias("valid_to"),
                         "cpu_capacity", "memory_capacity")


def machine_hourly_utilization(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine and hour: time-weighted CPU used by its tasks and its share of capacity.

    Distinct usage rows with a known CPU rate add ``cpu_rate`` times their
    overlap (seconds) with each hour they touch; a usage window is at most a
    few minutes, so a row touches one or two hours. Capacity is the machine's
    latest known CPU capacity at or before the hour start (ties to the larger
    value), looked up by an equi-join on machine plus a range condition
    against that machine's few capacity changes.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    first_h = F.floor((start - F.lit(WINDOW_START)) / F.lit(HOUR)).cast("int")
    last_h = F.floor((end - F.lit(WINDOW_START) - F.lit(1)) / F.lit(HOUR)).cast("int")
    lo = F.greatest(first_h, F.lit(0))
    hi = F.least(last_h, F.lit(HOURS_IN_WINDOW - 1))
    rows = (task_usage.where(F.col("cpu_rate").isNotNull()).repartition("machine_id").dropDuplicates()
            .where((end > start) & (lo <= hi))
            .select("machine_id", "start_time", "end_time", "cpu_rate",
                    F.explode(F.sequence(lo, hi)).alias("hour")))
    h0 = F.lit(WINDOW_START) + F.col("hour").cast("long") * F.lit(HOUR)
    overlap = F.least(end, h0 + F.lit(HOUR)) - F.greatest(start, h0)
    used = (rows.where(overlap > 0)
            .groupBy("machine_id", "hour")
            .agg((F.sum(F.col("cpu_rate") * seconds(overlap)) / F.lit(3600.0)).alias("cpu_used")))
    caps = (machine_events.where(F.col("cpu_capacity").isNotNull())
            .groupBy("machine_id", "time").agg(F.max("cpu_capacity").alias("capacity")))
    order = Window.partitionBy("machine_id").orderBy("time")
    caps = caps.withColumn("until", F.lead("time").over(order))
    hour_start = F.lit(WINDOW_START) + used["hour"].cast("long") * F.lit(HOUR)
    cond = ((used["machine_id"] == caps["machine_id"]) & (caps["time"] <= hour_start)
            & (caps["until"].isNull() | (caps["until"] > hour_start)))
    return (used.join(caps, cond, "left")
            .select(used["machine_id"], "hour", "cpu_used", "capacity",
                    pct("cpu_used", F.when(F.col("capacity") != 0, F.col("capacity")))
                    .alias("utilization_pct")))
