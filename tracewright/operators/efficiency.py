"""How well the cluster's capacity is used: capacity lost while machines were down,
work thrown away with failed attempts, requests against use, and job run times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, event_hour, in_window, pct, seconds, sum_or_zero
from tracewright.operators.quantiles import exact_percentiles
from tracewright.schema import (DAY, EVICT, HOUR, LOST, MACHINE_ADD, MACHINE_REMOVE, SCHEDULE, SUBMIT,
                                TIME_AFTER, TIME_BEFORE, WINDOW_END, WINDOW_START)
from tracewright.sources.stored import store

TASK = ["job_id", "task_index"]


def machine_removal_downtime_loss(machine_events: DataFrame) -> DataFrame:
    """Capacity-hours lost while machines were down, per cause.

    A down period that an ADD ends is maintenance, one still open at the end of the window is a
    failure. A machine counts with its first known capacity, and with none if that is never known.
    """
    rows = machine_events.where(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE) & (F.col("time") < WINDOW_END))
    order = Window.partitionBy("machine_id").orderBy("time", "event_type")

    def first_known(value):
        known = F.min(F.when(F.col(value).isNotNull(), F.struct("time", "event_type", value)))
        return F.coalesce(known[value], F.lit(0.0)).alias(value)
    capacity = rows.groupBy("machine_id").agg(first_known("cpu_capacity"), first_known("memory_capacity"))
    start = F.greatest(F.col("time"), F.lit(WINDOW_START))
    # Repeated states change nothing, so only the rows that switch a machine on or off begin a period.
    switches = (rows.select("machine_id", "time", "event_type").distinct()
                .withColumn("before", F.lag("event_type").over(order))
                .where("before is null or before <> event_type"))
    next_type = F.lead("event_type").over(order)
    periods = switches.select(
        "machine_id", "event_type", next_type.isNull().alias("open"),
        ((F.coalesce(F.lead(start).over(order), F.lit(WINDOW_END)) - start) / F.lit(HOUR)).alias("hours"))
    down = F.col("event_type") == MACHINE_REMOVE
    joined = periods.join(capacity, "machine_id")
    sums = joined.groupBy((down & ~F.col("open")).alias("maintenance"), (down & F.col("open")).alias("failure")).agg(
        count_where(F.col("hours") > 0).alias("down_periods"),
        *[sum_or_zero(F.col("hours") * F.col(f"{c}_capacity")).alias(c) for c in ("cpu", "memory")])

    def cause(name):
        own = F.col(name)
        return sums.agg(
            F.lit(name).alias("cause"),
            F.coalesce(F.sum(F.when(own, F.col("down_periods"))), F.lit(0)).cast("bigint").alias("down_periods"),
            *[sum_or_zero(F.when(own, F.col(c))).alias(f"{c}_hours_lost") for c in ("cpu", "memory")],
            *[pct(sum_or_zero(F.when(own, F.col(c))), F.sum(c)).alias(f"{c}_loss_pct") for c in ("cpu", "memory")])
    return cause("maintenance").unionByName(cause("failure"))


def job_runtime_by_class(job_events: DataFrame) -> DataFrame:
    """Seconds from a job's first SUBMIT to its last ending event, per scheduling class.

    Jobs submitted before or ended after the window are left out. A percentile is the
    smallest run time that so many of the jobs do not exceed.
    """
    jobs = (job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("start"),
        F.max(F.when(F.col("event_type").between(EVICT, LOST), F.col("time"))).alias("end"),
        F.collect_set("scheduling_class").alias("classes"))
        .where((F.col("start") != TIME_BEFORE) & (F.col("end") != TIME_AFTER) & (F.col("end") >= F.col("start")))
        .select(F.explode("classes").alias("scheduling_class"), seconds(F.col("end") - F.col("start")).alias("runtime")))
    jobs = store(jobs)
    percentiles = exact_percentiles(jobs, "scheduling_class", "runtime", {f"p{p}_runtime_seconds": p for p in (50, 90, 99)})
    return (jobs.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("jobs"), F.avg("runtime").alias("avg_runtime_seconds"),
        F.max("runtime").alias("max_runtime_seconds"))
        .join(percentiles, "scheduling_class")
        .select("scheduling_class", "jobs", "avg_runtime_seconds", *percentiles.columns[1:], "max_runtime_seconds"))


def user_resource_fairness(task_usage: DataFrame, task_events: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per user and day, the share of the cluster that running tasks request and the share they use.

    ``capacity`` has the cluster's hourly capacity (``hour, cpu_capacity_up, memory_capacity_up``). A task's request
    is its largest, and each of its users is credited in full. A ratio above 1 means over-requesting.
    """
    day = F.floor((F.col("start_time") - F.lit(WINDOW_START)) / F.lit(DAY)).cast("int")
    length = seconds(F.col("end_time") - F.col("start_time"))
    # Usage is summed per task and day before it meets the events; a request is constant per task.
    used = (task_usage.where("end_time > start_time").repartition(*TASK).dropDuplicates()
            .withColumn("day", day).where(F.col("day").between(0, 28)).groupBy(*TASK, "day").agg(
                *[f for name, c in (("cpu", "cpu_rate"), ("memory", "canonical_memory"))
                  for f in (F.sum(F.col(c) * length).alias(f"{name}_used"),
                            F.sum(F.when(F.col(c).isNotNull(), length)).alias(f"{name}_seconds"))]))
    requests = task_events.groupBy(*TASK).agg(
        F.max("cpu_request").alias("cpu_request"), F.max("memory_request").alias("memory_request"),
        F.collect_set(F.struct("user_name")).alias("users"))
    per_user = (used.join(requests, TASK).select("*", F.explode("users").alias("user"))
                .groupBy("day", F.col("user.user_name").alias("user_name")).agg(
        *[f for name in ("cpu", "memory") for f in (
            sum_or_zero(F.col(f"{name}_request") * F.col(f"{name}_seconds")).alias(f"{name}_requested"),
            sum_or_zero(F.when(F.col(f"{name}_request").isNotNull(), F.col(f"{name}_used"))).alias(f"{name}_used"))]))
    daily = capacity.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("day")).agg(
        F.avg("cpu_capacity_up").alias("cpu_up"), F.avg("memory_capacity_up").alias("memory_up"))
    return per_user.join(daily, "day", "left").select(
        "day", "user_name",
        *[c for name in ("cpu", "memory") for c in (
            pct(f"{name}_requested", F.col(f"{name}_up") * 86_400).alias(f"{name}_requested_pct"),
            pct(f"{name}_used", F.col(f"{name}_up") * 86_400).alias(f"{name}_used_pct"),
            F.try_divide(f"{name}_requested", f"{name}_used").alias(f"{name}_request_ratio"))])


def attempt_work_by_outcome(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """CPU and memory used by task attempts, per priority and how the attempt ended (null: it still ran).

    A usage row belongs to its task's latest attempt that had started by then. Attempts, ends and usage
    rows of a task are ordered together in one pass.
    """
    events = task_events.where(F.col("time") != TIME_AFTER)
    attempts = (events.where(F.col("event_type") == SCHEDULE).groupBy(*TASK, "time")
                .agg(F.max("priority").alias("priority")).select(*TASK, "time", "priority", F.lit(1).alias("kind")))
    ends = events.where(F.col("event_type").between(EVICT, LOST)).select(*TASK, "time", "event_type").distinct()
    by_task = Window.partitionBy(*TASK)
    later = by_task.orderBy(F.col("time").desc()).rangeBetween(Window.unboundedPreceding, -1)
    # Going back in time, the latest end met so far is the earliest one after an attempt.
    ended = (attempts.unionByName(ends, allowMissingColumns=True)
             .withColumn("end", F.min(F.when(F.col("event_type").isNotNull(), F.struct("time", "event_type"))).over(later))
             .where("kind = 1").select(*TASK, "time", "kind", F.struct(
                 "time", "priority", F.col("end.event_type").alias("outcome")).alias("attempt")))
    length = seconds(F.col("end_time") - F.col("start_time"))
    usage = (task_usage.where("end_time > start_time").repartition(*TASK).dropDuplicates()
             .groupBy(*TASK, F.col("start_time").alias("time")).agg(
                 sum_or_zero(F.col("cpu_rate") * length).alias("cpu"),
                 sum_or_zero(F.col("canonical_memory") * length).alias("memory")))
    upto = by_task.orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    rows = (ended.unionByName(usage, allowMissingColumns=True)
            .withColumn("attempt", F.last("attempt", ignorenulls=True).over(upto))
            .where("kind is null and attempt is not null"))
    return (rows.groupBy(*TASK, "attempt").agg(F.sum("cpu").alias("cpu"), F.sum("memory").alias("memory"))
            .groupBy("attempt.priority", "attempt.outcome").agg(
                F.count(F.lit(1)).alias("attempts"), F.sum("cpu").alias("cpu_seconds"),
                F.sum("memory").alias("memory_seconds"))
            .withColumn("cpu_share_pct", pct("cpu_seconds", F.sum("cpu_seconds").over(Window.partitionBy("priority")))))


def event_transition_counts(machine_events: DataFrame, job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """How often each event type directly follows another in a machine's, job's or task's history.

    A history is its distinct (time, event type) pairs in order; null precedes the first.
    """
    def transitions(events, name, keys):
        history = Window.partitionBy(*keys).orderBy("time", "event_type")
        steps = (events.select(*keys, "time", "event_type").repartition(*keys).distinct()
                 .withColumn("from_event", F.lag("event_type").over(history))
                 .groupBy(*keys, "from_event", F.col("event_type").alias("to_event")).count())
        return steps.groupBy(F.lit(name).alias("entity"), "from_event", "to_event").agg(
            F.sum("count").alias("transitions"), F.count(F.lit(1)).alias("members"))
    return (transitions(machine_events, "machine", ["machine_id"])
            .unionByName(transitions(job_events, "job", ["job_id"]))
            .unionByName(transitions(task_events, "task", TASK)))


def machine_load_at_evictions(cells: DataFrame, task_events: DataFrame) -> DataFrame:
    """How busy machines are in hours in which they evict tasks, and in other hours.

    ``cells`` has a machine's load per hour (``machine_id, hour, cpu_used, utilization_pct``). The median is the
    smallest utilization that at least half of the known ones do not exceed.
    """
    evicted = (task_events.where((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull() & in_window("time"))
               .select("machine_id", event_hour("time").alias("hour")).distinct().withColumn("had_eviction", F.lit(True)))
    cells = store(cells.join(evicted, ["machine_id", "hour"], "left").select(
        F.coalesce("had_eviction", F.lit(False)).alias("had_eviction"), "cpu_used", "utilization_pct"))
    medians = exact_percentiles(cells, "had_eviction", "utilization_pct", {"median_utilization_pct": 50})
    return (cells.groupBy("had_eviction").agg(
        F.count(F.lit(1)).alias("machine_hours"), F.avg("cpu_used").alias("avg_cpu_used"),
        F.avg("utilization_pct").alias("avg_utilization_pct")).join(medians, "had_eviction", "left"))
