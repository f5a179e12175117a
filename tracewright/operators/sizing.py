"""What tasks request, against what machines have and against what the tasks go on to use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, pct, sum_or_zero
from tracewright.operators.interruptions import task_states
from tracewright.operators.quantiles import exact_percentiles, mean_ranks
from tracewright.schema import HOUR, SCHEDULE, SUBMIT, TIME_AFTER, WINDOW_END, WINDOW_START
from tracewright.sources.stored import store

TASK = ["job_id", "task_index"]
# Each resource with the column of its use.
RESOURCES = {"cpu": "cpu_rate", "memory": "canonical_memory"}
EXACT = "decimal(28,18)"


def machine_overcommitment(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine: hours with running tasks, and those in which the tasks together request more than it has.

    Starts and ends of tasks become changes of the machine's sums, which are followed in time together with its
    capacity. The sums are decimals, so they don't drift over many changes. A task without a request counts as 0,
    and nothing exceeds an unknown capacity. Repeated rows change nothing.
    """
    start = F.greatest("time", F.lit(WINDOW_START))
    end = F.least(F.coalesce("until", F.lit(WINDOW_END)), F.lit(WINDOW_END))
    running = (task_states(task_events, SUBMIT)
               .where((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull() & (start < end)))
    weights = {"tasks": F.lit(1), **{name: F.col(name).cast(EXACT) for name in RESOURCES}}
    changes = (running.select("machine_id", F.explode(F.array(*[
        F.struct(time.alias("time"), *[(sign * weight).alias(name) for name, weight in weights.items()])
        for time, sign in ((start, 1), (end, -1))])).alias("change")).select("machine_id", "change.*"))
    capacity = (machine_events.where(F.col("time") != TIME_AFTER)
                .select("machine_id", "time", "cpu_capacity", "memory_capacity"))
    order = Window.partitionBy("machine_id").orderBy("time")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    clipped = F.least(F.greatest("time", F.lit(WINDOW_START)), F.lit(WINDOW_END))
    spans = (changes.unionByName(capacity, allowMissingColumns=True).groupBy("machine_id", "time")
             .agg(*[F.sum(name).alias(name) for name in weights],
                  *[F.max(f"{name}_capacity").alias(f"{name}_capacity") for name in RESOURCES])
             .select("machine_id", ((F.lead(clipped).over(order) - clipped) / F.lit(HOUR)).alias("hours"),
                     *[F.sum(name).over(upto).alias(name) for name in weights],
                     *[F.last(f"{name}_capacity", ignorenulls=True).over(upto).alias(f"{name}_capacity")
                       for name in RESOURCES])
             .where("hours > 0 and tasks > 0"))
    over = {name: sum_or_zero(F.when(F.col(name).cast("double") > F.col(f"{name}_capacity") + 1e-9, F.col("hours")))
            for name in RESOURCES}
    return (spans.groupBy("machine_id").agg(
        F.sum("hours").alias("busy_hours"), *[hours.alias(f"{name}_over_hours") for name, hours in over.items()],
        *[F.max(name).cast("double").alias(f"peak_{name}_requested") for name in RESOURCES])
        .select("machine_id", "busy_hours", *[f"{name}_over_hours" for name in RESOURCES],
                *[pct(f"{name}_over_hours", "busy_hours").alias(f"{name}_over_pct") for name in RESOURCES],
                *[f"peak_{name}_requested" for name in RESOURCES]))


def _requests(task_events: DataFrame) -> DataFrame:
    """Each task's largest requests, as ``cpu_request`` and ``memory_request``."""
    return task_events.groupBy(*TASK).agg(*[F.max(f"{name}_request").alias(f"{name}_request") for name in RESOURCES])


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per resource: the correlation of what tasks request with what they use on average, by value and by rank.

    A task counts if both are known. Equal values share the mean of their ranks. Both figures are null for fewer than
    two tasks, or if all request or all use the same. Exact repeats of usage rows count once.
    """
    used = (task_usage.repartition(*TASK).dropDuplicates().groupBy(*TASK)
            .agg(*[F.round(F.avg(column), 9).alias(name) for name, column in RESOURCES.items()]))
    tasks = (_requests(task_events).join(used, TASK)
             .select(F.explode(F.array(*[
                 F.struct(F.lit(name).alias("resource"), F.col(f"{name}_request").alias("request"), F.col(name).alias("used"))
                 for name in RESOURCES])).alias("task"))
             .select("task.*").where("request is not null and used is not null"))
    # Equal pairs are counted once, and have their ranks looked up once.
    pairs = store(tasks.groupBy("resource", "request", "used").agg(F.count(F.lit(1)).alias("tasks")))
    for side in ("request", "used"):
        ranks = mean_ranks(pairs, "resource", side, "tasks").withColumnRenamed("rank", f"{side}_rank")
        pairs = pairs.join(ranks, ["resource", side])
    # Deviations from the mean are summed, not the values themselves, so that little is lost to rounding.
    columns = ["request", "used", "request_rank", "used_rank"]
    means = pairs.groupBy("resource").agg(
        F.sum("tasks").alias("total"), *[(F.sum(F.col(c) * F.col("tasks")) / F.sum("tasks")).alias(f"{c}_mean") for c in columns],
        *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in ("request", "used")])
    apart = {c: F.col(c) - F.col(f"{c}_mean") for c in columns}

    def correlation(x, y):
        together, *alone = (F.sum(F.col("tasks") * apart[a] * apart[b]) for a, b in ((x, y), (x, x), (y, y)))
        value = F.try_divide(together, F.sqrt(alone[0]) * F.sqrt(alone[1]))
        return F.when(F.first("request_varies") & F.first("used_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
    found = pairs.join(F.broadcast(means), "resource").groupBy("resource").agg(
        F.sum("tasks").alias("tasks"), correlation("request", "used").alias("value_correlation"),
        correlation("request_rank", "used_rank").alias("rank_correlation"))
    both = task_events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, RESOURCES))).alias("resource"))
    return both.join(found, "resource", "left").select(
        "resource", F.coalesce("tasks", F.lit(0)).alias("tasks"), "value_correlation", "rank_correlation")


def request_rightsizing(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per recurring program: the request that would have covered the peaks of 95% of its tasks, against their own.

    A program is a logical job name; a job of two names counts in both. A task counts if its requests and its peaks of
    CPU and memory are all known.
    """
    peaks = task_usage.groupBy(*TASK).agg(*[F.max(column).alias(f"{name}_peak") for name, column in RESOURCES.items()])
    programs = job_events.where("logical_job_name is not null").select("logical_job_name", "job_id").distinct()
    tasks = store(_requests(task_events).join(peaks, TASK).dropna().join(programs, "job_id"))
    # Summed per job first, so that jobs are counted without a list of them.
    own = {name: (F.col(f"{name}_request"), F.col(f"{name}_peak")) for name in RESOURCES}
    sums = (tasks.groupBy("logical_job_name", "job_id").agg(
        F.count(F.lit(1)).alias("tasks"), *[F.sum(request).alias(f"{name}_sum") for name, (request, _) in own.items()],
        *[count_where(peak > request).alias(f"{name}_short") for name, (request, peak) in own.items()])
        .groupBy("logical_job_name").agg(
            F.count(F.lit(1)).alias("jobs"), F.sum("tasks").alias("tasks"),
            *[(F.sum(f"{name}_sum") / F.sum("tasks")).alias(f"{name}_requested") for name in RESOURCES],
            *[F.sum(f"{name}_short").alias(f"{name}_short_tasks") for name in RESOURCES]))
    for name in RESOURCES:
        sums = sums.join(exact_percentiles(tasks, "logical_job_name", f"{name}_peak", {f"{name}_needed": 95}), "logical_job_name")
    return sums.select("logical_job_name", "jobs", "tasks", *[c for name in RESOURCES for c in (
        F.col(f"{name}_requested"), F.col(f"{name}_needed"),
        pct(f"{name}_needed", f"{name}_requested").alias(f"{name}_needed_pct"), F.col(f"{name}_short_tasks"))])
