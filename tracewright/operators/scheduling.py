"""Scheduling analyses over task and job events: evictions, kills and class mix.

Rates count event rows, not tasks, unless the name says tasks. Where the
original study's code computed something other than what its report
describes, the documented reading is the default and ``as_coded=True``
reproduces the published arithmetic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, pct, share_of_total
from tracewright.schema import EVICT, KILL_OR_EVICT_EVENTS


def _eviction_counts(events: DataFrame, keys) -> DataFrame:
    return events.groupBy(*keys).agg(
        count_where(F.col("event_type") == EVICT).alias("evictions"),
        F.count(F.lit(1)).alias("events"))


def eviction_rate_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: eviction events, all events and the eviction share in percent.

    Every row counts, repeats and sentinel times included; priorities with no
    eviction stay with 0. One scan, map-side partial counts, a 12-way shuffle.
    """
    return (_eviction_counts(task_events, ["priority"])
            .withColumn("eviction_pct", pct("evictions", "events")))


def eviction_rate_evicted_only(task_events: DataFrame) -> DataFrame:
    """As :func:`eviction_rate_by_priority`, listing only priorities with an eviction."""
    return eviction_rate_by_priority(
        task_events.select("job_id", "event_type", "priority")).where(F.col("evictions") > 0)


def eviction_rate_by_priority_and_class(task_events: DataFrame) -> DataFrame:
    """Eviction share by (priority, class), with subtotals per priority, per class and overall.

    A CUBE over the two keys: subtotal rows carry null in the rolled-up key. The events are
    counted by both keys first, so only those few counts are copied for the subtotals.
    """
    counts = task_events.groupBy("priority", "scheduling_class").agg(
        count_where(F.col("event_type") == EVICT).alias("evictions"), F.count(F.lit(1)).alias("events"))
    return (counts.cube("priority", "scheduling_class")
            .agg(F.sum("evictions").alias("evictions"), F.sum("events").alias("events"))
            .withColumn("eviction_pct", pct("evictions", "events")))


def eviction_rate_per_job(task_events: DataFrame) -> DataFrame:
    """Per job: eviction events, all events, their share and the job's (largest) priority."""
    return (task_events.groupBy("job_id")
            .agg(F.max("priority").alias("priority"),
                 count_where(F.col("event_type") == EVICT).alias("evictions"),
                 F.count(F.lit(1)).alias("events"))
            .withColumn("eviction_pct", pct("evictions", "events")))


def priority_eviction_daily(task_events: DataFrame) -> DataFrame:
    """Per trace day and priority: eviction events, all events and the share.

    Rows at the before/after sentinel times have no day and are left out.
    """
    from tracewright.functions import in_window
    from tracewright.schema import DAY, WINDOW_START
    day = F.floor((F.col("time") - F.lit(WINDOW_START)) / F.lit(DAY)).cast("int")
    return (task_events.where(in_window("time"))
            .select(day.alias("day"), "priority", "event_type")
            .groupBy("day", "priority")
            .agg(count_where(F.col("event_type") == EVICT).alias("evictions"),
                 F.count(F.lit(1)).alias("events"))
            .withColumn("eviction_pct", pct("evictions", "events")))


def events_at_priority(task_events: DataFrame, priority: int = 11) -> DataFrame:
    """Every task event of one priority level, unchanged."""
    return task_events.where(F.col("priority") == priority)


def _class_distribution(events: DataFrame, entity_cols) -> DataFrame:
    """Share per scheduling class of distinct entities seen in that class.

    An entity seen in two classes counts in both, and twice in ``total``.
    The distinct step shuffles on the full entity key, so one hot job or
    class does not land in one task; the per-class count is a partial
    aggregate over at most a handful of groups.
    """
    entities = (events.select("scheduling_class", *entity_cols).distinct()
                .groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("entities")))
    return share_of_total(entities, "entities").select(
        "scheduling_class", "entities", "total", "share_pct")


def task_class_distribution(task_events: DataFrame, as_coded: bool = False) -> DataFrame:
    """Distribution of tasks over scheduling classes.

    A task is (job_id, task_index), counted once per class it appears in.
    With ``as_coded=True`` the entity is the job alone, which is what the
    published "task" figures actually counted.
    """
    cols = ["job_id"] if as_coded else ["job_id", "task_index"]
    return _class_distribution(task_events, cols)


def job_class_distribution(job_events: DataFrame) -> DataFrame:
    """Distribution of jobs over scheduling classes, a job once per class it appears in."""
    return _class_distribution(job_events, ["job_id"])


def shard_class_distribution(task_events: DataFrame, job_events: DataFrame,
                             task_shard: int = 190, job_shard: int = 0) -> DataFrame:
    """Job class distribution within one task-event shard and one job-event shard.

    ``source`` is 'task' or 'job'. The shard filters reach the scans, so only
    the two shards are read.
    """
    tasks = _class_distribution(task_events.where(F.col("shard") == task_shard), ["job_id"])
    jobs = _class_distribution(job_events.where(F.col("shard") == job_shard), ["job_id"])
    return (tasks.select(F.lit("task").alias("source"), "*")
            .unionByName(jobs.select(F.lit("job").alias("source"), "*")))


def kill_evict_event_rate(task_events: DataFrame, as_coded: bool = False) -> DataFrame:
    """Per scheduling class: EVICT or KILL events, all events and their rate.

    ``rate_pct`` is hits over events. With ``as_coded=True`` it is hits over
    (hits + events), the published arithmetic, which counts hits twice.
    """
    counts = task_events.groupBy("scheduling_class").agg(
        count_where(F.col("event_type").isin(*KILL_OR_EVICT_EVENTS)).alias("hits"),
        F.count(F.lit(1)).alias("events"))
    denominator = F.col("hits") + F.col("events") if as_coded else F.col("events")
    return counts.withColumn("rate_pct", pct("hits", denominator))


def kill_evict_task_share(task_events: DataFrame) -> DataFrame:
    """Per scheduling class: share of distinct tasks evicted or killed at least once.

    A task is judged separately in each class it has rows in. Classes without
    a hit task are left out. Two aggregations: per (class, task) whether any
    row hit, then per class.
    """
    hit = F.col("event_type").isin(*KILL_OR_EVICT_EVENTS)
    per_task = (task_events.groupBy("scheduling_class", "job_id", "task_index")
                .agg(F.max(hit.cast("int")).alias("hit")))
    return (per_task.groupBy("scheduling_class")
            .agg(count_where(F.col("hit") == 1).alias("hit_tasks"),
                 F.count(F.lit(1)).alias("tasks"))
            .where(F.col("hit_tasks") > 0)
            .withColumn("share_pct", pct("hit_tasks", "tasks")))


def top_users_by_evictions(task_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users whose tasks were evicted most often, ranked 1..n.

    Ties go to the smaller user name. The ranking runs on per-user counts
    (one row per user), and ``limit`` after the sort plans as a top-k.
    """
    counts = (task_events.where((F.col("event_type") == EVICT) & F.col("user_name").isNotNull())
              .groupBy("user_name").agg(F.count(F.lit(1)).alias("evictions")))
    return _top_n(counts, [F.col("evictions").desc(), F.col("user_name").asc()], n,
                  ["user_name", "evictions"])


def top_jobs_by_task_count(task_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` jobs with the most distinct tasks, with their event counts, ranked 1..n.

    Distinct tasks are counted in two steps (per task, then per job), so the
    hot job's rows are pre-aggregated before they meet in one group.
    """
    per_task = (task_events.groupBy("job_id", "task_index")
                .agg(F.count(F.lit(1)).alias("events")))
    per_job = per_task.groupBy("job_id").agg(F.count(F.lit(1)).alias("tasks"),
                                             F.sum("events").alias("events"))
    return _top_n(per_job, [F.col("tasks").desc(), F.col("job_id").asc()], n,
                  ["job_id", "tasks", "events"])


def _top_n(df: DataFrame, order, n: int, cols) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), *cols)
