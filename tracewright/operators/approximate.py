"""Estimates for very large event logs: distinct counts, quantiles, heavy hitters
and sampled rates. Every estimate is a partial aggregate merged across
partitions (HyperLogLog++, a quantile summary, per-key counts), so one hot job
or user never gathers its rows into one task.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.functions import count_where, pct
from tracewright.schema import EVICT

TASK = ["job_id", "task_index"]


def approx_distinct_tasks_by_class(task_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (job_id, task_index) per scheduling class (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the error well inside 5% for every class. Repeats hash alike, so they do
    not change the estimate.
    """
    return task_events.groupBy("scheduling_class").agg(
        F.approx_count_distinct(F.struct(*TASK), rsd).cast("double").alias("approx_tasks"))


def approx_usage_quantiles_by_priority(task_usage: DataFrame, task_events: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of CPU rate per task priority.

    A task's priority is the largest on its events; it is computed per task
    first, so the join meets one row per task. The quantile summary has a
    rank error of about 1/``accuracy`` of the values.
    """
    priority = task_events.groupBy(*TASK).agg(F.max("priority").alias("priority"))
    values = (task_usage.where(F.col("cpu_rate").isNotNull())
              .select(*TASK, "cpu_rate").join(priority, TASK))
    q = F.percentile_approx("cpu_rate", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("priority")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("priority", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_users_by_events(task_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all task events, with their event counts.

    Per-user counts are combined map-side into one row per user, which costs
    no more than a sketch would here and makes the counts exact; the total
    is a scalar subquery over the same scan.
    """
    per_user = (task_events.where(F.col("user_name").isNotNull())
                .groupBy("user_name").agg(F.count(F.lit(1)).alias("approx_events")))
    total = task_events.agg(F.count(F.lit(1))).scalar()
    return per_user.where(F.col("approx_events") >= F.lit(share) * total)


def sampled_eviction_rate_by_priority(task_events: DataFrame, shards: list, fraction: float = 0.1,
                                      seed: int = 7) -> DataFrame:
    """Eviction share per priority estimated from a random sample of the ``shards``.

    Only the chosen shards are read. ``sampled_events`` and ``sampled_evictions`` are their counts, and
    ``est_events`` and ``est_evictions`` scale them to all shards. ``stderr_pct`` is the standard error of
    ``eviction_pct``: from how much the chosen shards differ among themselves, and no less than
    independent events would give, so that a few events without an eviction don't look certain.
    """
    chosen = random.Random(seed).sample(sorted(shards), min(len(shards), max(2, round(fraction * len(shards)))))
    used, n = len(chosen) / max(1, len(shards)), len(chosen)
    counts = (task_events.where(F.col("shard").isin(chosen)).groupBy("priority", "shard").agg(
        count_where(F.col("event_type") == EVICT).alias("e"), F.count(F.lit(1)).alias("n"))
        .groupBy("priority").agg(
            F.sum("e").alias("sampled_evictions"), F.sum("n").alias("sampled_events"),
            F.sum(F.col("e") * F.col("e")).alias("ee"), F.sum(F.col("e") * F.col("n")).alias("en"),
            F.sum(F.col("n") * F.col("n")).alias("nn")))
    share = F.col("sampled_evictions") / F.col("sampled_events")
    likely = (F.col("sampled_evictions") + 1) / (F.col("sampled_events") + 2)
    spread = F.greatest(F.col("ee") - 2 * share * F.col("en") + share * share * F.col("nn"), F.lit(0.0))
    return counts.select(
        "priority", "sampled_events", "sampled_evictions",
        (F.col("sampled_events") / F.lit(used)).alias("est_events"),
        (F.col("sampled_evictions") / F.lit(used)).alias("est_evictions"),
        pct("sampled_evictions", "sampled_events").alias("eviction_pct"),
        (F.lit(100 * max(0.0, 1 - used) ** 0.5) * F.greatest(
            F.sqrt(spread * n / max(1, n - 1)) / F.col("sampled_events"),
            F.sqrt(likely * (1 - likely) / F.col("sampled_events")))).alias("stderr_pct"))
