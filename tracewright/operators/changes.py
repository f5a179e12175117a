"""Changes over time that chance doesn't explain: new levels of eviction rates, and machines that fail together."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, event_hour, in_window, pct
from tracewright.schema import DAY, EVICT, MACHINE_REMOVE, WINDOW_END, WINDOW_START
from tracewright.sources.stored import store

TIE = 1e-9
# Removals at most this share of the mean gap apart belong together; bursts expected less often than this are reported.
CLOSE, RARE = 0.1, 0.01


def level_starts(values: np.ndarray) -> list[int]:
    """Where the steady levels of a short series begin, by least squares with a penalty for each level.

    The penalty grows with half the mean squared difference between neighbours, which measures noise and
    hardly sees the jumps. Among equally good cuts, the fewest and earliest levels win.
    """
    n = len(values)
    penalty = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    # Equal values are exactly zero here.
    moved = values - values[0]
    total, squares = (np.append(0, np.cumsum(x)) for x in (moved, moved ** 2))

    def cost(start, end):
        return max(squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start), 0) + penalty

    # best[k][i]: the least cost of the values from i on in k levels.
    best = [[math.inf] * n + [0.0]]
    for _ in range(n):
        best.append([min((cost(i, j) + best[-1][j] for j in range(i + 1, n + 1)), default=math.inf) for i in range(n)]
                    + [math.inf])
    limit = min(row[0] for row in best) * (1 + TIE)
    levels = next(k for k, row in enumerate(best) if row[0] <= limit)
    starts, spent = [0], 0.0
    for left in range(levels - 1, 0, -1):
        i = starts[-1]
        j = next(j for j in range(i + 1, n) if spent + cost(i, j) + best[left][j] <= limit)
        spent += cost(i, j)
        starts.append(j)
    return starts


def eviction_rate_change_points(task_events: DataFrame) -> DataFrame:
    """Per priority, the periods in which its daily eviction rate kept one level, and by how much the level changed."""
    day = F.floor((F.col("time") - F.lit(WINDOW_START)) / F.lit(DAY)).cast("int")
    daily = (task_events.where(in_window("time")).groupBy("priority", day.alias("day"))
             .agg(pct(count_where(F.col("event_type") == EVICT), F.count(F.lit(1))).alias("rate")))

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        starts = level_starts(series["rate"].to_numpy())
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        means = [part["rate"].mean() for part in parts]
        return pd.DataFrame({
            "priority": series["priority"].iloc[0], "start_day": [part["day"].iloc[0] for part in parts],
            "end_day": [part["day"].iloc[-1] for part in parts], "days": [*map(len, parts)], "avg_eviction_pct": means,
            "change_pct": [None, *np.diff(means)]})

    # A group has one row for each day of the window.
    return daily.groupBy("priority").applyInPandas(
        periods, "priority int, start_day int, end_day int, days bigint, avg_eviction_pct double, change_pct double")


def machines_failing_together(machine_events: DataFrame) -> DataFrame:
    """Bursts of removals too dense for machines that fail independently, with each machine in them.

    A run goes on while each removal follows the one before within a tenth of the mean gap. Runs are found hour by hour,
    and one row per hour tells where a run goes on across hours.
    """
    removals = store(machine_events.where(
        (F.col("event_type") == MACHINE_REMOVE) & (F.col("time") >= WINDOW_START) & (F.col("time") < WINDOW_END))
        .select("machine_id", "time", event_hour("time").alias("hour")).distinct())
    n = removals.count()
    gap = CLOSE * (WINDOW_END - WINDOW_START) / max(n, 1)
    hours = removals.groupBy("hour").agg(F.max("time").alias("last"))
    # At most one row per hour of the window is in this order.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.last("last").over(before).alias("last_before"))
    in_hour = Window.partitionBy("hour").orderBy("time", "machine_id")
    previous = F.coalesce(F.lag("time").over(in_hour), F.col("last_before"))
    rows = (removals.join(hours, "hour").withColumn("previous", previous)
            .withColumn("start", F.when(F.col("previous").isNull() | (F.col("time") - F.col("previous") > gap), F.col("time")))
            .withColumn("start", F.last("start", ignorenulls=True).over(in_hour)))
    rows = store(rows.select("machine_id", "time", "hour", "start"))
    latest = rows.groupBy("hour").agg(F.max("start").alias("latest"))
    carried = latest.select("hour", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    runs = rows.join(carried, "hour").select("machine_id", "time", F.coalesce("start", "carried").alias("burst_start"))
    per_machine = runs.groupBy("burst_start", "machine_id").agg(F.max("time").alias("last"))
    chance = F.lit(float(n)) * F.pow(F.lit(1 - math.exp(-CLOSE)), F.col("machines") - 1)
    bursts = (per_machine.groupBy("burst_start").agg(F.max("last").alias("burst_end"), F.count(F.lit(1)).alias("machines"))
              .withColumn("expected_by_chance", chance).where(F.col("expected_by_chance") < RARE))
    return per_machine.join(bursts, "burst_start").select(
        "burst_start", "machine_id", "burst_end", "machines", "expected_by_chance",
        F.count(F.lit(1)).over(Window.partitionBy("machine_id")).alias("machine_bursts"))
