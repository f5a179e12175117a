"""Where work goes wrong: jobs held up by slow tasks, machines on which tasks fail, and jobs that slow others down."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.functions import count_where, in_window, pct, seconds
from tracewright.operators.quantiles import exact_percentiles
from tracewright.schema import EVICT, FAILURE_EVENTS, FINISH, LOST, SCHEDULE, TIME_AFTER
from tracewright.sources.stored import store

TASK = ["job_id", "task_index"]
CELL = 600_000_000  # ten minutes, about two measurements


def job_stragglers(task_events: DataFrame) -> DataFrame:
    """Per job with stragglers, tasks that run over 1.5 times the job's median: how many, and how much they delay it.

    A task runs from its last start to its last finish. The median is the smallest run time that at least half of the
    tasks do not exceed. The delay is the time between the last finish of all and that of the tasks that don't straggle.
    """
    finish = F.max(F.when(F.col("event_type") == FINISH, F.col("time"))).over(Window.partitionBy(*TASK))
    tasks = store(task_events.where(F.col("event_type").isin(SCHEDULE, FINISH) & in_window("time"))
                  .select(*TASK, "event_type", "time", finish.alias("finish")).where("time <= finish")
                  .groupBy(*TASK, "finish").agg(F.max(F.when(F.col("event_type") == SCHEDULE, F.col("time"))).alias("start"))
                  .where("start is not null").select("job_id", "finish", (F.col("finish") - F.col("start")).alias("runtime")))
    medians = exact_percentiles(tasks, "job_id", "runtime", {"median": 50})
    straggles = F.col("runtime") * 2 > F.col("median") * 3
    return (tasks.join(medians, "job_id").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"), count_where(straggles).alias("stragglers"),
        seconds(F.max("median")).alias("median_seconds"), seconds(F.max("runtime")).alias("longest_seconds"),
        seconds(F.max("finish") - F.max(F.when(~straggles, F.col("finish")))).alias("delay_seconds"))
        .where("stragglers > 0"))


def machine_failure_hotspots(task_events: DataFrame) -> DataFrame:
    """Per machine: failed task attempts, against the failures that its jobs' own rates let expect.

    An attempt ends with the task's first ending event after its start, at equal times the one of the smallest type, and
    failed if that is a failure, a kill or a loss. Attempts that never end are left out. Repeated rows change nothing.
    """
    starts = (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()
    is_end = F.col("event_type").between(EVICT, LOST)
    rows = (task_events.where((F.col("time") != TIME_AFTER) & (starts | is_end))
            .select(*TASK, "time", "event_type", F.when(starts, F.col("machine_id")).alias("machine_id"))
            .repartition(*TASK).distinct())
    # Backwards in time, a start comes before endings at its own time, and small types are seen last.
    order = (Window.partitionBy(*TASK).orderBy(F.desc("time"), is_end, F.desc("event_type"))
             .rowsBetween(Window.unboundedPreceding, 0))
    attempts = (rows.withColumn("outcome", F.last(F.when(is_end, F.col("event_type")), ignorenulls=True).over(order))
                .where(~is_end & F.col("outcome").isNotNull()))
    # One row for each job on each machine is left for the jobs' totals.
    placed = attempts.groupBy("job_id", "machine_id").agg(
        F.count(F.lit(1)).alias("attempts"), count_where(F.col("outcome").isin(*FAILURE_EVENTS)).alias("failures"))
    job = Window.partitionBy("job_id")
    rate = F.sum("failures").over(job) / F.sum("attempts").over(job)
    return (placed.withColumn("expected", F.col("attempts") * rate).groupBy("machine_id").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("jobs"), F.sum("failures").alias("failures"),
        F.sum("expected").alias("expected_failures"))
        .withColumn("failure_ratio", F.try_divide("failures", "expected_failures")))


def busiest_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """For each judged row: the row of another job in its machine's cell with the largest CPU rate while it ran.

    ``rows`` has ``row, machine_id, cell, job_id, start_time, end_time, cpu_rate, judged``. Every judged row tries its cell's rows from
    the busiest on, all cells at once, until one fits; on a shared machine most find theirs among the first few.
    """
    rows = rows.assign(cell=rows.groupby(["machine_id", "cell"]).ngroup())
    others = rows[rows.cpu_rate.notna()].sort_values(["cell", "cpu_rate", "job_id"], ascending=[True, False, True])
    cell, start, end, job, rate = (others[c].to_numpy() for c in ("cell", "start_time", "end_time", "job_id", "cpu_rate"))
    own = rows[rows.judged]
    own_row, own_cell, own_start, own_end, own_job = (
        own[c].to_numpy() for c in ("row", "cell", "start_time", "end_time", "job_id"))
    tried, last = (np.searchsorted(cell, own_cell, side) for side in ("left", "right"))
    searching = np.flatnonzero(tried < last)
    found = np.zeros(len(own), bool)
    while len(searching):
        at = tried[searching]
        fits = ((start[at] < own_end[searching]) & (end[at] > own_start[searching]) & (job[at] != own_job[searching]))
        found[searching[fits]] = True
        searching = searching[~fits]
        tried[searching] += 1
        searching = searching[tried[searching] < last[searching]]
    return pd.DataFrame({"row": own_row[found], "rate": rate[tried[found]], "neighbour": job[tried[found]]})


def search_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies :func:`busiest_neighbours` to rows in the order of their cells, many at a time but each cell as a whole."""
    waiting = []
    for batch in filter(len, batches):
        cells = batch[["machine_id", "cell"]]
        unfinished = (cells == cells.iloc[-1]).all(axis=1)
        if not unfinished.all():
            yield busiest_neighbours(pd.concat([*waiting, batch[~unfinished]]))
            waiting = []
        waiting.append(batch[unfinished])
    if waiting:
        yield busiest_neighbours(pd.concat(waiting))


def noisy_neighbours(task_usage: DataFrame) -> DataFrame:
    """Per job: how often other jobs' tasks are slow while it is the busiest job beside them on their machine.

    A measurement is slow if its cycles per instruction exceed its job's mean by over two standard deviations. ``lift``
    compares a job's share of slow measurements with that of all. Measurements are matched within ten minutes of
    a machine; one that spans several such cells is matched in each, and the busiest of its neighbours counts. Exact
    repeats count once.
    """
    cpi = F.col("cycles_per_instruction")
    rows = store(task_usage.where("end_time > start_time").dropDuplicates()
                 .select("job_id", "machine_id", "start_time", "end_time", "cpu_rate", "cycles_per_instruction")
                 .withColumn("row", F.monotonically_increasing_id()))
    usual = rows.groupBy("job_id").agg((F.avg(cpi) + 2 * F.stddev_pop(cpi) + 1e-9).alias("limit"))
    cell = F.explode(F.sequence(F.floor(F.col("start_time") / CELL), F.floor((F.col("end_time") - 1) / CELL)))
    beside = (rows.where("machine_id is not null")
              .select("row", "machine_id", "job_id", "start_time", "end_time", "cpu_rate",
                      cpi.isNotNull().alias("judged"), cell.alias("cell"))
              .repartition("machine_id", "cell").sortWithinPartitions("machine_id", "cell")
              .mapInPandas(search_cells, "row long, rate double, neighbour long")
              .groupBy("row").agg(F.max(F.struct("rate", (-F.col("neighbour")).alias("job"))).alias("best")))
    judged = (rows.where(cpi.isNotNull()).join(usual, "job_id").select("row", "job_id", (cpi > F.col("limit")).alias("slow"))
              .join(beside, "row").groupBy((-F.col("best.job")).alias("neighbour"), "job_id")
              .agg(F.count(F.lit(1)).alias("rows"), count_where(F.col("slow")).alias("slow")))
    per_job = judged.groupBy(F.col("neighbour").alias("job_id")).agg(
        F.sum("rows").alias("neighbour_rows"), F.sum("slow").alias("slow_rows"), count_where(F.col("slow") > 0).alias("slow_jobs"))
    per_job = store(per_job.withColumn("slow_pct", pct("slow_rows", "neighbour_rows")))
    overall = per_job.agg(pct(F.sum("slow_rows"), F.sum("neighbour_rows")).alias("overall_pct"))
    return (per_job.join(F.broadcast(overall)).withColumn("lift", F.try_divide("slow_pct", "overall_pct"))
            .drop("overall_pct"))
