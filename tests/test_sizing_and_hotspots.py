"""Requests, stragglers, failing machines and noisy neighbours against answers worked out by hand or the plain way."""

import random

import pandas as pd
import pytest

from tracewright import schema
from tracewright.operators import hotspots, sizing
from tracewright.schema import EVICT, FAIL, FINISH, HOUR, KILL, SCHEDULE, TIME_AFTER, WINDOW_END, WINDOW_START

from rows import machine_events, task_event, task_events, task_usage, with_shard

T = WINDOW_START


def test_overcommitted_hours_follow_tasks_and_capacity(spark):
    on = dict(machine=1)
    rows = [task_event(0, 1, 0, SCHEDULE, cpu=0.3, mem=0.1, **on), task_event(T + 4 * HOUR, 1, 0, FINISH, cpu=None, mem=None, **on),
            task_event(T + HOUR, 1, 1, SCHEDULE, cpu=0.3, mem=0.1, **on), task_event(T + 3 * HOUR, 1, 1, EVICT, cpu=0.3, mem=0.1, **on),
            # Scheduled elsewhere without an end in between; machine 2 has no known capacity and keeps it for good.
            task_event(T + 3 * HOUR, 2, 0, SCHEDULE, cpu=9.0, mem=None, **on), task_event(T + 3 * HOUR, 2, 0, SCHEDULE, machine=2, cpu=9.0, mem=None),
            # Starts after the window.
            task_event(TIME_AFTER, 3, 0, SCHEDULE, cpu=9.0, mem=9.0, **on)]
    machines = [(0, 1, 0, 0.6, 0.5), (T + 2 * HOUR, 1, 2, 0.5, None), (T + 2 * HOUR, 1, 2, 0.4, None), (TIME_AFTER, 1, 2, 0.1, 0.1)]
    found = sizing.machine_overcommitment(task_events(spark, rows + rows), machine_events(spark, machines)).collect()
    rest = (WINDOW_END - T) / HOUR - 3
    assert [tuple(r) for r in sorted(found)] == [
        pytest.approx((1, 4.0, 1.0, 0.0, 25.0, 0.0, 0.6, 0.2)), pytest.approx((2, rest, 0.0, 0.0, 0.0, 0.0, 9.0, 0.0))]


def test_correlation_of_ranks_and_of_equal_requests(spark):
    # Use rises with the cube of the CPU request, and all memory requests are the same.
    events = [task_event(T, 1, i, SCHEDULE, cpu=float(i), mem=0.1) for i in range(1, 7)]
    usage = [(T, T + 1, 1, i, 1, float(i ** 3), float(i)) for i in range(1, 7)]
    found = {r[0]: tuple(r)[1:] for r in sizing.request_usage_correlation(
        task_events(spark, events), task_usage(spark, usage + usage)).collect()}
    x = pd.Series(range(1, 7), dtype=float)
    assert found == {"cpu": pytest.approx((6, x.corr(x ** 3), 1.0)), "memory": (6, None, None)}
    none = sizing.request_usage_correlation(task_events(spark, []), task_usage(spark, [])).collect()
    assert sorted(map(tuple, none)) == [("cpu", 0, None, None), ("memory", 0, None, None)]


def test_the_needed_request_covers_95_percent_of_peaks(spark):
    jobs = spark.createDataFrame([(T, None, job, 0, "u", 0, "n", name, 0) for job, name in [
        (1, "daily"), (2, "daily"), (2, "other"), (3, None)] for _ in range(2)], with_shard(schema.JOB_EVENTS))
    events = [task_event(T, 1 + i % 2, i, SCHEDULE, cpu=10.0, mem=0.0) for i in range(40)] + [task_event(T, 3, 0, SCHEDULE)]
    usage = [(T, T + 1, 1 + i % 2, i, 1, float(i), 0.0) for i in range(40)] + [(T, T + 1, 3, 0, 1, 1.0, 1.0)]
    found = {r[0]: tuple(r)[1:] for r in sizing.request_rightsizing(jobs, task_events(spark, events), task_usage(spark, usage)).collect()}
    assert found == {"daily": (2, 40, 10.0, 37.0, 370.0, 29, 0.0, 0.0, None, 0), "other": (1, 20, 10.0, 37.0, 370.0, 15, 0.0, 0.0, None, 0)}


def test_stragglers_delay_a_job_only_if_they_finish_last(spark):
    second = 1_000_000
    def task(job, index, start, length):
        return [(T + start * second, job, index, SCHEDULE), (T + (start + length) * second, job, index, FINISH)]
    rows = (task(1, 0, 0, 10) + task(1, 1, 0, 10) + task(1, 2, 0, 15) + task(1, 3, 0, 40)
            + task(2, 0, 0, 16) + task(2, 1, 20, 10) + task(2, 2, 20, 10) + task(3, 0, 0, 5)
            # Started again before it finished: only the last start counts. The first task of job 4 never finishes.
            + [(T + 2 * second, 2, 0, EVICT), (T, 4, 0, SCHEDULE), (0, 1, 0, SCHEDULE)])
    found = hotspots.job_stragglers(task_events(spark, rows + rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 4, 1, 10.0, 40.0, 25.0), (2, 3, 1, 10.0, 16.0, 0.0)]


def test_a_failing_machine_stands_out_from_its_jobs(spark):
    rows = []
    for job in range(4):
        for i in range(10):
            bad = i < 2
            rows += [task_event(T, job, i, SCHEDULE, machine=13 if bad else i),
                     task_event(T + 5, job, i, FAIL if bad else FINISH), task_event(T + 5, job, i, KILL), task_event(T + 9, job, i, EVICT)]
    rows += [task_event(T, 9, 0, SCHEDULE, machine=2), task_event(T, 9, 0, FAIL)]
    found = {r.machine_id: r for r in hotspots.machine_failure_hotspots(task_events(spark, rows + rows)).collect()}
    assert tuple(found[13]) == pytest.approx((13, 8, 4, 8, 1.6, 5.0))
    assert tuple(found[2]) == pytest.approx((2, 4, 4, 0, 0.8, 0.0))
    assert sum(r.failures for r in found.values()) == pytest.approx(sum(r.expected_failures for r in found.values()))


@pytest.mark.parametrize("size", [0, 1, 7, 300])
def test_busiest_neighbours_match_every_pair(size):
    rng = random.Random(size)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3]), start := rng.randrange(1000), start + rng.choice([1, 5, 300]),
             rng.choice([None, 0.1, 0.2, rng.random()]), rng.random() < 0.8) for i in range(size)]
    frame = pd.DataFrame(rows, columns=["row", "job_id", "start_time", "end_time", "cpu_rate", "judged"]).astype(
        {"cpu_rate": float, "judged": bool})
    # Two cells, which have nothing to do with each other.
    frame = frame.assign(machine_id=frame["row"] % 2, cell=5)
    expected = {}
    for row, job, start, end, _, judged in rows:
        beside = [(-r[4], r[1]) for r in rows[row % 2::2] if r[1] != job and r[4] is not None and r[2] < end and r[3] > start]
        if judged and beside:
            expected[row] = min(beside)[1]
    ordered = frame.sort_values("machine_id")
    batches = [ordered[i:i + 40] for i in range(0, size + 1, 40)]
    found = pd.concat([pd.DataFrame({"row": [], "neighbour": []}), *hotspots.search_cells(iter(batches))])
    assert dict(zip(found.row, found.neighbour)) == expected


def test_a_noisy_job_is_found_across_the_full_hour(spark):
    minute = 60_000_000
    full = T + HOUR - T % HOUR
    usage = []
    for i in range(40):
        start = full + (i - 20) * 5 * minute - minute
        noisy = i % 10 == 0
        usage += [(start, start + 5 * minute, 1, 0, 1, 0.1, 9.0 if noisy else 1.0),
                  (start, start + 5 * minute, 7 if noisy else 8, 0, 1, 0.5, None), (start, start + 5 * minute, 9, 0, 2, 0.9, 1.0)]
    frame = task_usage(spark, usage + usage)
    rows = frame.withColumn("cycles_per_instruction", frame.canonical_memory)
    found = hotspots.noisy_neighbours(rows).collect()
    assert sorted(map(tuple, found)) == [(7, 4, 4, 1, 100.0, 10.0), (8, 36, 0, 0, 0.0, 0.0)]
