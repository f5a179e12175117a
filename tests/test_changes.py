"""Percentiles, survival, levels and bursts against plain versions and planted cases, on made-up rows."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tracewright.operators import changes, interruptions
from tracewright.operators.quantiles import exact_percentiles
from tracewright.schema import DAY, EVICT, FINISH, SCHEDULE, WINDOW_END, WINDOW_START

from rows import machine_events, task_events

MINUTE = 60_000_000


def test_percentiles_match_sorted_values(spark):
    rng = random.Random(8)
    values = {"a": [rng.random() for _ in range(3001)], "b": [rng.choice([1.0, 2.0]) for _ in range(40)], "c": [7.0]}
    rows = [(g, v) for g, own in values.items() for v in own] + [("a", None), ("d", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "kind string, size double"), "kind", "size",
                              {"low": 1, "middle": 50, "high": 99, "all": 100})
    rank = lambda own, p: sorted(own)[max(math.ceil(len(own) * p / 100), 1) - 1]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        g: tuple(rank(own, p) for p in (1, 50, 99, 100)) for g, own in values.items()}


def test_survival_curve_worked_out_by_hand(spark):
    start = WINDOW_START
    rows = [(start, 1, i, SCHEDULE) for i in range(5)]
    # Evicted after 2 and 4 minutes, finished after 3, evicted again after 4, and one that still runs.
    rows += [(start + 2 * MINUTE, 1, 0, EVICT), (start + 3 * MINUTE + 1, 1, 1, FINISH), (start + 4 * MINUTE, 1, 2, EVICT),
             (start + 4 * MINUTE + 9, 1, 3, EVICT), (start + 4 * MINUTE, 1, 2, EVICT)]
    found = interruptions.task_survival_by_priority(task_events(spark, rows)).collect()
    assert [tuple(r)[:4] for r in sorted(found)] == [(0, 2, 5, 1), (0, 4, 3, 2)]
    assert [r.survival_pct for r in sorted(found)] == pytest.approx([80, 80 / 3])


def test_the_evicted_task_may_come_back_first(spark):
    t, on = WINDOW_START, dict(machine=5)
    from rows import task_event
    rows = [task_event(t, 1, 0, EVICT, priority=3, **on), task_event(t, 1, 0, SCHEDULE, priority=3, **on),
            task_event(t + 10, 1, 0, SCHEDULE, priority=3, **on), task_event(t + 20_000_000, 1, 1, SCHEDULE, priority=2, **on),
            task_event(t + 20_000_000, 2, 0, SCHEDULE, priority=9, **on), task_event(t + 30_000_000, 2, 0, EVICT, priority=9, **on)]
    found = interruptions.eviction_successor_priority(task_events(spark, rows + rows[:1])).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 1, 0, 0, 0, 100.0, 20.0), (9, 1, 0, 0, 0, 1, None, None)]


def plain_levels(values):
    """Every way to cut a series into levels."""
    n = len(values)
    penalty = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    cuts = [(0, *c) for k in range(n) for c in combinations(range(1, n), k)]
    cost = lambda c: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(c, (*c[1:], n)))
    least = min(map(cost, cuts))
    return list(min((c for c in cuts if cost(c) <= least * (1 + 1e-9) + 1e-18), key=lambda c: (len(c), c)))


def test_levels_match_every_possible_cut():
    rng = np.random.default_rng(9)
    series = [rng.integers(0, 5, n) + 20.0 * (np.arange(n) >= at) for n in range(1, 10) for at in (2, 5, 99)]
    series += [np.full(6, 100 / 3), np.array([0.0, 9, 0, 9]), np.array([1.0, 1, 1, 8, 8, 8, 1, 1, 1])]
    for values in series:
        assert changes.level_starts(values) == plain_levels(values), values


def test_a_jump_is_found_and_noise_is_not(spark):
    rng = random.Random(10)
    rows = [(WINDOW_START + day * DAY + i, 1, i, EVICT if rng.random() < (0.5 if priority and day >= 17 else 0.1) else FINISH, priority)
            for priority in (0, 1) for day in range(29) for i in range(300)]
    found = changes.eviction_rate_change_points(task_events(spark, rows + [(0, 1, 1, EVICT, 0)])).collect()
    assert [(r.priority, r.start_day, r.end_day, r.days) for r in sorted(found)] == [(0, 0, 28, 29), (1, 0, 16, 17), (1, 17, 28, 12)]
    assert sorted(found)[2].change_pct == pytest.approx(40, abs=5)


def test_machines_that_fail_together(spark):
    rng = random.Random(11)
    length = WINDOW_END - WINDOW_START
    alone = [(WINDOW_START + i * length // 300 + rng.randrange(length // 700), i, 1, 0.5, 0.5) for i in range(300)]
    assert changes.machines_failing_together(machine_events(spark, alone)).collect() == []
    # Eight machines fail within seconds of each other, around a full hour.
    hour = WINDOW_START + 3_600_000_000 * 50
    burst = [(hour + (i - 4) * 1_000_000, 1000 + i, 1, 0.5, 0.5) for i in range(8)]
    found = changes.machines_failing_together(machine_events(spark, alone + burst + burst)).collect()
    assert {r.machine_id for r in found} >= set(range(1000, 1008)) and len({r.burst_start for r in found}) == 1
    assert {(r.machines, r.machine_bursts) for r in found} == {(len(found), 1)} and found[0].expected_by_chance < 0.01
