"""Hand-checked small inputs for the rules that are easy to get wrong."""

import pytest

from tracewright.operators import machines, scheduling, usage
from tracewright.schema import EVICT, FAIL, FINISH, KILL, LOST, SCHEDULE, SUBMIT

from rows import machine_events, task_events, task_usage


def test_kill_evict_rate_both_readings(spark):
    te = task_events(spark, [(1, 1, 0, EVICT), (2, 1, 0, KILL), (3, 1, 0, FINISH),
                             (4, 1, 0, SUBMIT)])
    documented = scheduling.kill_evict_event_rate(te).first()
    as_coded = scheduling.kill_evict_event_rate(te, as_coded=True).first()
    assert (documented.hits, documented.events) == (2, 4)
    assert documented.rate_pct == pytest.approx(50.0)
    assert as_coded.rate_pct == pytest.approx(100 * 2 / 6)


def test_task_class_distribution_counts_tasks_or_jobs(spark):
    te = task_events(spark, [(1, 1, 0, SUBMIT), (1, 1, 1, SUBMIT), (1, 1, 1, SUBMIT),
                             (1, 2, 0, SUBMIT, 0, 1)])
    tasks = {r.scheduling_class: r.entities
             for r in scheduling.task_class_distribution(te).collect()}
    jobs = {r.scheduling_class: r.entities
            for r in scheduling.task_class_distribution(te, as_coded=True).collect()}
    assert tasks == {0: 2, 1: 1}
    assert jobs == {0: 1, 1: 1}


def test_failed_task_usage_once_or_per_failure_type(spark):
    te = task_events(spark, [(1, 1, 0, FAIL), (2, 1, 0, KILL), (3, 1, 0, KILL),
                             (4, 2, 0, LOST), (5, 3, 0, EVICT)])
    tu = task_usage(spark, [(0, 10, 1, 0, 9, 0.5, 0.25), (10, 20, 1, 0, 9, 0.5, None),
                            (0, 10, 2, 0, 9, 1.0, 1.0), (0, 10, 3, 0, 9, 8.0, 8.0)])
    once = usage.failed_task_resource_loss(tu, te).first()
    coded = usage.failed_task_resource_loss(tu, te, as_coded=True).first()
    assert (once.cpu_lost, once.memory_lost) == (2.0, 1.25)
    assert (coded.cpu_lost, coded.memory_lost) == (3.0, 1.5)


def test_removal_loss_uses_earliest_capacity_and_maintenance_rule(spark):
    me = machine_events(spark, [
        (30, 1, 0, 0.5, 0.5), (0, 1, 0, 1.0, 1.0), (10, 1, 1, 0.25, 0.25),
        (20, 1, 2, 0.75, 0.75),                      # update: takes no part
        (0, 2, 0, 0.5, None), (5, 2, 1, None, None),  # blank removal is dropped
        (0, 3, 0, 1.0, 1.0), (9, 3, 1, 1.0, 1.0)])   # removed for good
    life = {r.machine_id: r for r in machines.machine_lifecycle(me, "cpu").collect()}
    assert (life[1].removes, life[1].adds, life[1].capacity) == (1, 2, 1.0)
    assert (life[2].removes, life[2].adds) == (0, 1)
    report = machines.machine_removal_loss_report(me).first()
    # added = 2*1.0 + 0.5 + 1.0; lost = 1.0 + 1.0; maintenance only on machine 1
    assert report.cpu_loss_all_pct == pytest.approx(100 * 2.0 / 3.5)
    assert report.cpu_loss_maintenance_pct == pytest.approx(100 * 1.0 / 3.5)
    assert report.cpu_loss_all_pct == pytest.approx(
        report.cpu_loss_maintenance_pct + report.cpu_loss_failures_pct)


def test_capacity_distribution_keeps_null_memory_as_a_group(spark):
    me = machine_events(spark, [(0, 1, 0, 0.5, None), (0, 2, 0, 0.5, 0.5), (0, 2, 0, 0.5, 0.5),
                                (0, 3, 0, None, 0.5)])
    mem = {r.memory_capacity: (r.machines, r.share_pct)
           for r in machines.machine_memory_distribution(me).collect()}
    assert mem == {None: (1, 50.0), 0.5: (1, 50.0)}


def test_eviction_rate_keeps_or_drops_zero_groups(spark):
    te = task_events(spark, [(1, 1, 0, EVICT, 3), (2, 1, 0, SCHEDULE, 3), (3, 2, 0, SUBMIT, 9)])
    all_rows = {r.priority: r.eviction_pct
                for r in scheduling.eviction_rate_by_priority(te).collect()}
    evicted = {r.priority for r in scheduling.eviction_rate_evicted_only(te).collect()}
    assert all_rows == {3: 50.0, 9: 0.0}
    assert evicted == {3}


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    te = spark.read.parquet(f"{data_dir}/odd/task_events.parquet")
    a = sorted(scheduling.kill_evict_task_share(te).collect())
    b = sorted(scheduling.kill_evict_task_share(te.repartition(13, "event_type")).collect())
    assert a == b


def test_class_shares_sum_to_100(spark, data_dir):
    te = spark.read.parquet(f"{data_dir}/sf0.001/task_events.parquet")
    shares = [r.share_pct for r in scheduling.task_class_distribution(te).collect()]
    assert sum(shares) == pytest.approx(100.0)
