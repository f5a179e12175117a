"""The estimates stay within their stated error bounds of the exact answers."""

import math

import pytest

from tracewright.operators import approximate_sql
from tracewright.plans import approximate, scheduling

from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_tasks_within_five_percent(spark, folder):
    got = {r.scheduling_class: r.approx_tasks
           for r in approximate.approx_distinct_tasks_by_class(spark, folder).collect()}
    exact = dict(duck(folder).sql(approximate_sql.EXACT_DISTINCT_TASKS_BY_CLASS_SQL).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, folder):
    values = {}
    for p, v in duck(folder).sql(approximate_sql.USAGE_VALUES_BY_PRIORITY_SQL).fetchall():
        values.setdefault(p, []).append(v)
    rows = approximate.approx_usage_quantiles_by_priority(spark, folder).collect()
    assert {r.priority for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.priority])
        n = len(vs)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (r.priority, q, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, folder):
    exact = {u: (n, total) for u, n, total in
             duck(folder).sql(approximate_sql.EXACT_USER_EVENTS_SQL).fetchall()}
    total = next(iter(exact.values()))[1]
    got = {r.user_name: r.approx_events
           for r in approximate.approx_top_users_by_events(spark, folder).collect()}
    for user, (n, _) in exact.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.009 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user][0]) <= 0.001 * total


def test_sampled_error_covers_the_exact_rate(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {r.priority: r for r in scheduling.eviction_rate_by_priority(spark, root).collect()}
    rows = approximate.sampled_eviction_rate_by_priority(spark, root).collect()
    assert {r.priority for r in rows} <= set(exact) and len(rows) >= len(exact) - 2
    near = [abs(r.eviction_pct - exact[r.priority].eviction_pct) <= 3 * r.stderr_pct + 0.1 for r in rows]
    assert sum(near) >= len(rows) - 1
    assert sum(r.sampled_events for r in rows) < 0.2 * sum(r.events for r in exact.values())
