"""DuckDB reference SQL for machines that fail together."""

MACHINES_FAILING_TOGETHER_SQL = """
with removals as (select distinct machine_id, time from machine_events
                  where event_type = 1 and time >= 600000000 and time < 2506200000000),
gaps as (select *, count(*) over () as n, time - lag(time) over (order by time, machine_id) as gap from removals),
runs as (select *, count(*) filter (gap is null or gap > 0.1 * (2506200000000 - 600000000) / n) over (
           order by time, machine_id) as run from gaps),
bursts as (select run, min(time) as burst_start, max(time) as burst_end, count(distinct machine_id) as machines,
             any_value(n) * power(1 - exp(-0.1), count(distinct machine_id) - 1) as expected_by_chance
           from runs group by run having expected_by_chance < 0.01),
members as (select distinct run, machine_id from runs)
select burst_start, machine_id, burst_end, machines, expected_by_chance,
  count(*) over (partition by machine_id) as machine_bursts
from bursts join members using (run)
"""
