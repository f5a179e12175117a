"""DuckDB reference SQL for tasks that machines lose. It pairs rows freely, unlike the jobs themselves."""

EVICTION_SUCCESSOR_PRIORITY_SQL = """
with rows as (select distinct machine_id, time, event_type, priority, job_id, task_index from task_events
              where machine_id is not null and time not in (0, 9223372036854775807)),
found as (select e.priority, e.time, (
            select first({'p': s.priority, 't': s.time} order by s.time, s.priority desc) from rows s
            where s.event_type = 1 and s.machine_id = e.machine_id and s.time >= e.time
              and (s.job_id, s.task_index) <> (e.job_id, e.task_index)) as s
          from rows e where e.event_type = 2)
select priority, count(*) as evictions, count(*) filter (s.p > priority) as higher_priority,
  count(*) filter (s.p = priority) as same_priority, count(*) filter (s.p < priority) as lower_priority,
  count(*) filter (s is null) as no_successor,
  100.0 * count(*) filter (s.p > priority) / nullif(count(s), 0) as higher_pct, avg((s.t - time) / 1e6) as avg_gap_seconds
from found group by priority
"""

MACHINE_REMOVAL_INTERRUPTED_TASKS_SQL = """
with removals as (select distinct machine_id, time as removal_time from machine_events
                  where event_type = 1 and time not in (0, 9223372036854775807)),
tasks as (select job_id, task_index, coalesce(max(cpu_request), 0) as cpu, coalesce(max(memory_request), 0) as memory,
            max(time) filter (event_type = 1 and time < 9223372036854775807) as last_schedule
          from task_events group by all),
latest as (select r.machine_id, r.removal_time, e.job_id, e.task_index,
             arg_max({'e': e.event_type, 'm': e.machine_id}, (e.time, e.event_type, coalesce(e.machine_id, -1))) as last
           from removals r join task_events e on e.time < r.removal_time and e.event_type between 1 and 6
           where exists (select 1 from task_events s where s.job_id = e.job_id and s.task_index = e.task_index
                         and s.machine_id = r.machine_id)
           group by all),
interrupted as (select * from latest join tasks using (job_id, task_index) where last.e = 1 and last.m = machine_id)
select r.machine_id, r.removal_time, count(i.job_id) as interrupted_tasks, coalesce(sum(cpu), 0) as cpu_requested,
  coalesce(sum(memory), 0) as memory_requested, count(*) filter (last_schedule > r.removal_time) as rescheduled_tasks
from removals r left join interrupted i using (machine_id, removal_time) group by r.machine_id, r.removal_time
"""

TASK_SURVIVAL_BY_PRIORITY_SQL = """
with starts as (select job_id, task_index, time, max(priority) as priority from task_events
                where event_type = 1 and time > 0 and time < 2506200000000 group by all),
lengths as (select s.priority, (coalesce(min(e.time), 2506200000000) - s.time) // 60000000 as length,
              coalesce(arg_min(e.event_type, (e.time, e.event_type)) = 2, false) as evicted
            from starts s left join task_events e on e.job_id = s.job_id and e.task_index = s.task_index
              and e.event_type between 2 and 6 and e.time > s.time and e.time < 2506200000000
            group by s.job_id, s.task_index, s.time, s.priority),
steps as (select priority, length as minutes, count(*) filter (evicted) as evictions,
            (select count(*) from lengths l where l.priority = g.priority and l.length >= g.length) as at_risk
          from lengths g group by priority, length having count(*) filter (evicted) > 0)
select priority, minutes, at_risk, evictions, 100 * product(1 - evictions / at_risk) over (
  partition by priority order by minutes) as survival_pct
from steps
"""
