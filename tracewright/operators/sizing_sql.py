"""DuckDB reference SQL for requests against capacity and use. It pairs rows freely, unlike the jobs themselves."""

MACHINE_OVERCOMMITMENT_REPORT_SQL = """
with requests as (select job_id, task_index, coalesce(max(cpu_request), 0)::decimal(28,18) as cpu,
                    coalesce(max(memory_request), 0)::decimal(28,18) as memory from task_events group by all),
states as (select job_id, task_index, time, arg_max({'e': event_type, 'm': machine_id},
             (event_type, coalesce(machine_id, -1))) as s
           from task_events where event_type between 0 and 6 and time < 9223372036854775807 group by all),
spans as (select *, s.m as machine_id, s.e as event_type, greatest(time, 600000000) as a,
            least(coalesce(lead(time) over (partition by job_id, task_index order by time), 2506200000000), 2506200000000) as b
          from states),
running as (select machine_id, a, b, cpu, memory from spans join requests using (job_id, task_index)
            where event_type = 1 and machine_id is not null and a < b),
instants as (select machine_id, a as t from running union select machine_id, b from running
             union select machine_id, time from machine_events where time > 600000000 and time < 2506200000000),
parts as (select machine_id, t, lead(t) over (partition by machine_id order by t) as u from instants),
sums as (select p.machine_id, p.t, (p.u - p.t) / 3.6e9 as hours, sum(cpu)::double as cpu, sum(memory)::double as memory
         from parts p join running r on r.machine_id = p.machine_id and r.a <= p.t and r.b > p.t
         where p.u is not null group by all),
known as (select *,
    (select first(cpu_capacity order by time desc, cpu_capacity desc) from machine_events m
     where m.machine_id = s.machine_id and m.time <= s.t and cpu_capacity is not null) as cpu_has,
    (select first(memory_capacity order by time desc, memory_capacity desc) from machine_events m
     where m.machine_id = s.machine_id and m.time <= s.t and memory_capacity is not null) as memory_has
  from sums s),
totals as (select machine_id, sum(hours) as busy, coalesce(sum(hours) filter (cpu > cpu_has + 1e-9), 0) as cpu_over,
             coalesce(sum(hours) filter (memory > memory_has + 1e-9), 0) as memory_over, max(cpu) as cpu, max(memory) as memory
           from known group by machine_id)
select machine_id, busy, cpu_over, memory_over, 100 * cpu_over / busy, 100 * memory_over / busy, cpu, memory from totals
"""

REQUEST_USAGE_CORRELATION_SQL = """
with requests as (select job_id, task_index, max(cpu_request) as cpu, max(memory_request) as memory from task_events group by all),
used as (select job_id, task_index, round(avg(cpu_rate), 9) as cpu, round(avg(canonical_memory), 9) as memory
         from (select distinct * from task_usage) group by all),
tasks as (select 'cpu' as resource, r.cpu as x, u.cpu as y from requests r join used u using (job_id, task_index)
          union all select 'memory', r.memory, u.memory from requests r join used u using (job_id, task_index)),
ranked as (select *, rank() over (partition by resource order by x) + (count(*) over (partition by resource, x) - 1) / 2 as rx,
             rank() over (partition by resource order by y) + (count(*) over (partition by resource, y) - 1) / 2 as ry
           from tasks where x is not null and y is not null)
select resource, count(x) as tasks, case when min(x) < max(x) and min(y) < max(y) then corr(x, y) end as value_correlation,
  case when min(x) < max(x) and min(y) < max(y) then corr(rx, ry) end as rank_correlation
from (values ('cpu'), ('memory')) names(resource) left join ranked using (resource) group by resource
"""

REQUEST_RIGHTSIZING_REPORT_SQL = """
with requests as (select job_id, task_index, max(cpu_request) as cpu, max(memory_request) as memory from task_events group by all),
peaks as (select job_id, task_index, max(cpu_rate) as cpu, max(canonical_memory) as memory from task_usage group by all),
programs as (select distinct logical_job_name, job_id from job_events where logical_job_name is not null),
tasks as (select g.*, r.cpu as cpu_r, r.memory as memory_r, p.cpu as cpu_p, p.memory as memory_p
          from programs g join requests r using (job_id) join peaks p using (job_id, task_index)
          where r.cpu + r.memory + p.cpu + p.memory is not null),
sums as (select logical_job_name, count(distinct job_id) as jobs, count(*) as tasks, avg(cpu_r) as cpu_r, avg(memory_r) as memory_r,
           list_sort(list(cpu_p))[((count(*) * 95 + 99) // 100)::int] as cpu_n,
           list_sort(list(memory_p))[((count(*) * 95 + 99) // 100)::int] as memory_n,
           count(*) filter (cpu_p > cpu_r) as cpu_s, count(*) filter (memory_p > memory_r) as memory_s
         from tasks group by logical_job_name)
select logical_job_name, jobs, tasks, cpu_r, cpu_n, 100 * cpu_n / nullif(cpu_r, 0), cpu_s,
  memory_r, memory_n, 100 * memory_n / nullif(memory_r, 0), memory_s
from sums
"""
