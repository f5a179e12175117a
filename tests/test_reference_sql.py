"""Every job with reference SQL returns the same rows as that SQL run by DuckDB
over the same tables: the small scale and the set with nulls, repeats and
repeated keys."""

import os

import pytest

from tracewright.operators import (attributes_sql, changes_sql, export_sql, graph_sql, hotspots_sql, hygiene_sql,
                                   ingest_sql, interruptions_sql, lifecycle_sql, machines_sql, scheduling_sql,
                                   sizing_sql, state_sql, timeline_sql, usage_sql)
from tracewright.plans import (attributes, export, graph, hotspots, hygiene, ingest, interruptions, lifecycle,
                               machines, scheduling, sizing, state, timeline, usage)

from oracle import duck, same_rows

CASES = {
    "machine_removal_loss_report": (machines.machine_removal_loss_report,
                                    machines_sql.MACHINE_REMOVAL_LOSS_REPORT_SQL),
    "machine_lifecycle_cpu": (machines.machine_lifecycle_cpu,
                              machines_sql.MACHINE_LIFECYCLE_CPU_SQL),
    "machine_lifecycle_memory": (machines.machine_lifecycle_memory,
                                 machines_sql.MACHINE_LIFECYCLE_MEMORY_SQL),
    "cpu_loss_all_removals": (machines.cpu_loss_all_removals,
                              machines_sql.CPU_LOSS_ALL_REMOVALS_SQL),
    "cpu_loss_maintenance": (machines.cpu_loss_maintenance, machines_sql.CPU_LOSS_MAINTENANCE_SQL),
    "cpu_loss_failures": (machines.cpu_loss_failures, machines_sql.CPU_LOSS_FAILURES_SQL),
    "memory_loss_maintenance": (machines.memory_loss_maintenance,
                                machines_sql.MEMORY_LOSS_MAINTENANCE_SQL),
    "machine_configurations": (machines.machine_configurations,
                               machines_sql.MACHINE_CONFIGURATIONS_SQL),
    "machine_cpu_distribution": (machines.machine_cpu_distribution,
                                 machines_sql.MACHINE_CPU_DISTRIBUTION_SQL),
    "machine_memory_distribution": (machines.machine_memory_distribution,
                                    machines_sql.MACHINE_MEMORY_DISTRIBUTION_SQL),
    "machine_capacity_distribution_report": (
        machines.machine_capacity_distribution_report,
        machines_sql.MACHINE_CAPACITY_DISTRIBUTION_REPORT_SQL),
    "machine_failure_rate_by_platform": (machines.machine_failure_rate_by_platform,
                                         machines_sql.MACHINE_FAILURE_RATE_BY_PLATFORM_SQL),
    "eviction_rate_by_priority": (scheduling.eviction_rate_by_priority,
                                  scheduling_sql.EVICTION_RATE_BY_PRIORITY_SQL),
    "eviction_rate_evicted_only": (scheduling.eviction_rate_evicted_only,
                                   scheduling_sql.EVICTION_RATE_EVICTED_ONLY_SQL),
    "eviction_rate_by_priority_and_class": (
        scheduling.eviction_rate_by_priority_and_class,
        scheduling_sql.EVICTION_RATE_BY_PRIORITY_AND_CLASS_SQL),
    "eviction_rate_per_job": (scheduling.eviction_rate_per_job,
                              scheduling_sql.EVICTION_RATE_PER_JOB_SQL),
    "priority_eviction_daily": (scheduling.priority_eviction_daily,
                                scheduling_sql.PRIORITY_EVICTION_DAILY_SQL),
    "events_at_priority": (scheduling.events_at_priority, scheduling_sql.EVENTS_AT_PRIORITY_SQL),
    "task_class_distribution": (scheduling.task_class_distribution,
                                scheduling_sql.TASK_CLASS_DISTRIBUTION_SQL),
    "task_class_distribution_as_coded": (scheduling.task_class_distribution_as_coded,
                                         scheduling_sql.TASK_CLASS_DISTRIBUTION_AS_CODED_SQL),
    "job_class_distribution": (scheduling.job_class_distribution,
                               scheduling_sql.JOB_CLASS_DISTRIBUTION_SQL),
    "shard_class_distribution": (scheduling.shard_class_distribution,
                                 scheduling_sql.SHARD_CLASS_DISTRIBUTION_SQL),
    "kill_evict_event_rate": (scheduling.kill_evict_event_rate,
                              scheduling_sql.KILL_EVICT_EVENT_RATE_SQL),
    "kill_evict_event_rate_as_coded": (scheduling.kill_evict_event_rate_as_coded,
                                       scheduling_sql.KILL_EVICT_EVENT_RATE_AS_CODED_SQL),
    "kill_evict_task_share": (scheduling.kill_evict_task_share,
                              scheduling_sql.KILL_EVICT_TASK_SHARE_SQL),
    "top_users_by_evictions": (scheduling.top_users_by_evictions,
                               scheduling_sql.TOP_USERS_BY_EVICTIONS_SQL),
    "top_jobs_by_task_count": (scheduling.top_jobs_by_task_count,
                               scheduling_sql.TOP_JOBS_BY_TASK_COUNT_SQL),
    "task_usage_totals": (usage.task_usage_totals, usage_sql.TASK_USAGE_TOTALS_SQL),
    "failed_tasks": (usage.failed_tasks, usage_sql.FAILED_TASKS_SQL),
    "failed_task_usage_rows": (usage.failed_task_usage_rows, usage_sql.FAILED_TASK_USAGE_ROWS_SQL),
    "failed_task_resource_loss": (usage.failed_task_resource_loss,
                                  usage_sql.FAILED_TASK_RESOURCE_LOSS_SQL),
    "failed_task_resource_loss_as_coded": (usage.failed_task_resource_loss_as_coded,
                                           usage_sql.FAILED_TASK_RESOURCE_LOSS_AS_CODED_SQL),
    "time_weighted_task_usage": (usage.time_weighted_task_usage,
                                 usage_sql.TIME_WEIGHTED_TASK_USAGE_SQL),
    "failed_task_cpu_seconds": (usage.failed_task_cpu_seconds,
                                usage_sql.FAILED_TASK_CPU_SECONDS_SQL),
    "usage_after_failure": (usage.usage_after_failure, usage_sql.USAGE_AFTER_FAILURE_SQL),
    "request_vs_usage_by_class": (usage.request_vs_usage_by_class,
                                  usage_sql.REQUEST_VS_USAGE_BY_CLASS_SQL),
    "user_usage_share": (usage.user_usage_share, usage_sql.USER_USAGE_SHARE_SQL),
    "task_usage_without_events": (usage.task_usage_without_events,
                                  usage_sql.TASK_USAGE_WITHOUT_EVENTS_SQL),
    "task_final_outcome_by_class": (lifecycle.task_final_outcome_by_class,
                                    lifecycle_sql.TASK_FINAL_OUTCOME_BY_CLASS_SQL),
    "job_outcome_by_class": (lifecycle.job_outcome_by_class,
                             lifecycle_sql.JOB_OUTCOME_BY_CLASS_SQL),
    "task_wait_time_by_priority": (lifecycle.task_wait_time_by_priority,
                                   lifecycle_sql.TASK_WAIT_TIME_BY_PRIORITY_SQL),
    "task_runtime_by_outcome": (lifecycle.task_runtime_by_outcome,
                                lifecycle_sql.TASK_RUNTIME_BY_OUTCOME_SQL),
    "task_reschedule_counts": (lifecycle.task_reschedule_counts,
                               lifecycle_sql.TASK_RESCHEDULE_COUNTS_SQL),
    "task_resubmission_chains": (lifecycle.task_resubmission_chains,
                                 lifecycle_sql.TASK_RESUBMISSION_CHAINS_SQL),
    "task_colocation_per_job": (lifecycle.task_colocation_per_job,
                                lifecycle_sql.TASK_COLOCATION_PER_JOB_SQL),
    "shard_row_counts": (hygiene.shard_row_counts, hygiene_sql.SHARD_ROW_COUNTS_SQL),
    "task_event_pruned_read": (hygiene.task_event_pruned_read,
                               hygiene_sql.TASK_EVENT_PRUNED_READ_SQL),
    "event_log_dedup": (hygiene.event_log_dedup, hygiene_sql.EVENT_LOG_DEDUP_SQL),
    "late_row_audit": (hygiene.late_row_audit, hygiene_sql.LATE_ROW_AUDIT_SQL),
    "job_task_consistency": (hygiene.job_task_consistency, hygiene_sql.JOB_TASK_CONSISTENCY_SQL),
    "class_mismatch_tasks": (hygiene.class_mismatch_tasks, hygiene_sql.CLASS_MISMATCH_TASKS_SQL),
    "machine_downtime_share": (timeline.machine_downtime_share,
                               timeline_sql.MACHINE_DOWNTIME_SHARE_SQL),
    "cluster_capacity_timeline": (timeline.cluster_capacity_timeline,
                                  timeline_sql.CLUSTER_CAPACITY_TIMELINE_SQL),
    "machine_capacity_history": (timeline.machine_capacity_history,
                                 timeline_sql.MACHINE_CAPACITY_HISTORY_SQL),
    "machine_hourly_utilization": (timeline.machine_hourly_utilization,
                                   timeline_sql.MACHINE_HOURLY_UTILIZATION_SQL),
    "machine_attribute_snapshot": (attributes.machine_attribute_snapshot,
                                   attributes_sql.MACHINE_ATTRIBUTE_SNAPSHOT_SQL),
    "constraint_matching_machines": (attributes.constraint_matching_machines,
                                     attributes_sql.CONSTRAINT_MATCHING_MACHINES_SQL),
    "unsatisfiable_constraint_tasks": (attributes.unsatisfiable_constraint_tasks,
                                       attributes_sql.UNSATISFIABLE_CONSTRAINT_TASKS_SQL),
    "raw_shard_line_counts": (ingest.raw_shard_line_counts, ingest_sql.RAW_SHARD_LINE_COUNTS_SQL),
    "ingest_rejected_lines": (ingest.ingest_rejected_lines, ingest_sql.INGEST_REJECTED_LINES_SQL),
    "trace_shard_ingest": (ingest.trace_shard_ingest, ingest_sql.TRACE_SHARD_INGEST_SQL),
    "machine_state_merge": (state.machine_state_merge, state_sql.MACHINE_STATE_MERGE_SQL),
    "task_state_upsert": (state.task_state_upsert, state_sql.TASK_STATE_UPSERT_SQL),
    "job_machine_components": (graph.job_machine_components, graph_sql.JOB_MACHINE_COMPONENTS_SQL),
    "eviction_successor_priority": (interruptions.eviction_successor_priority,
                                    interruptions_sql.EVICTION_SUCCESSOR_PRIORITY_SQL),
    "machine_removal_interrupted_tasks": (interruptions.machine_removal_interrupted_tasks,
                                          interruptions_sql.MACHINE_REMOVAL_INTERRUPTED_TASKS_SQL),
    "machines_failing_together": (interruptions.machines_failing_together,
                                  changes_sql.MACHINES_FAILING_TOGETHER_SQL),
    "task_survival_by_priority": (interruptions.task_survival_by_priority,
                                  interruptions_sql.TASK_SURVIVAL_BY_PRIORITY_SQL),
    "cluster_allocation_timeline": (timeline.cluster_allocation_timeline,
                                    timeline_sql.CLUSTER_ALLOCATION_TIMELINE_SQL),
    "machine_overcommitment_report": (sizing.machine_overcommitment_report,
                                      sizing_sql.MACHINE_OVERCOMMITMENT_REPORT_SQL),
    "request_usage_correlation": (sizing.request_usage_correlation,
                                  sizing_sql.REQUEST_USAGE_CORRELATION_SQL),
    "request_rightsizing_report": (sizing.request_rightsizing_report,
                                   sizing_sql.REQUEST_RIGHTSIZING_REPORT_SQL),
    "job_straggler_report": (hotspots.job_straggler_report,
                             hotspots_sql.JOB_STRAGGLER_REPORT_SQL),
    "machine_failure_hotspots": (hotspots.machine_failure_hotspots,
                                 hotspots_sql.MACHINE_FAILURE_HOTSPOTS_SQL),
    "noisy_neighbour_report": (hotspots.noisy_neighbour_report,
                               hotspots_sql.NOISY_NEIGHBOUR_REPORT_SQL),
    "report_export": (export.report_export, export_sql.REPORT_EXPORT_SQL),
}


# TEST_SCALES picks the table sets (default: the smallest scale and the odd set).
SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    folder, con = tables
    got = job(spark, folder).collect()
    expected = con.sql(sql).fetchall()
    assert same_rows(got, expected), name
