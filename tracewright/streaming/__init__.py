"""Structured Streaming versions of the trace analyses, over shards arriving as files."""

from tracewright.streaming.analyses import (
    stream_eviction_rate_by_priority,
    stream_hourly_task_event_counts,
    stream_job_state_upsert,
    stream_kill_evict_rate_by_class,
    stream_reader,
    stream_shard_ingest,
    stream_task_event_dedup,
    stream_usage_sliding_cpu,
    stream_user_submit_sessions,
)

__all__ = [
    "stream_eviction_rate_by_priority",
    "stream_hourly_task_event_counts",
    "stream_job_state_upsert",
    "stream_kill_evict_rate_by_class",
    "stream_reader",
    "stream_shard_ingest",
    "stream_task_event_dedup",
    "stream_usage_sliding_cpu",
    "stream_user_submit_sessions",
]
