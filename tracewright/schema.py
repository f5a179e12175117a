"""Schemas and event codes of the cluster trace tables.

Times are microseconds since the trace start held as ``bigint``. The value
``0`` means "before the window" and ``2**63 - 1`` means "after the window".
Capacities, requests and usage are normalised to the largest machine.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Sentinel times of the trace.
TIME_BEFORE = 0
TIME_AFTER = 9223372036854775807

# Observation window of the trace, in microseconds: 600 s after the start to 29 days later.
WINDOW_START = 600_000_000
WINDOW_END = 2_506_200_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000
HOURS_IN_WINDOW = 696  # hours 0..695

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Event types that count as a task failure when measuring wasted resources.
FAILURE_EVENTS = (FAIL, KILL, LOST)
# Event types that count as work taken away from a task.
KILL_OR_EVICT_EVENTS = (EVICT, KILL)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MACHINE_EVENTS = _struct(
    ("time", LongType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("platform_id", StringType()),
    ("cpu_capacity", DoubleType()),
    ("memory_capacity", DoubleType()),
)

JOB_EVENTS = _struct(
    ("time", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("job_name", StringType()),
    ("logical_job_name", StringType()),
)

TASK_EVENTS = _struct(
    ("time", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("priority", IntegerType()),
    ("cpu_request", DoubleType()),
    ("memory_request", DoubleType()),
    ("disk_request", DoubleType()),
    ("different_machine", IntegerType()),
)

TASK_USAGE = _struct(
    ("start_time", LongType()),
    ("end_time", LongType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("cpu_rate", DoubleType()),
    ("canonical_memory", DoubleType()),
    ("assigned_memory", DoubleType()),
    ("unmapped_page_cache", DoubleType()),
    ("total_page_cache", DoubleType()),
    ("max_memory", DoubleType()),
    ("disk_io_time", DoubleType()),
    ("local_disk_space", DoubleType()),
    ("max_cpu_rate", DoubleType()),
    ("max_disk_io_time", DoubleType()),
    ("cycles_per_instruction", DoubleType()),
    ("memory_accesses_per_instruction", DoubleType()),
    ("sample_portion", DoubleType()),
    ("aggregation_type", IntegerType()),
    ("sampled_cpu_usage", DoubleType()),
)

MACHINE_ATTRIBUTES = _struct(
    ("time", LongType()),
    ("machine_id", LongType()),
    ("attribute_name", StringType()),
    ("attribute_value", StringType()),
    ("attribute_deleted", IntegerType()),
)

TASK_CONSTRAINTS = _struct(
    ("time", LongType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("comparison_operator", IntegerType()),
    ("attribute_name", StringType()),
    ("attribute_value", StringType()),
)

# Raw CSV layouts of the four tables that arrive as comma-separated shards.
CSV_TABLES = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}

# Fields that must be present for a raw line to be loaded.
REQUIRED_FIELDS = {
    "machine_events": ("time", "machine_id", "event_type"),
    "job_events": ("time", "job_id", "event_type", "scheduling_class"),
    "task_events": ("time", "job_id", "task_index", "event_type", "scheduling_class", "priority"),
    "task_usage": ("start_time", "end_time", "job_id", "task_index", "machine_id"),
}

# Tables whose rows carry the number of the source shard they came from.
SHARDED_TABLES = ("job_events", "task_events", "task_usage")
