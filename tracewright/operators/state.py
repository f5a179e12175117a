"""Keyed state tables kept current by merging batches of events.

Each table holds, per key, partial aggregates that merge associatively: the
latest row by some ordering is a ``max`` over a struct whose first field is
the ordering, and counts add. Merging is therefore one aggregation over partial
states, and the final view does not depend on how the events were split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.schema import MACHINE_ADD, MACHINE_REMOVE, SUBMIT

MACHINE_KEY = ["machine_id"]
TASK_KEY = ["job_id", "task_index"]
JOB_KEY = ["job_id"]


def _latest(value: str, order: str = "time", where=None):
    """Struct (order, value) whose max is the latest non-null value, ties to the larger value."""
    cond = F.col(value).isNotNull() if where is None else where & F.col(value).isNotNull()
    return F.max(F.when(cond, F.struct(F.col(order).alias("t"), F.col(value).alias("v"))))


def machine_state_partial(machine_events: DataFrame, by: list) -> DataFrame:
    """Per machine (and the columns in ``by``), the mergeable state of some machine events."""
    ar = F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE)
    return machine_events.groupBy(*by, *MACHINE_KEY).agg(
        _latest("event_type", where=ar).alias("ar"),
        _latest("cpu_capacity").alias("cpu"),
        _latest("memory_capacity").alias("mem"),
        F.max("time").alias("last_event_time"))


def merge_states(states: DataFrame, keys: list) -> DataFrame:
    """One state per key from partial ones: the latest of each value, and event counts added up."""
    values = [c for c in states.columns if c not in {*keys, "part", "version"}]
    return states.groupBy(*keys).agg(
        *[(F.sum(c) if c == "events" else F.max(c)).alias(c) for c in values])


def machine_state_view(state: DataFrame) -> DataFrame:
    """``machine_id, state, cpu_capacity, memory_capacity, last_event_time``.

    ``state`` is 'up' when the latest ADD or REMOVE is an ADD, 'down' when it
    is a REMOVE, and null for a machine seen only in UPDATE rows.
    """
    last = F.col("ar.v")
    return state.select(
        "machine_id",
        F.when(last == MACHINE_ADD, F.lit("up")).when(last == MACHINE_REMOVE, F.lit("down"))
        .alias("state"),
        F.col("cpu.v").alias("cpu_capacity"),
        F.col("mem.v").alias("memory_capacity"),
        "last_event_time")


def task_state_partial(task_events: DataFrame, by: list) -> DataFrame:
    """Per task (and the columns in ``by``), the mergeable state of some task events.

    Exact repeats are counted once. A repeat carries the same shard as its
    original, so parts made of whole shards never share a row and their
    distinct counts add up.
    """
    last = F.max(F.struct(F.col("time").alias("t"), F.col("event_type").alias("v")))
    return task_events.repartition(*TASK_KEY).dropDuplicates().groupBy(*by, *TASK_KEY).agg(
        last.alias("last"),
        _latest("machine_id").alias("machine"),
        F.count(F.lit(1)).alias("events"),
        _latest("priority").alias("prio"),
        _latest("scheduling_class").alias("cls"))


def task_state_view(state: DataFrame) -> DataFrame:
    """``job_id, task_index, last_event_type, last_time, last_machine_id, events,
    priority, scheduling_class``."""
    return state.select(
        "job_id", "task_index",
        F.col("last.v").alias("last_event_type"), F.col("last.t").alias("last_time"),
        F.col("machine.v").alias("last_machine_id"),
        F.col("events").cast("bigint").alias("events"),
        F.col("prio.v").alias("priority"), F.col("cls.v").alias("scheduling_class"))


def job_submit_state(job_events: DataFrame) -> DataFrame:
    """Per job, the state to keep over a stream of job events; any order and repeats give the same.

    A job has a handful of events, so its distinct rows are kept to count them.
    """
    def latest(value):
        return F.max(F.when(F.col(value).isNotNull(), F.struct("time", "event_type", value)))
    return job_events.groupBy(*JOB_KEY).agg(
        latest("scheduling_class").alias("last"), latest("user_name").alias("user"),
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("submit_time"),
        F.size(F.collect_set(F.struct(*job_events.columns))).cast("bigint").alias("events"))


def job_state_view(state: DataFrame) -> DataFrame:
    """``job_id, last_event_type, last_time, scheduling_class, user_name, submit_time, events``."""
    return state.select(
        "job_id", F.col("last.event_type").alias("last_event_type"), F.col("last.time").alias("last_time"),
        "last.scheduling_class", "user.user_name", "submit_time", "events")
