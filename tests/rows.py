"""Builders for small made-up trace rows used by the tests."""

from pyspark.sql.types import IntegerType, StructField, StructType

from tracewright import schema


def with_shard(s: StructType) -> StructType:
    return StructType(list(s.fields) + [StructField("shard", IntegerType())])


def task_event(time, job, index, event_type, priority=0, cls=0, machine=None, user="u1",
               shard=0, cpu=0.1, mem=0.1):
    return (time, None, job, index, machine, event_type, user, cls, priority, cpu, mem, 0.0, 0,
            shard)


TASK_EVENTS = with_shard(schema.TASK_EVENTS)


def task_events(spark, rows):
    return spark.createDataFrame([task_event(*r) if isinstance(r, tuple) and len(r) < 14 else r
                                  for r in rows], TASK_EVENTS)


def machine_events(spark, rows):
    """rows: (time, machine_id, event_type, cpu, memory); platform is made up."""
    return spark.createDataFrame([(t, m, e, "p1", c, mem) for t, m, e, c, mem in rows],
                                 schema.MACHINE_EVENTS)


def task_usage(spark, rows):
    """rows: (start, end, job, index, machine, cpu_rate, canonical_memory)."""
    full = [(s, e, j, i, m, c, mem) + (None,) * 13 + (0,) for s, e, j, i, m, c, mem in rows]
    return spark.createDataFrame(full, with_shard(schema.TASK_USAGE))
