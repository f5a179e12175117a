"""Jobs that keep keyed state tables current as event data arrives.

A state table is stored as one mergeable partial state per key and part of the input
(a shard, or a week of machine events). Each run compares the parts of the input with those
merged before and merges only the parts that are new or have other rows, so a stop, a
repeated run or a part that arrives late, twice or mended never loses or doubles an event. All new
parts are merged in one pass, and nothing already merged is written again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators import state as ops
from tracewright.plans.common import input_dest
from tracewright.schema import DAY
from tracewright.sources import exists, read_table, store


def row_set_version(columns: list[str]) -> Column:
    """An aggregate that tells sets of rows apart, whatever their order: their number and the sum of their hashes.

    Hashes skip nulls, so each row is hashed together with where its nulls are.
    """
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")
    return F.concat_ws("_", F.count(F.lit(1)), F.sum(row_hash))


def merge_parts(events: DataFrame, part: Column, dest: str, partial) -> DataFrame:
    """Merges the new parts of ``events`` into the partial states at ``dest`` and returns all current ones.

    ``part`` numbers a row's part, and ``partial(events, ["part"])`` computes the mergeable states of each
    part. The list of parts, a few thousand numbers at most, is all that reaches Spark's driver.
    """
    spark = events.sparkSession
    parts = store(events.groupBy(part.alias("part")).agg(row_set_version(events.columns).alias("version")))
    states = partial(events.withColumn("part", part), ["part"]).join(parts, "part")
    # A part's folder names its version, so one that has changed is merged anew and its old states are passed over.
    merged = spark.read.schema(states.schema).parquet(dest) if exists(spark, dest) else None
    new = parts if merged is None else parts.join(merged.select("part", "version").distinct(), ["part", "version"], "left_anti")
    numbers = [r["part"] for r in new.collect()]
    if numbers or merged is None:
        fresh = partial(events.where(part.isin(numbers)).withColumn("part", part), ["part"]).join(parts, "part")
        (fresh.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "version").parquet(dest))
    return spark.read.schema(states.schema).parquet(dest).join(parts, ["part", "version"], "left_semi")


def machine_state_merge(spark: SparkSession, root: str, days_per_part: int = 7, dest: str = None) -> DataFrame:
    """Merges machine events into a machine table, a few days of events per part."""
    dest = dest or input_dest(spark, f"state/machine_state_{days_per_part}_days", root)
    events = read_table(spark, root, "machine_events",
                        ["time", "machine_id", "event_type", "cpu_capacity", "memory_capacity"])
    part = F.floor(F.col("time") / F.lit(days_per_part * DAY)).cast("long")
    return ops.machine_state_view(ops.merge_states(
        merge_parts(events, part, dest, ops.machine_state_partial), ops.MACHINE_KEY))


def task_state_upsert(spark: SparkSession, root: str, dest: str = None) -> DataFrame:
    """Merges task events into a task table, shard by shard; only new shards are read in full."""
    dest = dest or input_dest(spark, "state/task_state", root)
    events = read_table(spark, root, "task_events")
    return ops.task_state_view(ops.merge_states(
        merge_parts(events, F.col("shard"), dest, ops.task_state_partial), ops.TASK_KEY))
