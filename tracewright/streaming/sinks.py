"""Running streaming queries to durable results, restartably.

Every query keeps its progress (and any aggregation state) in a checkpoint
folder, so a restart after a stop resumes where it left off. Spark replays an
unfinished micro-batch with the same batch id; each batch writes to a folder of its
own, named by that id, so a replay replaces only itself and readers never see a
result half written.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tracewright.sources.stored import make_folder, remove_own

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Batches between two merges of the results in update mode, and between a result's replacement and removal.
MERGE_EVERY = 20


@dataclass
class RunningStream:
    """A continuous query, and ``read()`` for its result so far."""
    query: StreamingQuery
    read: Callable[[], DataFrame]


def run_stream(writer, dest: str, read: Callable[[], DataFrame], until_done: bool):
    """Starts a query with its checkpoint under ``dest``.

    Runs until the files present are consumed and returns the result, or, without
    ``until_done``, returns a :class:`RunningStream` at once.
    """
    writer = writer.option("checkpointLocation", f"{dest}/checkpoint")
    if not until_done:
        return RunningStream(writer.start(), read)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read()


def write_batches(result: DataFrame, dest: str, mode: str, keys=None):
    """A writer of each batch's rows to ``dest/result/batch=<id>``.

    Aggregation state is kept on disk by RocksDB, so it may outgrow the executors' memory. Results stay level on
    disk: in complete mode each batch replaces the ones before, and in update mode every ``MERGE_EVERY`` th writes the
    newest row of each of ``keys`` again and replaces them. What a query has written and replaced is removed after as many
    more batches, when readers have long moved on.
    """
    spark = result.sparkSession
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    make_folder(spark, f"{dest}/result")
    written, replaced = [], []

    def write(batch: DataFrame, batch_id: int):
        # The query calls for a batch only when the one before is committed, so what that one replaced isn't read again.
        while replaced and replaced[0][0] <= batch_id - MERGE_EVERY:
            remove_own(spark, replaced.pop(0)[1])
        folder, merges = f"{dest}/result/batch={batch_id}", mode == "complete"
        if mode == "update" and batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            earlier = results(spark, dest, batch.schema).where(F.col("batch") < batch_id)
            batch = newest_rows(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id).cast("long"))), keys)
            merges = True
        batch.write.mode("overwrite").parquet(folder)
        if merges:
            replaced.extend((batch_id, old) for old in written if old != folder)
            written.clear()
        written.append(folder)
    return result.writeStream.outputMode(mode).foreachBatch(write)


def results(spark: SparkSession, dest: str, schema: StructType) -> DataFrame:
    """All batches written so far, with their number as ``batch``; none if no file has arrived yet."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{dest}/result")


def newest_rows(rows: DataFrame, keys) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch")


def read_whole(result: DataFrame, dest: str) -> DataFrame:
    """The newest complete result of a query in complete mode, whose streaming DataFrame is ``result``."""
    rows = results(result.sparkSession, dest, result.schema)
    newest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == (-1 if newest is None else newest)).drop("batch")


def read_updates(result: DataFrame, dest: str, keys) -> DataFrame:
    """The current result of a query in update mode, whose streaming DataFrame is ``result``: the newest row per key."""
    return newest_rows(results(result.sparkSession, dest, result.schema), keys)
