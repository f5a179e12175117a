"""Analyses over trace tables that arrive as a stream of shard files.

Each function takes a streaming DataFrame and a folder for its result and
checkpoint. It consumes the files present and returns the result; with
``until_done=False`` it keeps running and returns the query with a reader for
the result so far. Every row counts, however late it arrives: a trace covers one
month, which bounds the state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions import count_where, in_window, pct, sum_or_zero
from tracewright.operators import ingest
from tracewright.operators.state import JOB_KEY, job_state_view, job_submit_state
from tracewright.schema import CSV_TABLES, EVICT, HOUR, KILL_OR_EVICT_EVENTS, SUBMIT, WINDOW_START
from tracewright.sources import table_path
from tracewright.sources.stored import make_folder, stored
from tracewright.streaming.sinks import read_updates, read_whole, results, run_stream, write_batches

SESSION_GAP = "30 minutes"
COUNTS = "source_table string, shard int, lines long, accepted long, rejected long"


def event_time(micros="time"):
    """Trace time in microseconds as a timestamp for windows."""
    return F.timestamp_micros(F.col(micros))


def stream_eviction_rate_by_priority(task_events: DataFrame, dest: str, until_done: bool = True):
    """Eviction events, all events and their share per priority, over all rows so far."""
    counts = task_events.groupBy("priority").agg(
        count_where(F.col("event_type") == EVICT).alias("evictions"),
        F.count(F.lit(1)).alias("events"))
    return run_stream(
        write_batches(counts, dest, "complete"), dest,
        lambda: read_whole(counts, dest)
        .withColumn("eviction_pct", pct("evictions", "events")).orderBy("priority"), until_done)


def stream_kill_evict_rate_by_class(task_events: DataFrame, dest: str, until_done: bool = True):
    """Evict-or-kill events, all events and their rate per scheduling class, over all rows."""
    counts = task_events.groupBy("scheduling_class").agg(
        count_where(F.col("event_type").isin(*KILL_OR_EVICT_EVENTS)).alias("hits"),
        F.count(F.lit(1)).alias("events"))
    return run_stream(
        write_batches(counts, dest, "complete"), dest,
        lambda: read_whole(counts, dest)
        .withColumn("rate_pct", pct("hits", "events")).orderBy("scheduling_class"), until_done)


def stream_hourly_task_event_counts(task_events: DataFrame, dest: str, until_done: bool = True):
    """Task events per hour of event time and event type.

    Hours start 600 s after the trace start, hence the window offset.
    """
    counts = (task_events.where(in_window("time"))
              .groupBy(F.window(event_time(), "1 hour", "1 hour", "10 minutes").alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(((F.unix_micros(F.col("w.start")) - F.lit(WINDOW_START)) / F.lit(HOUR))
                      .cast("int").alias("hour"), "event_type", "events"))
    return run_stream(write_batches(counts, dest, "complete"), dest, lambda: read_whole(counts, dest), until_done)


def stream_usage_sliding_cpu(task_usage: DataFrame, dest: str, until_done: bool = True):
    """Per machine, usage rows and summed CPU rate in one-hour windows every 15 minutes.

    A row belongs to the four windows that contain its start time.
    """
    sums = (task_usage
            .groupBy("machine_id", F.window(event_time("start_time"), "1 hour", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("usage_rows"), sum_or_zero("cpu_rate").alias("cpu_sum"))
            .select("machine_id", F.unix_micros(F.col("w.start")).alias("window_start"),
                    "usage_rows", "cpu_sum"))
    keys = ["machine_id", "window_start"]
    return run_stream(write_batches(sums, dest, "update", keys), dest, lambda: read_updates(sums, dest, keys), until_done)


def stream_user_submit_sessions(job_events: DataFrame, dest: str, until_done: bool = True):
    """Bursts of job submissions per user: a gap over 30 minutes starts a new session.

    SUBMIT rows with a user and a real time count, exact repeats once. A late row joins or
    merges the sessions that it belongs to.
    """
    submits = job_events.where((F.col("event_type") == SUBMIT) & F.col("user_name").isNotNull()
                               & in_window("time"))
    rows = (submits.groupBy("user_name", F.session_window(event_time(), SESSION_GAP).alias("w"))
            .agg(F.collect_set(F.struct(*job_events.columns)).alias("rows")))
    sessions = rows.select(
        "user_name", F.array_min("rows.time").alias("session_start"), F.array_max("rows.time").alias("session_end"),
        F.size("rows").cast("long").alias("submits"),
        F.size(F.array_distinct("rows.job_id")).cast("long").alias("jobs"))
    return run_stream(write_batches(sessions, dest, "complete"), dest, lambda: read_whole(sessions, dest), until_done)


def stream_job_state_upsert(job_events: DataFrame, dest: str, until_done: bool = True):
    """Each job's latest event, class and user, first submission and number of distinct events."""
    states = job_submit_state(job_events)
    return run_stream(write_batches(states, dest, "update", JOB_KEY), dest,
                      lambda: job_state_view(read_updates(states, dest, JOB_KEY)), until_done)


def stream_memory_overrun_alerts(task_usage: DataFrame, task_events: DataFrame, dest: str, until_done: bool = True):
    """Measurement windows in which a task uses more memory than it requested.

    Both streams feed one query, which keeps the largest use of each window and, as a row without a window, the largest
    request of each task. So rows may arrive in any order, and an alert goes once a request that covers it is known.
    """
    task = ["job_id", "task_index"]
    keys = [*task, "machine_id", "start_time", "end_time"]
    used = (task_usage.where("canonical_memory is not null")
            .select(*keys, F.col("canonical_memory").alias("memory")))
    requested = (task_events.where("memory_request is not null")
                 .select(*task, F.col("memory_request").alias("memory")))
    largest = used.unionByName(requested, allowMissingColumns=True).groupBy(*keys).agg(F.max("memory").alias("memory"))

    def read() -> DataFrame:
        rows = read_updates(largest, dest, keys)
        requests = rows.where("start_time is null").select(*task, F.col("memory").alias("memory_request"))
        return (rows.where("start_time is not null").withColumnRenamed("memory", "memory_used").join(requests, task)
                .where("memory_used > memory_request"))
    return run_stream(write_batches(largest, dest, "update", keys), dest, read, until_done)


def stream_task_event_dedup(task_events: DataFrame, dest: str, until_done: bool = True):
    """Adds each distinct task event once to a clean table, whatever batch a repeat is in.

    The rows already seen live in the query's state store, kept in its checkpoint.
    """
    return run_stream(write_batches(task_events.dropDuplicates(), dest, "append"), dest,
                      lambda: results(task_events.sparkSession, dest, task_events.schema).drop("batch"), until_done)


def stream_shard_ingest(lines: DataFrame, dest: str, until_done: bool = True):
    """Loads raw trace lines as they arrive: typed tables, quarantine and counts.

    A shard may arrive over several batches, and in two spellings, of which the one seen first
    is loaded. Every table is partitioned by batch, so a replayed batch replaces only itself,
    and the typed tables can be analysed with ``dest`` as their root.
    """
    spark = lines.sparkSession
    shard = ["source_table", "shard"]

    def load(batch: DataFrame, batch_id: int):
        files = (batch.select("source_table", "file_name").distinct()
                 .withColumn("shard", ingest.shard_of()))
        if batch_id:
            earlier = (spark.read.parquet(f"{dest}/files").where(F.col("batch") < batch_id)
                       .select(*shard, F.col("file_name").alias("loaded")).distinct())
            files = (files.join(earlier, shard, "left")
                     .where(F.coalesce(F.col("loaded") == F.col("file_name"), F.lit(True))).drop("loaded"))

        def write(df: DataFrame, name: str, by=()):
            df.write.mode("overwrite").partitionBy(*by).parquet(f"{name}/batch={batch_id}")

        with stored(files) as files, stored(ingest.validate_lines(
                batch.join(files.drop("shard"), ["source_table", "file_name"], "left_semi"))) as validated:
            for table in CSV_TABLES:
                write(ingest.typed_rows(validated, table), table_path(dest, table), ["shard"])
            write(ingest.rejected_lines(validated), table_path(dest, "quarantine"))
            write(ingest.ingest_counts(validated), table_path(dest, "ingest_counts"))
            # The one spelling of each shard that this batch has loaded.
            write(ingest.preferred_files(files.drop("shard")).select(*shard, "file_name"), f"{dest}/files")

    def read() -> DataFrame:
        make_folder(spark, table_path(dest, "ingest_counts"))
        counts = spark.read.schema(COUNTS).parquet(table_path(dest, "ingest_counts"))
        return counts.groupBy(*shard).agg(*[F.sum(c).alias(c) for c in ("lines", "accepted", "rejected")])
    return run_stream(lines.writeStream.foreachBatch(load), dest, read, until_done)


def stream_reader(spark: SparkSession, folder: str, schema, files_per_batch: int = None):
    """A stream over the Parquet files arriving in ``folder``, oldest first; there may be none yet."""
    make_folder(spark, folder)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
