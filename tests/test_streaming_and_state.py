"""Streams and state tables give the batch answer, whatever arrives late, twice or after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from tracewright import schema
from tracewright.operators import hygiene, scheduling
from tracewright.plans import state
from tracewright.schema import EVICT, FINISH, HOUR, KILL, SCHEDULE, SUBMIT
from tracewright.streaming import analyses, sinks

from oracle import same_rows
from rows import TASK_EVENTS, machine_events, task_event, task_events, task_usage, with_shard

JOB_EVENTS = with_shard(schema.JOB_EVENTS)
LINES = "line_id long, source_table string, file_name string, line_number long, line string"


def _arrive(df, folder):
    """Writes made-up rows as one more file arriving in ``folder``."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _job_event(time, job, event_type, user="u", cls=0):
    return (time, None, job, event_type, user, cls, "n", "l", 0)


def test_stream_eviction_rate_survives_restart(spark, scratch_dir):
    inbox, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    first = [(1, 1, 0, EVICT, 2), (2, 1, 0, SUBMIT, 2), (3, 2, 0, SUBMIT, 5)]
    second = [(4, 3, 0, EVICT, 5), (4, 3, 0, EVICT, 5), (5, 3, 1, KILL, 2)]
    for rows in (first, second):
        _arrive(task_events(spark, rows), inbox)
        # A new query on the same checkpoint resumes after the files already read.
        got = analyses.stream_eviction_rate_by_priority(
            analyses.stream_reader(spark, inbox, TASK_EVENTS, 1), out).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 3, pytest.approx(100 / 3)), (5, 2, 3, pytest.approx(200 / 3))]


def test_continuous_stream_takes_in_new_files(spark, scratch_dir):
    inbox = f"{scratch_dir}/in"
    _arrive(task_events(spark, [(1, 1, 0, EVICT, 2)]), inbox)
    running = analyses.stream_kill_evict_rate_by_class(
        analyses.stream_reader(spark, inbox, TASK_EVENTS), f"{scratch_dir}/out", until_done=False)
    try:
        running.query.processAllAvailable()
        assert [tuple(r) for r in running.read().collect()] == [(0, 1, 1, 100.0)]
        _arrive(task_events(spark, [(2, 1, 0, SUBMIT, 2)]), inbox)
        running.query.processAllAvailable()
        assert [tuple(r) for r in running.read().collect()] == [(0, 1, 2, 50.0)]
    finally:
        running.query.stop()


def test_stream_dedup_drops_repeats_from_later_files(spark, scratch_dir):
    rows = [(1, 1, 0, SUBMIT), (2, 1, 0, FINISH)]
    _arrive(task_events(spark, rows), f"{scratch_dir}/in")
    _arrive(task_events(spark, rows + [(3, 2, 0, SUBMIT)]), f"{scratch_dir}/in")
    got = analyses.stream_task_event_dedup(
        analyses.stream_reader(spark, f"{scratch_dir}/in", TASK_EVENTS, 1), f"{scratch_dir}/out")
    expected = hygiene.event_log_dedup(task_events(spark, rows + [(3, 2, 0, SUBMIT)]))
    assert got.count() == 3
    assert got.exceptAll(expected).count() == 0


def test_stream_counts_rows_of_any_lateness(spark, scratch_dir):
    start = schema.WINDOW_START
    for time in (start + 600 * HOUR, start, start + 1):  # the later files are 25 days behind
        _arrive(task_events(spark, [(time, 1, 0, SUBMIT)]), f"{scratch_dir}/in")
    got = analyses.stream_hourly_task_event_counts(
        analyses.stream_reader(spark, f"{scratch_dir}/in", TASK_EVENTS, 1), f"{scratch_dir}/out")
    assert sorted(map(tuple, got.collect())) == [(0, SUBMIT, 2), (600, SUBMIT, 1)]


def test_stream_sessions_merge_over_a_late_row(spark, scratch_dir):
    minute, start = 60_000_000, schema.WINDOW_START
    batches = [[(0, 1), (30, 2), (0, 1)], [(91, 3)], [(61, 1)]]  # minutes and jobs; the last row joins two sessions
    found = []
    for batch in batches:
        rows = [_job_event(start + m * minute, job, SUBMIT) for m, job in batch]
        _arrive(spark.createDataFrame(rows, JOB_EVENTS), f"{scratch_dir}/in")
        got = analyses.stream_user_submit_sessions(
            analyses.stream_reader(spark, f"{scratch_dir}/in", JOB_EVENTS, 1), f"{scratch_dir}/out").collect()
        found.append(sorted(((r.session_start - start) // minute, (r.session_end - start) // minute, r.submits, r.jobs)
                            for r in got))
    assert found == [[(0, 30, 2, 2)], [(0, 30, 2, 2), (91, 91, 1, 1)], [(0, 30, 2, 2), (61, 91, 2, 2)]]


def test_stream_job_state_ignores_order_and_repeats(spark, scratch_dir):
    rows = [_job_event(1, 7, SUBMIT, "a"), _job_event(5, 7, FINISH, None, 2), _job_event(3, 7, SCHEDULE, "b", 1)]
    for row in (rows[1], rows[0], rows[1], rows[2]):
        _arrive(spark.createDataFrame([row], JOB_EVENTS), f"{scratch_dir}/in")
    got = analyses.stream_job_state_upsert(
        analyses.stream_reader(spark, f"{scratch_dir}/in", JOB_EVENTS, 1), f"{scratch_dir}/out").collect()
    assert [tuple(r) for r in got] == [(7, FINISH, 5, 2, "b", 1, 3)]


@pytest.mark.parametrize("events_first", [True, False])
def test_stream_alerts_follow_requests_and_use_in_any_order(spark, scratch_dir, events_first):
    events = [[task_event(1, 1, 0, SUBMIT, mem=0.2)], [task_event(2, 1, 0, SCHEDULE, mem=0.4), task_event(2, 1, 1, SUBMIT, mem=None)]]
    usage = [[(1, 9, 1, 0, 5, 0.1, 0.3), (9, 17, 1, 0, 5, 0.1, 0.4)],
             [(9, 17, 1, 0, 5, 0.1, 0.5), (1, 9, 1, 0, 5, 0.1, None), (1, 9, 1, 1, 5, 0.1, 9.0), (1, 9, 2, 0, 5, 0.1, 9.0)]]
    inbox = {"events": [task_events(spark, rows) for rows in events], "usage": [task_usage(spark, rows) for rows in usage]}
    steps = [(name, frame) for name in sorted(inbox, reverse=not events_first) for frame in inbox[name]]
    found = []
    for name, frame in [*steps, steps[0]]:
        _arrive(frame, f"{scratch_dir}/{name}")
        # A new query on the same checkpoint resumes after the files already read; the last file is a repeat.
        got = analyses.stream_memory_overrun_alerts(
            analyses.stream_reader(spark, f"{scratch_dir}/usage", inbox["usage"][0].schema),
            analyses.stream_reader(spark, f"{scratch_dir}/events", TASK_EVENTS), f"{scratch_dir}/out").collect()
        found.append(sorted(map(tuple, got)))
    last = [(1, 0, 5, 9, 17, 0.5, 0.4)]
    # With use first, the small request raises an alert that the larger one takes back.
    early = [] if events_first else [(1, 0, 5, 1, 9, 0.3, 0.2), (1, 0, 5, 9, 17, 0.5, 0.2)]
    assert found[2] == early and found[3:] == [last, last]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_stream_ingest_loads_a_shard_over_several_batches(spark, scratch_dir, order):
    gz, plain = "part-00003-of-00500.csv.gz", "part-00003-of-00500.csv"
    line = "{},7,0,p,0.5,0.25"
    batches = [[(1, "machine_events", gz, 1, line.format(1)), (2, "machine_events", gz, 2, "bad")],
               [(3, "machine_events", gz, 3, line.format(3))],
               [(4, "machine_events", "odd-name.csv", 1, line.format(4))]]
    for i in order:
        _arrive(spark.createDataFrame(batches[i], LINES), f"{scratch_dir}/in")
    _arrive(spark.createDataFrame([(5, "machine_events", plain, 1, line.format(1))], LINES), f"{scratch_dir}/in")
    got = analyses.stream_shard_ingest(
        analyses.stream_reader(spark, f"{scratch_dir}/in", spark.createDataFrame([], LINES).schema, 1), scratch_dir)
    assert {(r.shard, r.lines, r.accepted, r.rejected) for r in got.collect()} == {(3, 3, 2, 1), (None, 1, 0, 1)}
    assert sorted(r.time for r in spark.read.parquet(f"{scratch_dir}/machine_events.parquet").collect()) == [1, 3]


def test_task_state_takes_in_shards_that_arrive_later(spark, scratch_dir, data_dir):
    events = spark.read.parquet(f"{data_dir}/odd/task_events.parquet")
    root, dest = f"{scratch_dir}/root", f"{scratch_dir}/state"

    def merged(shards, dest=dest):
        events.where(shards).write.mode("overwrite").parquet(f"{root}/task_events.parquet")
        return state.task_state_upsert(spark, root, dest=dest).collect()
    merged("shard between 20 and 180")
    merged("shard <= 180 and not (shard = 100 and event_type = 0)")  # one shard not complete yet
    later = merged("true")
    assert same_rows(later, merged("true", f"{scratch_dir}/whole"))
    assert same_rows(later, merged("true"))


def test_machine_state_takes_in_machines_added_later(spark, scratch_dir):
    rows = [(10, 1, 0, 0.5, None), (20, 1, 1, None, None), (5, 2, 2, 0.25, 0.1)]
    root = f"{scratch_dir}/root"
    for n in (1, 2, 3, 3):
        machine_events(spark, rows[:n]).write.mode("overwrite").parquet(f"{root}/machine_events.parquet")
        got = state.machine_state_merge(spark, root, dest=f"{scratch_dir}/state").collect()
    assert sorted(map(tuple, got)) == [(1, "down", 0.5, None, 20), (2, None, 0.25, 0.1, 5)]


def test_a_mended_part_of_equal_size_is_merged_anew(spark, scratch_dir):
    root = f"{scratch_dir}/root"
    for event in (0, 1):
        rows = [(10, 1, event, 0.5, None), (20, 2, 0, None, 0.5)]
        machine_events(spark, rows).write.mode("overwrite").parquet(f"{root}/machine_events.parquet")
        got = state.machine_state_merge(spark, root, dest=f"{scratch_dir}/state").collect()
    assert sorted(map(tuple, got)) == [(1, "down", 0.5, None, 10), (2, "up", None, 0.5, 20)]


def test_streams_start_before_any_file_arrives(spark, scratch_dir):
    def run(analysis, schema):
        name = analysis.__name__
        stream = analyses.stream_reader(spark, f"{scratch_dir}/in/{name}", schema)
        return analysis(stream, f"{scratch_dir}/{name}").collect()
    lines = spark.createDataFrame([], LINES).schema
    assert run(analyses.stream_eviction_rate_by_priority, TASK_EVENTS) == []
    assert run(analyses.stream_task_event_dedup, TASK_EVENTS) == []
    assert run(analyses.stream_job_state_upsert, JOB_EVENTS) == []
    assert run(analyses.stream_shard_ingest, lines) == []


@pytest.mark.parametrize("analysis", [analyses.stream_job_state_upsert, analyses.stream_user_submit_sessions])
def test_results_stay_level_on_disk(spark, scratch_dir, monkeypatch, analysis):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    rows = [_job_event(schema.WINDOW_START + i * HOUR, i % 4, SUBMIT) for i in range(14)]
    for row in rows:
        _arrive(spark.createDataFrame([row], JOB_EVENTS), f"{scratch_dir}/in")
    out = f"{scratch_dir}/out"
    got = analysis(analyses.stream_reader(spark, f"{scratch_dir}/in", JOB_EVENTS, 1), out)
    assert sum(r[-1] if analysis is analyses.stream_job_state_upsert else r.submits for r in got.collect()) == 14
    assert len([f for f in os.listdir(f"{out}/result") if f.startswith("batch=")]) <= 8


def test_batch_and_stream_rates_agree(spark, scratch_dir, data_dir):
    events = spark.read.parquet(f"{data_dir}/odd/task_events.parquet")
    events.repartitionByRange(4, F.col("shard")).write.parquet(f"{scratch_dir}/in")
    got = analyses.stream_eviction_rate_by_priority(
        analyses.stream_reader(spark, f"{scratch_dir}/in", events.schema, 1), f"{scratch_dir}/out")
    assert same_rows(got.collect(), scheduling.eviction_rate_by_priority(events).collect())
