"""Life cycles, time lines, constraints, components and efficiency on small made-up traces."""

import gzip
import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tracewright import cli, schema
from tracewright.operators import attributes, efficiency, graph, lifecycle
from tracewright.operators.components import connected_components
from tracewright.plans import bundle, ingest, refresh, scheduling
from tracewright.sources import list_shards
from tracewright.schema import (EVICT, FAIL, FINISH, HOUR, KILL, MACHINE_ADD, MACHINE_REMOVE, SCHEDULE, SUBMIT,
                                WINDOW_END, WINDOW_START)

from rows import machine_events, task_events, task_usage, with_shard

SECOND = 1_000_000


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_waits_and_run_times(spark):
    events = task_events(spark, [
        (10 * SECOND, 1, 0, SUBMIT, 3), (14 * SECOND, 1, 0, SCHEDULE, 3), (20 * SECOND, 1, 0, EVICT, 3),
        (21 * SECOND, 1, 0, SUBMIT, 3), (27 * SECOND, 1, 0, SCHEDULE, 3), (37 * SECOND, 1, 0, FINISH, 3),
        (37 * SECOND, 1, 0, FINISH, 3)])
    assert rows_of(lifecycle.task_wait_time_by_priority(events)) == [(3, 2, 5.0, 6.0)]
    runs = {r.outcome if "outcome" in r else r[0]: r[1] for r in lifecycle.task_runtime_by_outcome(events).collect()}
    assert runs == {EVICT: 1, FINISH: 1}


def test_colocation(spark):
    # Tasks 0 and 1 share machine 5; task 0 also ran on 6, where task 2 never was.
    events = task_events(spark, [(1, 1, t, SCHEDULE, 0, 0, m) for t, m in ((0, 5), (1, 5), (0, 6), (2, 7), (2, 7))])
    assert rows_of(lifecycle.task_colocation_per_job(events)) == [(1, 3, 3, 2, 2)]


def test_constraints_compare_plain_numbers_only(spark):
    machines = machine_events(spark, [(1, m, MACHINE_ADD, 0.5, 0.5) for m in (1, 2, 3, 4)])
    values = spark.createDataFrame([(1, m, "disk", v, 0) for m, v in ((1, "7"), (2, "7d"), (3, "NaN"), (4, "9"))],
                                   schema.MACHINE_ATTRIBUTES)
    wants = spark.createDataFrame(
        [(1, 1, 0, 2, "disk", "6"), (1, 2, 0, 2, "disk", "9"), (1, 3, 0, 1, "disk", "8"), (1, 3, 0, 2, "disk", "8"),
         (1, 4, 0, 3, "disk", "7"), (1, 5, 0, 0, "disk", "7d")], schema.TASK_CONSTRAINTS)
    found = {(r.job_id, r.comparison_operator): r.machines
             for r in attributes.constraint_matching_machines(wants, values, machines).collect()}
    assert found == {(1, 2): 2, (2, 2): 0, (3, 1): 1, (3, 2): 1, (4, 3): 3, (5, 0): 1}
    assert rows_of(attributes.unsatisfiable_constraint_tasks(wants, values, machines)) == [(2, 0, 1), (3, 0, 2)]


def test_constraints_of_many_values_are_looked_up(spark):
    n = 100_000
    # Machine i has a value of its own under "a" and the last digit of i under "b"; task i wants that value and a digit over 5.
    machines = spark.range(n).select(F.col("id").alias("machine_id"))
    pairs = F.array(F.struct(F.lit("a").alias("k"), F.concat(F.lit("v"), "id").alias("v"), F.lit(0).alias("op")),
                    F.struct(F.lit("b").alias("k"), (F.col("id") % 10).cast("string").alias("v"), F.lit(2).alias("op")))
    rows = spark.range(n).select("id", F.inline(pairs))
    values = rows.select(F.lit(0).cast("long").alias("time"), F.col("id").alias("machine_id"), F.col("k").alias("attribute_name"),
                         F.col("v").alias("attribute_value"), F.lit(0).alias("attribute_deleted"))
    wants = rows.select(F.lit(0).cast("long").alias("time"), F.col("id").alias("job_id"), F.lit(0).alias("task_index"),
                        F.col("op").alias("comparison_operator"), F.col("k").alias("attribute_name"),
                        F.when(F.col("k") == "b", "5").otherwise(F.col("v")).alias("attribute_value"))
    start = time.monotonic()
    found = attributes.unsatisfiable_constraint_tasks(wants, values, machines)
    assert tuple(found.selectExpr("count(*)", "count_if(job_id % 10 <= 5 and constraints = 2)").first()) == (60_000, 60_000)
    # Comparing every value with every machine takes minutes.
    assert time.monotonic() - start < 60


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 900), (901, None)], "a long, b long")
    found = connected_components(links, "a", "b").collect()
    assert {r.node for r in found} == set(range(301)) and {r.component for r in found} == {0}


def test_machines_connect_through_jobs(spark):
    events = task_events(spark, [(1, job, 0, SCHEDULE, 0, 0, m) for job, m in
                                 [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (4, None)]])
    assert rows_of(graph.connected_machine_components(events)) == [(10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 1)]


def test_downtime_loss(spark):
    start, end = WINDOW_START, WINDOW_END
    rows = [(0, 1, MACHINE_ADD, 0.5, 0.25), (start + 2 * HOUR, 1, MACHINE_REMOVE, None, None),
            (start + 5 * HOUR, 1, MACHINE_ADD, 0.5, 0.25), (start + 6 * HOUR, 1, MACHINE_ADD, 0.9, 0.25),
            (0, 2, MACHINE_ADD, 1.0, 1.0), (end - 4 * HOUR, 2, MACHINE_REMOVE, 1.0, 1.0)]
    failure, maintenance = rows_of(efficiency.machine_removal_downtime_loss(machine_events(spark, rows)))
    hours = (end - start) / HOUR
    assert maintenance[:4] == ("maintenance", 1, 1.5, 0.75) and failure[:4] == ("failure", 1, 4.0, 4.0)
    assert maintenance[4] == pytest.approx(150 / (1.5 * hours)) and failure[5] == pytest.approx(400 / (1.25 * hours))


def test_job_run_times(spark):
    def event(time, job, kind, cls=1):
        return (time, None, job, kind, "u", cls, "n", "l", 0)
    rows = [event(SECOND, job, SUBMIT) for job in range(10)]
    rows += [event((1 + job + 1) * SECOND, job, FINISH) for job in range(10)] + [event(5 * SECOND, 3, KILL, 2)]
    rows += [event(0, 50, SUBMIT), event(9, 50, FINISH), event(9, 51, SUBMIT)]
    found = rows_of(efficiency.job_runtime_by_class(spark.createDataFrame(rows, with_shard(schema.JOB_EVENTS))))
    assert found == [(1, 10, 5.5, 5.0, 9.0, 10.0, 10.0), (2, 1, 4.0, 4.0, 4.0, 4.0, 4.0)]


def test_requests_against_use(spark):
    day = 86_400 * SECOND
    usage = task_usage(spark, [(WINDOW_START, WINDOW_START + 100 * SECOND, 1, 0, 5, 0.1, None)] * 2)
    events = task_events(spark, [(1, 1, 0, SUBMIT, 0, 0, None, user, 0, 0.4, 0.5) for user in ("a", None)])
    capacity = spark.createDataFrame([(h, 2.0, 0.0) for h in range(24)], "hour int, cpu_capacity_up double, memory_capacity_up double")
    found = efficiency.user_resource_fairness(usage, events, capacity).collect()
    assert {r.user_name for r in found} == {"a", None} and day
    assert [tuple(r)[2:] for r in found] == [(pytest.approx(4000 / 172_800), pytest.approx(1000 / 172_800), pytest.approx(4.0),
                                              None, None, None)] * 2


def test_work_of_attempts(spark):
    events = task_events(spark, [(10 * SECOND, 1, 0, SCHEDULE, 2), (50 * SECOND, 1, 0, FAIL, 2),
                                 (60 * SECOND, 1, 0, SCHEDULE, 2)])
    usage = task_usage(spark, [(s * SECOND, (s + 10) * SECOND, 1, 0, 5, 0.5, 0.1) for s in (0, 10, 20, 20, 60)])
    assert rows_of(efficiency.attempt_work_by_outcome(usage, events)) == [
        (2, FAIL, 1, 10.0, 2.0, pytest.approx(200 / 3)), (2, None, 1, 5.0, 1.0, pytest.approx(100 / 3))]


def test_event_transitions(spark):
    machines = machine_events(spark, [(1, 1, MACHINE_ADD, 1.0, 1.0), (2, 1, MACHINE_REMOVE, 1.0, 1.0),
                                      (2, 1, MACHINE_REMOVE, 1.0, 1.0), (3, 1, MACHINE_ADD, 1.0, 1.0),
                                      (4, 1, MACHINE_REMOVE, 1.0, 1.0)])
    jobs = spark.createDataFrame([], with_shard(schema.JOB_EVENTS))
    found = efficiency.event_transition_counts(machines, jobs, task_events(spark, [(1, 1, 0, SUBMIT)]))
    assert rows_of(found) == [("machine", 0, 1, 2, 1), ("machine", 1, 0, 1, 1), ("machine", None, 0, 1, 1),
                              ("task", None, 0, 1, 1)]


def test_from_gzip_files_to_a_report(spark, scratch_dir):
    # Made-up task events, one shard in both spellings, one line too short.
    os.makedirs(f"{scratch_dir}/raw/task_events")
    lines = ["10,,1,0,,0,u1,0,2,0.1,0.2,0.0,0", "", "20,,1,0,5,2,u1,0,2,0.1,0.2,0.0,0", "short"]
    with gzip.open(f"{scratch_dir}/raw/task_events/part-00000-of-00500.csv.gz", "wt") as file:
        file.write("\n".join(lines))
    with open(f"{scratch_dir}/raw/task_events/part-00000-of-00500.csv", "w") as file:
        file.write("\n".join(lines))
    dest = f"{scratch_dir}/trace"
    counts = ingest.load_raw_folder(spark, f"{scratch_dir}/raw", dest, {"task_events": [0]})
    assert rows_of(counts) == [("task_events", 0, 3, 2, 1)]
    assert [r.line_number for r in spark.read.parquet(f"{dest}/quarantine.parquet").collect()] == [4]
    first = scheduling.eviction_rate_by_priority(spark, dest)
    assert rows_of(first) == [(2, 1, 2, 50.0)]
    with pytest.raises(FileNotFoundError):
        ingest.load_raw_folder(spark, f"{scratch_dir}/raw", dest, {"task_events": [1]})
    # An earlier report stays readable after the same job has run on other tables.
    other = f"{scratch_dir}/other"
    task_events(spark, [(1, 1, 0, EVICT, 9)]).write.parquet(f"{other}/task_events.parquet")
    assert rows_of(scheduling.eviction_rate_by_priority(spark, other)) == [(9, 1, 1, 100.0)]
    assert rows_of(first) == [(2, 1, 2, 50.0)]
    with pytest.raises(AnalysisException):
        scheduling.eviction_rate_by_priority(spark, f"{scratch_dir}/nowhere")


def test_bundle_writes_every_report_for_a_period(spark, scratch_dir, data_dir):
    found = {r.report: r for r in bundle.cluster_report_bundle(spark, f"{data_dir}/odd", end=WINDOW_START + 300 * HOUR,
                                                               dest=f"{scratch_dir}/bundle").collect()}
    assert set(found) == {report.__name__ for report in bundle.REPORTS}
    events = spark.read.parquet(f"{data_dir}/odd/task_events.parquet").where(f"time < {WINDOW_START + 300 * HOUR}")
    report = spark.read.parquet(found["eviction_rate_by_priority"].path)
    assert sum(r.events for r in report.collect()) == events.count() > 0
    assert found["eviction_rate_by_priority"].rows == events.select("priority").distinct().count()


def test_jobs_run_without_arguments_on_a_range_of_shards(spark, scratch_dir, data_dir):
    settings = {"spark.tracewright.job": "shard_row_counts", "spark.tracewright.root": f"{data_dir}/odd",
                "spark.tracewright.outputDir": scratch_dir}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        cli.main(["--shards", "10-19"])
    finally:
        for name in (*settings, "spark.tracewright.shards"):
            spark.conf.unset(name)
    shards = {r.shard for r in spark.read.parquet(f"{scratch_dir}/results/shard_row_counts/*").collect()}
    assert shards and shards <= set(range(10, 20))


def test_load_at_evictions(spark):
    cells = spark.createDataFrame([(5, h, 0.1 * h, 10.0 * h if h else None) for h in range(5)],
                                  "machine_id long, hour int, cpu_used double, utilization_pct double")
    events = task_events(spark, [(WINDOW_START + 4 * HOUR + 1, 1, 0, EVICT, 0, 0, 5)] * 2)
    assert rows_of(efficiency.machine_load_at_evictions(cells, events)) == [
        (False, 4, pytest.approx(0.15), 20.0, 20.0), (True, 1, pytest.approx(0.4), 40.0, 40.0)]


def test_refresh_reports_what_new_lines_change(spark, scratch_dir):
    root = f"{scratch_dir}/trace"
    machine_events(spark, [(1, 1, MACHINE_ADD, 0.5, 0.5)]).write.parquet(f"{root}/machine_events.parquet")
    spark.createDataFrame([], with_shard(schema.JOB_EVENTS)).write.parquet(f"{root}/job_events.parquet")
    task_events(spark, [(1, 1, 0, SUBMIT, 2)]).write.parquet(f"{root}/task_events.parquet")
    task_usage(spark, []).write.parquet(f"{root}/task_usage.parquet")
    # Made-up new lines: an eviction at a known priority, one at a new priority, and a malformed line.
    lines = ["20,,1,0,5,2,u1,0,2,0.1,0.2,0.0,0", "20,,1,1,5,2,u1,0,7,0.1,0.2,0.0,0", "short"]
    spark.createDataFrame([(i, "task_events", "part-00003-of-00500.csv.gz", i, line) for i, line in enumerate(lines)],
                          "line_id long, source_table string, file_name string, line_number long, line string"
                          ).write.parquet(f"{root}/shard_lines.parquet")
    for _ in range(2):
        found = {(r.report, r.group_value): (r.value_before, r.value_after)
                 for r in refresh.trace_refresh_report(spark, root).collect()}
        assert found["eviction_rate_by_priority", 2] == (0.0, 50.0)
        assert found["eviction_rate_by_priority", 7] == (None, 100.0)
        assert found["cpu_loss_all_removals", None] == (0.0, 0.0)
    # Any job reads the extended trace through the root of both folders.
    extended = refresh.add_shards(spark, root, spark.read.parquet(f"{root}/shard_lines.parquet"))
    assert rows_of(scheduling.eviction_rate_by_priority(spark, extended)) == [(2, 1, 2, 50.0), (7, 1, 1, 100.0)]
    assert scheduling.eviction_rate_by_priority(spark, root).count() == 1


def test_refresh_extends_a_table_without_shards(spark, scratch_dir):
    root = f"{scratch_dir}/trace"
    machine_events(spark, [(1, 1, MACHINE_ADD, 0.5, 0.5)]).drop("shard").write.parquet(f"{root}/machine_events.parquet")
    for name, rows in (("job_events", spark.createDataFrame([], with_shard(schema.JOB_EVENTS))),
                       ("task_events", task_events(spark, [])), ("task_usage", task_usage(spark, []))):
        rows.write.parquet(f"{root}/{name}.parquet")
    # A made-up new line: the machine is removed.
    spark.createDataFrame([(0, "machine_events", "part-00000-of-00001.csv.gz", 1, "20,1,1,p,0.5,0.5")],
                          "line_id long, source_table string, file_name string, line_number long, line string"
                          ).write.parquet(f"{root}/shard_lines.parquet")
    found = {r.report: (r.value_before, r.value_after) for r in refresh.trace_refresh_report(spark, root).collect()}
    assert found["cpu_loss_all_removals"] == (0.0, 100.0)


def test_shards_are_listed_from_folders_or_the_column(spark, scratch_dir):
    events = task_events(spark, [(1, 1, 0, SUBMIT, 2, 0, None, "u", shard) for shard in (3, 4, 4, 12)])
    events.write.parquet(f"{scratch_dir}/file/task_events.parquet")
    events.write.partitionBy("shard").parquet(f"{scratch_dir}/folders/task_events.parquet")
    for root in ("file", "folders"):
        assert list_shards(spark, f"{scratch_dir}/{root}", "task_events") == [3, 4, 12]
        spark.conf.set("spark.tracewright.shards", "4-11")
        try:
            assert list_shards(spark, f"{scratch_dir}/{root}", "task_events") == [4]
        finally:
            spark.conf.unset("spark.tracewright.shards")
