"""Raw-line validation on made-up lines covering each way a line can be rejected."""

from tracewright.operators import ingest

ROWS = [
    # (source_table, file_name, line_number, line, expected reason or None)
    ("machine_events", "part-00001-of-00500.csv.gz", 1, "5,7,0,p,0.5,0.25", None),
    ("machine_events", "part-00001-of-00500.csv.gz", 2, " 5 , 7 ,1,, 0.5 ,\r", None),
    ("machine_events", "part-00001-of-00500.csv.gz", 3, "5,7,0,p,0.5", "field_count"),
    ("machine_events", "part-00001-of-00500.csv.gz", 4, "5,,0,p,0.5,0.25", "missing_required"),
    ("machine_events", "part-00001-of-00500.csv.gz", 5, "5,7,0,p,NaN,0.25", "bad_value"),
    ("machine_events", "part-00001-of-00500.csv.gz", 6, "5,7,0,p,n/a,0.25", "bad_value"),
    ("machine_events", "part-00001-of-00500.csv.gz", 7, "12x,7,0,p,0.5,0.25", "bad_value"),
    ("machine_events", "part-00001-of-00500.csv.gz", 8, "5,7,0,\"p,0.5,0.25", None),
    ("machine_events", "part-00001-of-00500.csv.gz", 9, "5,7,99999999999,p,0.5,1e-3",
     "bad_value"),
    ("machine_events", "part-00001-of-00500.csv.gz", 10, "   ", "blank"),
    ("machine_events", "part-00001-of-00500.csv.gz", 11, "5,7,+0,p,1e999,1", "bad_value"),
    ("job_events", "part-00002-of-00500.csv", 1, "1,,9,0,u,3,n,l", None),
    ("job_events", "part-00002-of-00500.csv", 2, "1,,9,0,u,,n,l", "missing_required"),
]


def test_reasons(spark):
    lines = spark.createDataFrame(
        [(i, t, f, n, line) for i, (t, f, n, line, _) in enumerate(ROWS)],
        "line_id long, source_table string, file_name string, line_number long, line string")
    got = {(r.source_table, r.line_number): r.reason
           for r in ingest.validate_lines(lines).collect()}
    for t, _, n, _, reason in ROWS:
        if reason == "blank":
            assert (t, n) not in got
        else:
            assert got[(t, n)] == reason, (t, n)


def test_gzip_spelling_wins_and_typed_rows(spark):
    rows = [(1, "task_usage", "part-00003-of-00500.csv", 1, ",".join(["1"] * 20)),
            (2, "task_usage", "part-00003-of-00500.csv.gz", 1, ",".join(["2"] * 20)),
            (3, "machine_events", "part-00000-of-00500.csv", 1, "3,4,0,,0.5,")]
    lines = spark.createDataFrame(
        rows, "line_id long, source_table string, file_name string, line_number long, line string")
    validated = ingest.validate_lines(lines)
    usage_rows = ingest.typed_rows(validated, "task_usage").collect()
    assert [(r.start_time, r.shard) for r in usage_rows] == [(2, 3)]
    machine = ingest.typed_rows(validated, "machine_events").first()
    assert (machine.machine_id, machine.platform_id, machine.memory_capacity) == (4, None, None)
