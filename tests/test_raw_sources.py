"""Reading raw comma-separated shards, plain and gzip-compressed."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from tracewright.operators import scheduling
from tracewright.sources import read_csv_shards, read_csv_table, shard_file_name

# Made-up task-event lines: a blank line, an empty optional field, a stray quote.
SHARD_0 = ["10,,1,0,,0,u1,0,2,0.1,0.2,0.0,0",
           "",
           "20,,1,0,5,2,\"u1,0,2,0.1,0.2,0.0,0"]
SHARD_1 = ["30,,2,0,6,2,u2,1,9,,,,1",
           "40,,2,1,6,5,u2,1,9,0.5,0.5,0.0,0"]


@pytest.fixture()
def raw_folder(scratch_dir):
    table = os.path.join(scratch_dir, "task_events")
    os.makedirs(table)
    with gzip.open(os.path.join(table, shard_file_name(0)), "wt") as f:
        f.write("\n".join(SHARD_0) + "\n")
    with open(os.path.join(table, shard_file_name(1, gzip=False)), "w") as f:
        f.write("\n".join(SHARD_1) + "\n")
    return scratch_dir


def test_reads_all_shards_typed(spark, raw_folder):
    df = read_csv_table(spark, raw_folder, "task_events")
    rows = sorted(df.select("time", "user_name", "cpu_request", "shard").collect())
    assert [tuple(r) for r in rows] == [(10, "u1", 0.1, 0), (20, '"u1', 0.1, 0),
                                       (30, "u2", None, 1), (40, "u2", 0.5, 1)]
    rates = {r.priority: r.evictions
             for r in scheduling.eviction_rate_by_priority(df).collect()}
    assert rates == {2: 1, 9: 1}


def test_shard_list_reads_only_those_and_fails_on_missing(spark, raw_folder):
    one = read_csv_shards(spark, raw_folder, "task_events", [1], gzip=False, columns=["time"])
    assert sorted(r.time for r in one.collect()) == [30, 40]
    with pytest.raises(AnalysisException):
        read_csv_shards(spark, raw_folder, "task_events", [0, 2]).count()
