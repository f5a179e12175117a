"""Readers for trace tables (Parquet and raw CSV shards), report sinks and stored intermediate tables."""

from tracewright.sources.tables import list_shards, read_shards, read_table, table_path
from tracewright.sources.raw import (read_csv_shards, read_csv_table, read_shard_lines,
                                     shard_file_name)
from tracewright.sources.sinks import output_root, read_report, write_report
from tracewright.sources.stored import exists, shared_folder, store

__all__ = ["exists", "list_shards", "output_root", "read_csv_shards", "read_csv_table", "read_report",
           "read_shard_lines", "read_shards", "read_table", "shard_file_name", "shared_folder", "store", "table_path", "write_report"]
