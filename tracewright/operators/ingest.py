"""Turning raw comma-separated trace lines into typed rows, with validation.

Raw shards arrive as text lines (one row per line, with the source table, file
name and line number). A line is split at every comma (quotes are ordinary
characters), each field is trimmed of white space and an empty field is null.
A line is accepted when it has its table's field count, every required field
is present, and every numeric field is a number of the field's type; otherwise
it is rejected with the first reason that applies:
``bad_file_name`` (no shard number), ``field_count``, ``missing_required`` or ``bad_value``.

All checks are built-in column expressions (split, regular expressions,
``try_cast``), so parsing runs in the JVM inside whole-stage code generation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tracewright.functions import as_number
from tracewright.schema import CSV_TABLES, REQUIRED_FIELDS

_INTEGER = r"^[+-]?[0-9]+$"
_SHARD = r"part-([0-9]+)-of-[0-9]+[.]csv"

BAD_FILE_NAME = "bad_file_name"
FIELD_COUNT = "field_count"
MISSING_REQUIRED = "missing_required"
BAD_VALUE = "bad_value"


def is_blank(line="line") -> Column:
    """True for an empty line or one of white space only (spaces, tabs, carriage returns)."""
    return F.regexp_like(F.col(line), F.lit(r"^\s*$"))


def shard_of(file_name="file_name") -> Column:
    """The shard number NNNNN of a file named part-NNNNN-of-MMMMM.csv[.gz]."""
    return F.regexp_extract(F.col(file_name), _SHARD, 1).try_cast("int")


def raw_shard_line_counts(lines: DataFrame) -> DataFrame:
    """Per (source_table, file_name): lines, blank lines and the largest line number.

    Both spellings of a file (.csv and .csv.gz) are kept apart.
    """
    return lines.groupBy("source_table", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank(), F.lit(1))).alias("blank_lines"),
        F.max("line_number").alias("max_line_number"))


def preferred_files(lines: DataFrame) -> DataFrame:
    """The lines of one spelling per (source_table, shard): the .csv.gz file when
    both it and the plain .csv are present. Files without a shard number all stay.
    """
    files = (lines.select("source_table", "file_name").distinct()
             .withColumn("shard", shard_of())
             .withColumn("gz", F.col("file_name").endswith(".gz").cast("int")))
    both = Window.partitionBy("source_table", F.coalesce(F.col("shard").cast("string"), "file_name"))
    chosen = (files.withColumn("best", F.max("gz").over(both)).where("gz = best")
              .select("source_table", "file_name", "shard"))
    return lines.join(chosen, ["source_table", "file_name"])


def split_fields(line="line") -> Column:
    """The trimmed fields of a line; empty fields are null. Every comma splits."""
    parts = F.split(F.col(line), ",", -1)
    return F.transform(parts, lambda f: F.nullif(
        F.regexp_replace(f, r"^\s+|\s+$", ""), F.lit("")))


def _valid_number(value: Column, dtype) -> Column:
    if isinstance(dtype, (IntegerType, LongType)):
        name = "int" if isinstance(dtype, IntegerType) else "bigint"
        return F.regexp_like(value, F.lit(_INTEGER)) & value.try_cast(name).isNotNull()
    return as_number(value).isNotNull()


def _reason(table: str, fields: Column) -> Column:
    schema = CSV_TABLES[table]
    names = [f.name for f in schema.fields]
    value = {n: F.get(fields, i) for i, n in enumerate(names)}
    missing = F.lit(False)
    for n in REQUIRED_FIELDS[table]:
        missing = missing | value[n].isNull()
    bad = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, (IntegerType, LongType, DoubleType)):
            v = value[f.name]
            bad = bad | (v.isNotNull() & ~_valid_number(v, f.dataType))
    return (F.when(F.size(fields) != len(names), F.lit(FIELD_COUNT))
            .when(missing, F.lit(MISSING_REQUIRED))
            .when(bad, F.lit(BAD_VALUE)))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of the preferred files with their fields and reject reason.

    Adds ``shard``, ``fields`` (array of nullable strings) and ``reason``
    (null for an accepted line). Lines of unknown source tables are rejected
    as ``field_count``.
    """
    kept = preferred_files(lines).where(~is_blank())
    fields = split_fields()
    reason = F.lit(FIELD_COUNT)
    for table in CSV_TABLES:
        reason = F.when(F.col("source_table") == table, _reason(table, F.col("fields"))) \
            .otherwise(reason)
    reason = F.when(F.col("shard").isNull(), F.lit(BAD_FILE_NAME)).otherwise(reason)
    return kept.withColumn("fields", fields).withColumn("reason", reason)


def typed_rows(validated: DataFrame, table: str) -> DataFrame:
    """Accepted lines of one source table as typed rows of its schema, plus ``shard``."""
    schema = CSV_TABLES[table]
    cols = [F.get(F.col("fields"), i).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return (validated.where((F.col("source_table") == table) & F.col("reason").isNull())
            .select(*cols, "shard"))


def rejected_lines(validated: DataFrame) -> DataFrame:
    """One row per rejected line: where it came from, its raw text and the reason."""
    return (validated.where(F.col("reason").isNotNull())
            .select("source_table", "file_name", "line_number", "line", "reason"))


def ingest_counts(validated: DataFrame) -> DataFrame:
    """Per (source_table, shard): non-blank lines, accepted and rejected lines."""
    return validated.groupBy("source_table", "shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"))
