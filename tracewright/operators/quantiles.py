"""Exact percentiles and ranks in groups of any size, without sorting a whole group in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewright.sources.stored import store


def _in_ranges(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deals ``group, value, n`` out by ranges of values, and tells how many rows each group has up to each range."""
    ranged = store(counts.repartitionByRange("group", "value").withColumn("range", F.spark_partition_id()))
    # One row per group and range.
    by_group = Window.partitionBy("group")
    return ranged, (ranged.groupBy("group", "range").agg(F.sum("n").alias("here"))
                    .withColumn("upto", F.sum("here").over(by_group.orderBy("range")))
                    .withColumn("total", F.sum("here").over(by_group)))


def exact_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """``group`` and one column for each of ``percents`` (name to percent), over the rows with a known ``value``.

    A percentile is the smallest value that so many percent of a group's values do not exceed. Equal values are
    counted first. The counts are dealt out by ranges of values, and only the ranges that hold a wanted rank are ordered,
    so a group of any size spreads over all tasks.
    """
    counts = (values.where(F.col(value).isNotNull())
              .groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    ranged, ranges = _in_ranges(counts)
    wanted = F.explode(F.array(*map(F.lit, sorted(set(percents.values())))))
    holding = (ranges.withColumn("percent", wanted)
               .where("upto * 100 >= total * percent and (upto - here) * 100 < total * percent")
               .select("group", "range", "percent", "total", (F.col("upto") - F.col("here")).alias("before")))
    rank = F.sum("n").over(Window.partitionBy("group", "percent").orderBy("value")) + F.col("before")
    found = (ranged.join(holding, ["group", "range"]).withColumn("rank", rank)
             .where("rank * 100 >= total * percent"))
    return found.groupBy(F.col("group").alias(group)).agg(
        *[F.min(F.when(F.col("percent") == percent, F.col("value"))).alias(name) for name, percent in percents.items()])


def mean_ranks(values: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """``group, value, rank`` of each distinct value; equal values share the mean of their ranks, from 1.

    ``count`` names the column that says how often a row counts. Each range of values is ordered by itself.
    """
    counts = values.groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.sum(count).alias("n"))
    ranged, ranges = _in_ranges(counts)
    upto = F.sum("n").over(Window.partitionBy("group", "range").orderBy("value"))
    return (ranged.join(ranges, ["group", "range"])
            .select(F.col("group").alias(group), F.col("value").alias(value),
                    (F.col("upto") - F.col("here") + upto - (F.col("n") - 1) / 2).alias("rank")))
