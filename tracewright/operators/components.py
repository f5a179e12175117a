"""Connected components of a graph given as an edge list, of any size.

Each round, every node picks the neighbour (or itself) that comes first in a
fresh random order, and the graph shrinks to the picked nodes. A path halves or
better per round, so the number of rounds grows with the logarithm of the
longest chain. Edges and choices stay distributed and are stored after each
round; only the question whether edges are left reaches Spark's driver.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.sources.stored import store


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for each node of an edge between two different nodes.

    ``component`` is the smallest node of the component. Direction, repeated
    edges, loops and edges with a null end make no difference.
    """
    live = store(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
                 .where("a <> b").distinct())
    node_type = live.schema["a"].dataType
    picks = []
    while not live.isEmpty():
        first = lambda node: F.xxhash64(node, F.lit(len(picks)))
        pick = (live.union(live.select("b", "a")).groupBy(F.col("a").alias("node"))
                .agg(F.min_by("b", first("b")).alias("other")))
        pick = store(pick.select("node", F.when(first("other") < first("node"), F.col("other"))
                                 .otherwise(F.col("node")).alias("pick")))
        live = store(live.join(pick.toDF("a", "pick_a"), "a").join(pick.toDF("b", "pick_b"), "b")
                     .select(F.least("pick_a", "pick_b").alias("a"),
                             F.greatest("pick_a", "pick_b").alias("b"))
                     .where("a <> b").distinct())
        picks.append(pick)
    if not picks:
        return live.select(F.col("a").alias("node"), F.col("a").cast(node_type).alias("component"))

    def follow(later: DataFrame, pick: DataFrame) -> DataFrame:
        return (pick.join(later.toDF("pick", "last"), "pick", "left")
                .select("node", F.coalesce("last", "pick").alias("pick")))

    roots = store(reduce(follow, reversed(picks)))
    smallest = roots.groupBy("pick").agg(F.min("node").alias("component"))
    return roots.join(smallest, "pick").select("node", "component")
