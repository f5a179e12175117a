"""Near-duplicate embeddings with the same label, by cosine similarity.

Iterative quantisation learns a rotation after which the signs of a vector's components
make a balanced binary code: close vectors differ in few bits. Rotations learned from new starts give
codes of their own, which fill several hash tables with bits, and enough tables are built
that two vectors at the threshold agree in one of them with probability ``RECALL``. Signs are taken
around the vectors' mean, so cells stay small wherever the vectors lie. What shares a cell of a table is
compared by the original vectors.

Only counts and one link for each vector leave a comparison, never the pairs. A crowded cell is
cut into blocks that are compared two at a time, and exact copies are one vector with a weight.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.operators.components import connected_components
from tracewright.sources.stored import store

MIN_COSINE = 0.98
CODE_BITS = 64
RECALL = 0.999
# The most vectors that the rotation is learned from; all vectors are indexed.
SAMPLE = 10_000
ROUNDS = 50
BLOCK = 1000
# Vectors that share a cell by chance, on average: fewer would take more tables.
CROWD = 16
# Made-up pairs at the threshold by which recall is measured, at least.
TRIALS = 4000


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """At most ``CODE_BITS`` directions whose signs make a balanced code of the sampled unit vectors."""
    centred = vectors - vectors.mean(axis=0)
    main = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    turn = np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
    reduced = centred @ main
    for _ in range(ROUNDS):
        u, _, vt = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (u @ vt).T
    return main @ turn


def pairs_at(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector one at the given cosine, towards another of them and some noise."""
    away = np.roll(vectors, 1, axis=0) + rng.normal(size=vectors.shape) / math.sqrt(vectors.shape[1])
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + math.sqrt(1 - cosine ** 2) * away


def table_bits(count: int) -> int:
    """The bits of a balanced hash table in whose cells about ``CROWD`` of ``count`` vectors meet."""
    return min(32, max(4, math.ceil(math.log2(max(count, 1) / CROWD))))


def learn_tables(vectors: np.ndarray, count: int, min_cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """The directions and limits of each hash table, for ``count`` vectors like the sampled unit vectors.

    Half of the sample teaches the rotations. The other half gives pairs at the threshold, and tables are added until
    these pairs, and by their rate of agreement any others, are missed by all tables no more often than ``RECALL`` allows.
    """
    size, rng, bits = vectors.shape[1], np.random.default_rng(7), table_bits(count)
    teaching, others = vectors[::2], vectors[1::2]
    if len(others) < 2:
        teaching, others = np.empty((0, size)), rng.normal(size=(TRIALS, size))
        others /= np.linalg.norm(others, axis=1, keepdims=True)
    others = np.tile(others, (-(-TRIALS // len(others)), 1))
    near, missed = pairs_at(others, min_cosine, rng), np.ones(len(others), bool)
    middle = teaching.mean(axis=0) if len(teaching) else np.zeros(size)
    spare, tables, agreed = np.empty((size, 0)), [], 0.0
    while not tables or missed.sum() > (1 - RECALL) * len(missed) or \
            (1 - agreed / len(tables)) ** len(tables) > 1 - RECALL:
        while spare.shape[1] < bits:
            more = learn_rotation(teaching, rng) if len(teaching) else np.linalg.qr(rng.normal(size=(size, size)))[0]
            spare = np.hstack([spare, more])
        planes, spare = spare[:, :bits], spare[:, bits:]
        tables.append((planes, middle @ planes))
        apart = table_cells(others, tables[-1:]) != table_cells(near, tables[-1:])
        missed &= apart[:, 0]
        agreed += 1 - apart.mean()
    return tables


def unit_rows(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """The vectors in the given rows of a list column, which have one length, scaled to length 1."""
    vectors = np.array([column[int(i)].as_py() for i in rows], float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table_cells(vectors: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The cell of each vector in each hash table: on which sides of its limits it lies, as a number."""
    return np.stack([(vectors @ planes > limits) @ (1 << np.arange(planes.shape[1])) for planes, limits in tables],
                    axis=1).astype(np.uint32).view(np.int32)


def codes(vectors: DataFrame, planes, count: int, min_cosine: float) -> DataFrame:
    """``id, label, size, cells`` for each of ``vectors`` (``id, label, embedding``)."""
    def run(batches):
        own = dict(planes.value)
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.nonzero(sizes == size)[0]
                if size not in own:
                    own[size] = learn_tables(np.empty((0, size)), count, min_cosine)
                cells = table_cells(unit_rows(column, rows), own[size])
                ends = np.arange(len(rows) + 1, dtype=np.int32) * cells.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)),
                     pa.array(sizes[rows], pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel()))],
                    ["id", "label", "size", "cells"])

    return vectors.mapInArrow(run, f"id long, label {vectors.schema['label'].dataType.simpleString()}, "
                                   "size int, cells array<int>")


def compare_block(table: pa.Table, min_cosine: float) -> pa.Table:
    """``id, links, root`` for the vectors of one comparison that have a link.

    ``links`` leaves out pairs that an earlier hash table has brought together already.
    """
    ids, weights, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
    cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors = unit_rows(table["embedding"].combine_chunks(), np.arange(len(ids)))
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    linked = vectors @ vectors.T >= min_cosine
    linked &= ~np.eye(len(ids), dtype=bool) if first == second else block[:, None] != block
    one, other = np.nonzero(linked)
    for earlier in cells.T[:table["table"][0].as_py()]:
        apart = earlier[one] != earlier[other]
        one, other = one[apart], other[apart]
    links = np.bincount(one, weights[other], len(ids)).astype(np.int64)
    root = ids
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    some = linked.any(axis=1)
    return pa.table({"id": ids[some], "links": links[some], "root": root[some]})


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings``.

    ``embeddings`` has ``vec_id, label, embedding``. Two vectors link if their labels are equal and
    their cosine is at least ``min_cosine``. A null label or ``vec_id`` and a vector that is null,
    zero or has a null or non-finite component link with nothing, nor do vectors of
    different length. ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks the rows that bear it. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    groups = store(rows.where("vec_id is not null and label is not null").where(usable)
                   .groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sample = groups.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    sizes = sample.value_lengths().to_numpy()
    count = groups.count()
    planes = spark.sparkContext.broadcast(
        {size: learn_tables(unit_rows(sample, np.nonzero(sizes == size)[0]), count, min_cosine)
         for size in np.unique(sizes).tolist()})

    cell = ["label", "size", "table", "cell"]
    coded = store(codes(groups.select("id", "label", "embedding"), planes, count, min_cosine))
    placed = coded.select("*", F.posexplode("cells").alias("table", "cell"))
    shared = store(placed.groupBy(cell).count().where("count > 1")
                   .withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    pairs_of_blocks = (placed.join(shared, cell).withColumn("block", own)
                       .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                       .withColumn("first", F.least("block", "other"))
                       .withColumn("second", F.greatest("block", "other")).drop("blocks", "other"))
    links = store(pairs_of_blocks.join(groups.select("id", "copies", "embedding"), "id")
                  .groupBy(*cell, "first", "second")
                  .applyInArrow(lambda table: compare_block(table, min_cosine),
                                "id long, links long, root long"))

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    found = (groups.join(counts, "id", "left").join(components, "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    own_links = F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)))
    return (rows.join(found, ["label", "embedding"], "left")
            .select("vec_id", own_links.cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table in ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
