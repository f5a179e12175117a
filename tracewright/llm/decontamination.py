"""Benchmark text inside documents, found by a prefix-filtered set join.

A benchmark item leaks into a document if any run of ``WINDOW_WORDS`` of its words
occurs there. Comparing every window with every document is out of the question, so
each window is looked up by one shingle alone: all its shingles must occur, hence the
rarest one in the whole corpus is a sufficient prefix. Where a document holds that
shingle, its place in the window and the document's length bound where the window could
lie, and the words there are compared one by one.

The documents are read twice, once to count the benchmark's shingles and once to look
them up. Both scans carry a bit filter of fixed size that names the shingles of interest;
a benchmark that fills it costs time and never a result.
"""

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.bitfilter import bit_filter, in_filter
from tracewright.sources.stored import store

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS = 24
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
MIX = 0x9E3779B97F4A7C15


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z."""
    return (text or b"").translate(WORD_BYTES).split()


def shingle_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each run of ``size`` words, given the words' codes."""
    runs = max(0, len(codes) - size + 1)
    keys = np.full(runs, size, np.uint64)
    for i in range(size):
        keys = (keys ^ codes[i:i + runs]) * np.uint64(MIX)
        keys ^= keys >> np.uint64(29)
    return keys


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def item_windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """``item_id, window, size, shingles``: each item's windows with their words and shingle keys."""
    def run(batches):
        for batch in batches:
            rows = {"item_id": [], "window": [], "size": [], "shingles": []}
            for item, text in zip(batch.column("item_id").to_pylist(),
                                  batch.column("text").cast(pa.binary()).to_pylist()):
                words = words_of(text)
                size = min(window_words, len(words))
                for start in range(len(words) - size + 1 if words else 0):
                    window = words[start:start + size]
                    run_words = min(shingle_words, size)
                    rows["item_id"].append(item)
                    rows["window"].append(b" ".join(window).decode())
                    rows["size"].append(run_words)
                    rows["shingles"].append(
                        shingle_keys(word_codes(window), run_words).view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(rows, schema)

    schema = pa.schema([("item_id", pa.string()), ("window", pa.string()), ("size", pa.int32()),
                        ("shingles", pa.list_(pa.int64()))])
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(run, "item_id string, window string, size int, shingles array<long>"))


def corpus_counts(docs: DataFrame, wanted, sizes: list[int]) -> DataFrame:
    """``key, n``: how often the shingles that pass the filter occur in all documents."""
    def run(batches):
        for batch in batches:
            seen = [np.empty(0, np.uint64)]
            for text in batch.column("text").cast(pa.binary()):
                codes = word_codes(words_of(text.as_py()))
                for size in sizes:
                    keys = shingle_keys(codes, size)
                    seen.append(keys[in_filter(wanted.value, keys)])
            keys, counts = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

    return (docs.select("text").mapInArrow(run, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def lookups(docs: DataFrame, wanted, sizes: list[int], window_words: int) -> DataFrame:
    """``row, doc_id, n_words, places`` for each document.

    ``places`` has the shingles that pass the filter, each with its position and with the
    words around it that a window could cover. ``row`` is unique to a row.
    """
    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, n_words, places = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = words_of(text.as_py())
                codes, found = word_codes(words), []
                for size in sizes:
                    keys = shingle_keys(codes, size)
                    for at in in_filter(wanted.value, keys).tolist():
                        first = max(0, at - window_words + size)
                        found.append({"key": int(keys[at:at + 1].view(np.int64)[0]), "at": at,
                                      "first": first, "around": b" ".join(
                                          words[first:at + window_words]).decode()})
                rows.append(row)
                n_words.append(len(words))
                places.append(found)
                row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(places, place_type)], ["row", "doc_id", "n_words", "places"])

    place_type = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int64()), ("first", pa.int64()),
                                     ("around", pa.string())]))
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "n_words long, places array<struct<key: long, at: long, first: long, "
                                "around: string>>")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids, contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any occurrence of a window of ``benchmark``
    (``item_id, text``), ``item_ids`` lists the items with such a window, as sorted text. An
    item shorter than a window is one window. Null and empty texts have no words and no
    windows. Repeated items count once, and an item without id covers words but isn't
    listed. Repeated documents are judged one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    windows = store(item_windows(benchmark, window_words, shingle_words).distinct())
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    shingles = windows.select("window", F.posexplode("shingles").alias("offset", "key"))
    counts = corpus_counts(docs, spark.sparkContext.broadcast(bit_filter(shingles, FILTER_BITS)), sizes)
    rarest = store(shingles.join(counts, "key").groupBy("window")
                   .agg(F.min(F.struct("n", "key", "offset")).alias("rarest"))
                   .select("window", "rarest.key", "rarest.offset"))
    read = store(lookups(docs, spark.sparkContext.broadcast(bit_filter(rarest, FILTER_BITS)), sizes, window_words))

    places = read.select("row", F.explode("places").alias("p")).select("row", "p.*")
    start = F.col("at") - F.col("offset")
    words = F.split("window", " ")
    lies = F.slice(F.split("around", " "), (start - F.col("first") + 1).cast("int"), F.size(words))
    windows_hit = (places.join(rarest, "key").where(start >= F.col("first")).where(lies == words)
                   .select("row", "window", start.alias("start"), (start + F.size(words)).alias("end")))
    items = windows_hit.select("row", "window").distinct().join(windows.select("window", "item_id"), "window")
    listed = items.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda so_far, hit: F.struct(
            F.greatest(so_far["upto"], hit["end"]).alias("upto"),
            (so_far["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(so_far["upto"], hit["start"])))
            .alias("n")),
        lambda so_far: so_far["n"])
    hits = windows_hit.groupBy("row").agg(covered.alias("n_hit"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (read.select("row", "doc_id", "n_words").join(hits, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
                    item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of the ``documents`` in ``root`` comes from its ``benchmark`` items."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
