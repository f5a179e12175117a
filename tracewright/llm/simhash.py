"""Near-duplicate documents by SimHash fingerprints.

Every document becomes a 64-bit fingerprint whose bits are the majority vote of
its shingles' hashes, so near copies differ in few bits. Fingerprints at most
``max_bits`` apart are found by meeting in the middle: each distinct fingerprint
emits all variants within half that distance, and two fingerprints are close
enough exactly if they share a variant. Only variants meet in the shuffle, never
all pairs of a group: all fingerprints at one variant link to the smallest of them.
"""

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.operators.components import connected_components
from tracewright.sources.stored import store

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8, as a signed 64-bit number.

    A-Z count as a-z; words lie between ASCII white space. A text with fewer words than
    a shingle is one shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    votes, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, BLOCK)]:
        bits = np.unpackbits(np.array(block, np.uint64).view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        total += len(block)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for each row of ``docs``; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "bits"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, bits long")


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that join all of ``prints.bits`` at most ``max_bits`` apart.

    Each link is a true one, and any two fingerprints that close are linked directly or
    through a third. ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: variants reach half of it from either side")
    flips = [sum(1 << b for b in chosen) for n in range(max_bits // 2 + 1)
             for chosen in combinations(range(64), n)]
    masks = np.array(flips, np.uint64).view(np.int64).tolist()
    variants = (prints.select("bits").where("bits is not null").distinct()
                .select("bits", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
                .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant")))
    smallest = F.min("bits").over(Window.partitionBy("variant"))
    return (variants.select(smallest.alias("a"), F.col("bits").alias("b")).where("a < b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is in 16 hex digits. ``component_id`` is the smallest ``doc_id`` that
    can be reached over links between fingerprints at most ``max_bits`` apart. Null and
    empty texts share fingerprint zero and link like any other. Repeated rows stay
    repeated. A null ``doc_id`` is never the smallest; a group of nothing else has a null
    component. Other columns of ``docs`` are ignored.
    """
    prints = store(fingerprints(docs, shingle_words))
    per_print = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(prints, max_bits), "a", "b")
    rooted = store(per_print.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
                   .select("bits", "first_id", F.coalesce("component", "bits").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(smallest, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table in ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
