"""Passages that repeat across documents, removed sentence by sentence.

Every run of consecutive sentences that is long enough to be no coincidence is hashed,
and equal hashes from all documents meet in a shuffle. The first place of a run stays;
sentences that any later place covers go. From each sentence the shortest long-enough run
is taken both onwards and backwards, so that a repeated passage is covered up to its ends.

The documents are read twice. The first scan only counts 64-bit hashes and turns the
repeated ones into a bit filter of fixed size; the second scan emits, with their places,
the few runs that pass it, and decides on 128 bits. A full filter costs time and never a
result.
"""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.bitfilter import bit_filter, in_filter
from tracewright.sources.stored import store

RUN_SENTENCES = 2
RUN_WORDS = 16
FILTER_BITS = 27
# A sentence ends with . ! or ? before white space, with a line, with a full-width, Khmer or Burmese stop,
# or with white space after a Thai, Lao or Tibetan letter, as these scripts have spaces between sentences only.
SENTENCE_END = re.compile(rb"[.!?]+\s+|\n\s*|(?:\xe3\x80\x82|\xef\xbc[\x81\x9f]|\xe1\x9f\x94|\xe1\x81\x8b)+\s*"
                          rb"|\xe0[\xb8-\xbf][\x80-\xbf]\s+")
# What counts as a word in UTF-8 text without spaces: an ideograph or kana, or four letters of Thai, Lao,
# Tibetan, Burmese or Khmer.
UNSPACED_WORD = re.compile(rb"\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]"
                           rb"|\xf0[\xa0-\xb3][\x80-\xbf]{2}"
                           rb"|(?:\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80\x81\x9e\x9f][\x80-\xbf]){4}")


def sentence_runs(text: bytes, run_sentences: int, run_words: int):
    """``start, end, content`` of each run in a UTF-8 text, as byte offsets and normalised words.

    Case, spacing and sentences without words make no difference to ``content``.
    """
    ends = [m.end() for m in SENTENCE_END.finditer(text)] + [len(text)]
    pieces = [(a, b, words) for a, b in zip([0, *ends], ends) if (words := text[a:b].lower().split())]
    contents = [b" ".join(words) for _, _, words in pieces]
    if text.isascii() or not UNSPACED_WORD.search(text):
        sizes = (len(words) for _, _, words in pieces)
    else:
        sizes = (sum(len(UNSPACED_WORD.findall(word)) or 1 for word in words) for _, _, words in pieces)
    upto = [0, *accumulate(sizes)]
    n = len(pieces)

    def enough(first, last):
        return last - first >= run_sentences and upto[last] - upto[first] >= run_words

    runs, last, first = set(), 0, 0
    for onwards in range(n):
        while last <= n and not enough(onwards, last):
            last += 1
        if last > n:
            break
        runs.add((onwards, last))
    for backwards in range(1, n + 1):
        while enough(first + 1, backwards):
            first += 1
        if enough(first, backwards):
            runs.add((first, backwards))
    return [(pieces[a][0], pieces[b - 1][1], b" ".join(contents[a:b])) for a, b in sorted(runs)]


def run_hashes(docs: DataFrame, run_sentences: int, run_words: int) -> DataFrame:
    """``key``: a 64-bit hash of each run of each document."""
    def run(batches):
        for batch in batches:
            keys = [xxhash.xxh3_64_intdigest(content) for text in batch.column("text").cast(pa.binary())
                    for _, _, content in sentence_runs(text.as_py() or b"", run_sentences, run_words)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(run, "key long")


def run_places(docs: DataFrame, wanted, run_sentences: int, run_words: int) -> DataFrame:
    """``high, low, doc_id, version, start, end`` of the runs whose 64-bit hash passes the filter.

    ``high`` and ``low`` are a 128-bit hash of the run, ``version`` is one of the document's text.
    """
    def run(batches):
        for batch in batches:
            of, versions, places, digests = [], [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                text = text.as_py() or b""
                runs = sentence_runs(text, run_sentences, run_words)
                keys = np.array([xxhash.xxh3_64_intdigest(content) for _, _, content in runs], np.uint64)
                version = xxhash.xxh64_intdigest(text, 42)
                for at in in_filter(wanted.value, keys).tolist():
                    of.append(i)
                    versions.append(version)
                    places.append(runs[at][:2])
                    digests.append(xxhash.xxh3_128_digest(runs[at][2]))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 batch.column("doc_id").take(pa.array(of, pa.int64())),
                 pa.array(np.array(versions, np.uint64).view(np.int64)),
                 pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                ["high", "low", "doc_id", "version", "start", "end"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"high long, low long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "version long, start long, end long")


def repeated_passages(docs: DataFrame, run_sentences: int = RUN_SENTENCES,
                      run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, version, start, end`` of each run that occurs earlier, in byte offsets.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.
    ``version`` is Spark's ``xxhash64`` of the text and tells documents of one id apart.
    """
    hashes = run_hashes(docs, run_sentences, run_words)
    again = hashes.groupBy("key").count().where("count > 1")
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(again, FILTER_BITS))
    places = store(run_places(docs, wanted, run_sentences, run_words))
    place = F.struct("doc_id", "version", "start")
    # Stored, so that the join below has shuffles of its own and can split a passage that is everywhere.
    first = store(places.groupBy("high", "low").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                  .where("n > 1").drop("n"))
    return places.join(first, ["high", "low"]).where(place != F.col("first")).select(
        "doc_id", "version", "start", "end")


def without_repeats(docs: DataFrame, run_sentences: int = RUN_SENTENCES,
                    run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_bytes`` added or replaced.

    All rows stay, also those that lose their whole text; a null text stays null. Repeated
    rows with the same ``doc_id`` and text count as one document and are treated alike.
    """
    docs = docs.drop("removed_bytes")
    nothing = F.array().cast("array<struct<start:long,size:long>>")
    start = F.struct(F.lit(0).cast("long").alias("upto"), nothing.alias("kept"))

    def keep_gap(so_far, hit):
        gap = F.struct(so_far["upto"].alias("start"), (hit["start"] - so_far["upto"]).alias("size"))
        return F.struct(F.greatest(so_far["upto"], hit["end"]).alias("upto"),
                        F.when(gap["size"] > 0, F.concat(so_far["kept"], F.array(gap)))
                        .otherwise(so_far["kept"]).alias("kept"))

    cuts = (repeated_passages(docs, run_sentences, run_words).groupBy("doc_id", "version")
            .agg(F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))), start, keep_gap)
                 .alias("cut")))
    doc, utf8 = F.struct(*docs.columns), F.col("_row.text").cast("binary")
    rest = F.array(F.struct(F.col("cut.upto").alias("start"), F.octet_length("_row.text").cast("long").alias("size")))
    pieces = F.transform(F.concat("cut.kept", rest),
                         lambda k: F.substring(utf8, (k["start"] + 1).cast("int"), k["size"].cast("int"))
                         .cast("string"))
    text = F.when(F.col("cut").isNull(), F.col("_row.text")).otherwise(F.array_join(pieces, ""))
    joined = (docs.select(doc.alias("_row"), F.xxhash64("text").alias("key"))
              .join(cuts, F.col("_row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("version")),
                    "left"))
    return joined.select(*[(text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns],
                         (F.octet_length("_row.text") - F.octet_length(text)).alias("removed_bytes"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table in ``root`` without the passages it repeats."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
