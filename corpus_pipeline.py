"""From raw documents to token ids: the stages that clean a training corpus.

Each stage gets what the one before it kept, as a stored table, and returns a DataFrame. All but
the last return the columns of ``documents``. Every stage decides row by row: it numbers the rows first, so null
and repeated ids make no difference. The numbers to drop are stored before the documents are
read for them, so Spark knows their size and moves the texts only if the list is long.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm import decontamination, languages, pieces, simhash, substrings
from tracewright.sources.stored import store


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for each row, and the name of the new column."""
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    return store(docs.withColumn(row, F.monotonically_increasing_id())), row


def without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The rows whose numbers aren't among the ``doc_id`` of ``dropped``, without their number."""
    return rows.join(store(dropped.select(F.col("doc_id").alias(row))), row, "left_anti").drop(row)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language, as those without letters; without labels to learn from, none."""
    model = languages.learn_languages(docs)
    if not model.languages:
        return docs
    rows, row = numbered(docs)
    found = languages.document_shares(rows.select(F.col(row).alias("doc_id"), "text"), model)
    return without(rows, row, found.where(F.col("lang_pred") == languages.UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: one with the smallest id, or without any if all lack it."""
    rows, row = numbered(docs)
    # Ordered by id, nulls last, then by number.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    return without(rows, row, groups.where("doc_id <> component_id").select(F.col("doc_id.row").alias("doc_id")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages out that an earlier document has, and documents that held nothing else."""
    rest = substrings.without_repeats(docs)
    return (rest.where("removed_bytes is null or removed_bytes = 0 or trim(text) <> ''")
            .withColumn("n_chars", F.when(F.col("removed_bytes") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold text of a benchmark item."""
    rows, row = numbered(docs)
    found = decontamination.contamination(rows.select(F.col(row).alias("doc_id"), "text"),
                                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(rows, row, found.where("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The best segmentations of each document by score, and its token ids as the vocabulary's own library gives them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return (pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), path, text_size=pieces.PART_SIZE, with_ids=True)
            .withColumn("n_pieces", F.size("ids")))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark text", drop_contaminated),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
