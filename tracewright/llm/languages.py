"""The languages of a document and their shares, by expectation-maximisation.

Each language is a distribution over short runs of letters, counted over all training
documents. A document is a mixture: every word comes from one of its languages, and
expectation-maximisation finds the shares that make its words likeliest. One more
language always fits a little better, so the set grows only while the gain in likelihood
beats a penalty that grows with the document's length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_BYTES = 4
GRAM_BITS = 16
PENALTY = 3.0
ROUNDS = 30
FOLDS, TEST_FOLD = 3, 1
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
LETTER_BYTES = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in bytes(range(256)).lower())


@dataclass
class LanguageModel:
    """Log-likelihood of each hashed run of letters (rows) in each language (columns)."""
    languages: list[str]
    log_likelihood: np.ndarray


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of ``GRAM_BYTES`` bytes in a text's words, and where each word's runs begin.

    Spaces before and after a word are part of its runs; digits and signs are left out.
    """
    words = text.lower().encode().translate(LETTER_BYTES).split()
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gap = b" " * (GRAM_BYTES - 1)
    padded = np.frombuffer(gap + gap.join(words) + gap, np.uint8).astype(np.uint32)
    runs = np.zeros(len(padded) - GRAM_BYTES + 1, np.uint32)
    for i in range(GRAM_BYTES):
        runs = runs << np.uint32(8) | padded[i:i + len(runs)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(gap)
    return (runs * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS), np.cumsum(sizes) - sizes


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Counts letter runs over all rows of ``docs`` (``text, lang``) whose ``lang`` isn't null.

    Spark's driver gets the model alone: at most ``2 ** GRAM_BITS`` counts for a language.
    """
    def run(batches):
        counts = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                runs, _ = letter_runs(text.as_py())
                counts[lang] = counts.get(lang, 0) + np.bincount(runs, minlength=1 << GRAM_BITS)
        for lang, n in counts.items():
            seen = np.nonzero(n)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                ["lang", "run", "n"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = (known.mapInArrow(run, "lang string, run long, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    column = {lang: i for i, lang in enumerate(languages)}
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    table[counts["run"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def shares(words: np.ndarray) -> tuple[np.ndarray, float]:
    """The mixture that makes the words likeliest, and its log-likelihood.

    ``words`` has the likelihood of each word (rows) in each language (columns).
    """
    share = np.full(words.shape[1], 1 / words.shape[1], words.dtype)
    for _ in range(ROUNDS):
        previous = share
        share = share * ((1 / (words @ share)) @ words) / len(words)
        if np.abs(share - previous).max() < 1e-3:
            break
    return share, float(np.log(words @ share).sum())


def identify(text: str | None, model: LanguageModel, penalty: float = PENALTY) -> list[tuple[str, float]]:
    """The languages of a text with their shares, largest first; none if it has no letter."""
    if not text or not model.languages or not LETTER.search(text):
        return []
    runs, starts = letter_runs(text)
    logs = np.add.reduceat(model.log_likelihood[runs], starts, axis=0)
    words = np.exp(logs - logs.max(axis=1, keepdims=True)) + np.float32(1e-12)
    order = np.argsort(-shares(words)[0], kind="stable")
    chosen, best = (order[:1], np.ones(1)), float(np.log(words[:, order[0]]).sum())
    for n in range(2, len(order) + 1):
        share, likelihood = shares(words[:, order[:n]])
        if likelihood - best <= penalty * math.log(len(words) + 1):
            break
        chosen, best = (order[:n], share), likelihood
    return sorted(((model.languages[i], min(1.0, float(s))) for i, s in zip(*chosen)),
                  key=lambda x: (-x[1], x[0]))


def document_shares(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for each row of ``docs``.

    ``lang_pred`` is the language with the largest share and ``score`` that share;
    ``languages`` lists all found. A text that is null or has no letter is ``und`` with
    score 0, as is any text if nothing was learned. Repeated rows stay repeated; columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_likelihood))
    found_type = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches):
        model = LanguageModel(*known.value)
        for batch in batches:
            found = [[{"lang": lang, "share": share} for lang, share in identify(t.as_py(), model)]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, found_type)],
                                             ["doc_id", "languages"])

    docs = docs.select("doc_id", "text")
    first = F.get("languages", F.lit(0))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "languages array<struct<lang: string, share: double>>").select(
        "doc_id", F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"), "languages")


def in_test_fold(doc_id: Column, folds: int = FOLDS, fold: int = TEST_FOLD) -> Column:
    """Whether a document is held out from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each of the ``documents`` in ``root``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(docs.where(~in_test_fold(F.col("doc_id"))))
    found = document_shares(docs, model)
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                        "languages")
