"""Each document operator over rows that real tables hold: nulls, repeats, clashing columns, nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tracewright.llm import (alignment, decontamination, language_model, languages, licenses, pieces, simhash, substrings,
                             token_counts, toxicity)

WORDS = "the quick brown fox jumps over the lazy dog while nobody is watching it. "
# Made-up documents: null, empty, blank, signs only, very long, repeated, and one without an id.
DOCS = [(1, None), (2, ""), (3, " \n\t "), (4, "?! 12"), (5, WORDS * 3000), (6, WORDS), (6, WORDS), (7, WORDS),
        (None, "no id here"), (8, "ж" * 3000), (9, "a\x00b")]
CLASHES = ("bits", "row", "key", "features", "version", "cut", "doc", "vector", "languages", "sentences", "lang_pred")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contamination(docs):
    return decontamination.contamination(docs, docs.sparkSession.createDataFrame(
        [("i", WORDS), (None, "no id"), ("e", None)], "item_id string, text string"))


def toxic(docs):
    return toxicity.toxicity(docs, docs.sparkSession.createDataFrame(
        [(i, i % 2) for i in range(1, 9)] + [(None, 1), (3, None)], "doc_id long, toxic int"))


def language_scores(docs):
    counts = language_model.word_counts(docs)
    return language_model.score(docs, language_model.learn(docs, counts), counts)


OPERATORS = {
    "alignment": lambda docs: alignment.align_tokens(
        docs, tokenizer(token_counts.TOKENIZER_FILE), tokenizer(pieces.MODEL_FILE)),
    "language model": language_scores,
    "token ids": lambda docs: pieces.token_ids(docs, tokenizer(pieces.MODEL_FILE)),
    "near duplicates": simhash.near_duplicates,
    "toxicity": toxic,
    "pieces": lambda docs: pieces.encode_texts(docs, tokenizer(pieces.MODEL_FILE)),
    "token counts": lambda docs: token_counts.count_tokens(docs, tokenizer(token_counts.TOKENIZER_FILE)),
    "repeats": substrings.without_repeats,
    "contamination": contamination,
    "languages": lambda docs: languages.document_shares(docs, languages.learn_languages(docs)),
    "licenses": licenses.scan_licenses,
}


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    return docs.withColumns({name: F.lit("other") for name in CLASHES})


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, name):
    found = [r.doc_id for r in OPERATORS[name](documents(spark, DOCS)).collect()]
    key = lambda i: (i is None, i)
    assert sorted(found, key=key) == sorted((i for i, _ in DOCS), key=key)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []
