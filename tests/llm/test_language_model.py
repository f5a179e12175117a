"""The language model: probabilities that sum to one, exact counts, and better guesses than frequencies alone."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewright.llm import language_model as lm


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def fit(spark, rows, **options):
    docs = texts(spark, rows)
    counts = lm.word_counts(docs)
    return lm.learn(docs, counts, **options), counts


def test_probabilities_of_the_next_word_sum_to_one(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["red", "green", "blue", "Blue"], k=30))) for i in range(60)]
    model, counts = fit(spark, rows)
    assert np.abs(model.weights).max() > 0.1
    known = [bytes(r.word) for r in counts.collect()]
    # Every word that can follow "red green", and one that stands for all unknown ones.
    following = [[b"red", b"green", word] for word in [*known, b"unknown"]]
    batch = lm.Batch(following, model)
    likely = np.zeros(len(batch.words))
    for at, _, _, found, _ in batch.steps(model):
        likely[at] += found
    likely = np.exp(likely.reshape(-1, 3)[:, 2])
    assert model.rare == 1 and likely.sum() == pytest.approx(1, abs=1e-4)


def test_counts_and_base_scores_match_a_plain_count(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"W{i}é" for i in range(300)]
    train = [(i, " \t".join(rng.choices(words, range(1, 301), k=40))) for i in range(40)]
    other = [(100, None), (101, ""), (102, "w1É w2é  never\x0bseen"), (102, "w1É w2é  never\x0bseen"), (None, "W299é")]
    counts = Counter(t for _, text in train for t in lm.tokens(text))
    model, found = fit(spark, train)
    # With few words in the tree, most counts have to be joined.
    ranked = sorted(counts, key=lambda w: (-counts[w], w))[:20]
    small = lm.Model(ranked, np.array([counts[w] for w in ranked]), counts.total(), len(counts))
    for each in (model, small):
        rows = lm.score(texts(spark, other).withColumn("rare_row", F.lit("x")).drop("rare_row"), each, found).collect()
        assert len(rows) == len(other)
        for row in rows:
            own = lm.tokens(dict(other)[row.doc_id])
            assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
            assert row.base_score == pytest.approx(
                sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))
            if each is small:  # no weights yet: frequencies decide, and known words have no extra occurrence
                assert row.score == pytest.approx(sum(math.log10(
                    (counts[w] + (w not in ranked)) / (counts.total() + len(counts) - len(ranked) + 1)) for w in own), abs=1e-3)


def test_unseen_texts_are_likelier_than_by_frequency(spark):
    rng = random.Random(7)
    languages = [[f"{c}{i}" for i in range(50)] for c in "ab"]  # two vocabularies that don't mix
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=400))) for i in range(700)]
    model, counts = fit(spark, rows[:600])
    found = lm.score(texts(spark, rows[600:]), model, counts).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Knowing the vocabulary is worth one bit a word.
    assert (found[0] - found[1]) / found[2] > 0.6 * math.log10(2)


@pytest.mark.parametrize("rows", [[], [(1, None), (1, ""), (None, "a b")]])
def test_learning_from_nothing_or_little(spark, rows):
    docs = texts(spark, rows)
    empty = docs.where("false")
    counts = lm.word_counts(empty)
    found = lm.score(docs, lm.learn(empty, counts), counts).collect()
    assert [(r.n_known, r.base_score, round(r.score, 6)) for r in found] == [(0, 0, 0)] * len(rows)
