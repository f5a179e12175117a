"""The corpus pipeline: its stages drop what they should and keep the rest."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tracewright.llm import pieces

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_of_copies_stays(spark, scratch_dir):
    rng = random.Random(9)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghijklmn", k=6)) for _ in range(90)) for _ in range(4))
    # Made-up documents: repeated rows, copies without an id, and an id that a copy shares with a unique text.
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (3, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 2), (d, 3)])


def test_stages_keep_clean_documents_only(spark, scratch_dir):
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghijklmn", k=6)) for _ in range(12)) + "."
    text = lambda n=8: " ".join(sentence() for _ in range(n))
    passage, item = text(6), text(2)
    # Made-up documents: two clean, one without letters, one copy, one shared passage, one benchmark leak.
    rows = [(1, text()), (2, f"{text()} {passage} {text()}"), (3, "123 !?"), (4, None), (6, f"{text()} {passage}"),
            (7, f"{text()} {item} {text()}")]
    rows.append((5, rows[0][1]))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert [sorted(k) for k in kept.values()] == [[1, 2, 5, 6, 7], [1, 2, 6, 7], [1, 2, 6, 7], [1, 2, 6]]
    cleaned = kept["repeated passages"]
    assert cleaned[2].text == rows[1][1] and passage not in cleaned[6].text
    assert cleaned[6].n_chars == len(cleaned[6].text) > 500

    final = {r.doc_id: r.n_pieces for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(final) == [1, 2, 6] and min(final.values()) > 100


def run_stages(spark, folder, rows, item="nothing of this kind stands anywhere in any of these texts"):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    return docs.collect()


@pytest.mark.parametrize("lang", ["en", None])
def test_ids_that_are_null_or_shared_make_no_difference(spark, scratch_dir, lang):
    rng = random.Random(13)
    text = lambda: " ".join(" ".join("".join(rng.choices("abcdefghijklmn", k=6)) for _ in range(12)) + "." for _ in range(8))
    item, clean = " ".join(text().split()[:12]), [text() for _ in range(4)]
    leaked = [f"{text()} {item} {text()}" for _ in range(3)]
    # Made-up documents: clean ones share their ids, or the lack of one, with leaked ones and with each other.
    rows = [(None, clean[0]), (1, clean[1]), (1, clean[2]), (2, clean[3]), (2, clean[3]),
            (None, leaked[0]), (1, leaked[1]), (2, leaked[2])]
    kept = run_stages(spark, scratch_dir, [(i, t, lang, "s", len(t)) for i, t in rows], item)
    assert sorted(r.text for r in kept) == sorted(clean)


def test_a_text_in_three_languages_stays(spark, scratch_dir):
    rng = random.Random(14)
    words = lambda letters, n: " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    letters = {"xx": "abcdefgh", "yy": "mnopqrst", "zz": "uvwxyzij"}
    rows = [(i, words(of, 80), lang) for i, (lang, of) in enumerate([*letters.items()] * 5)]
    rows.append((99, " ".join(words(of, 40) for of in letters.values()), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("row", F.lit(1))
    kept = corpus_pipeline.identify_language(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_an_empty_table_stays_empty(spark, scratch_dir):
    assert run_stages(spark, scratch_dir, []) == []
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_documents_get_their_best_segmentations_and_the_ids_of_the_library(spark, scratch_dir):
    rows = [(1, "The quick brown fox jumps over it"), (2, None), (3, ""), (4, "The  end\n of é😀"), (4, "The end")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], COLUMNS).coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    found = corpus_pipeline.encode_pieces(spark, docs, scratch_dir).collect()
    assert [r.segmentations for r in found] == [r.segmentations for r in pieces.encode_texts(docs, path).collect()]
    assert len(found[0].segmentations) == 2 and found[0].segmentations[0].score > found[0].segmentations[1].score
    assert [r.ids for r in found] == SentencePieceProcessor(model_file=path).encode([t or "" for _, t in rows])
