"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are densities: insults from a word list and typical word beginnings
from the labelled documents, insults close to a second-person pronoun, capitals, punctuation and words
disguised with digits or signs. The labelled documents are split by a checksum of their
id: two parts teach the word beginnings, one the trees and one the calibration, which turns
the trees' output into a probability. The last part is held out.
"""

import math
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.sources.stored import store

FOLDS = 5
TEST_FOLD, STEM_FOLDS, TREE_FOLDS, CALIBRATION_FOLD = 0, (1, 2), (3,), 4
# A stem is a whole word or its beginning of so many letters.
STEM_LETTERS = (4, 5, 6)
STEMS = 500
EVIDENCE = 5
# The most labelled documents that teach stems; their labels fit into a broadcast at any input size.
STEM_DOCS = 20_000
NEAR_WORDS = 5
# Common insults, in their plain spelling.
INSULTS = """
    ass asshole bastard bitch brainless clown coward creep crap cretin damn degenerate disgusting dumb
    dumbass fool freak fuck fucking garbage hate idiot idiotic imbecile jerk kill liar loser lowlife moron
    moronic pathetic pig retard rubbish scum shit shut slut stupid suck trash ugly useless vermin vile
    whore worthless
    arschloch blödmann dumm dummkopf idiotin scheiße trottel
    connard crétin idiote imbécile merde stupide
    basura cabrón estúpido idiota imbécil mierda puta
""".split()
# Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes
""".split()
FEATURES = ("insults", "insult_rate", "stems", "stem_rate", "near_you_rate", "capital_rate",
            "punctuation_rate", "shout_rate", "disguised_rate", "disguised_insults", "length")
SIGNS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CAPITALS = bytes(range(65, 91))
DISGUISED = re.compile(rb"(?<!\S)[a-z@$]+[0-9@$*!]+[a-z]+(?!\S)")
PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")


def fold(doc_id: Column) -> Column:
    """The part of the documents that an id belongs to; a null id is in the first."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS, F.lit(0)).cast("int")


def text_features(text: str, insults: set[str], you: set[str], stems: dict[str, float],
                  heads: set[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; ``heads`` has the first letters of all stems."""
    data = text.encode()
    low = text.lower().encode()
    words = low.translate(SIGNS).decode().split()
    n, size = max(1, len(words)), max(1, len(data))
    hits = [i for i, word in enumerate(words) if word in insults]
    near = sum(not you.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    weights = [max(stems.get(stem, 0) for stem in (word, *(word[:k] for k in STEM_LETTERS)))
               for word in words if word[:STEM_LETTERS[0]] in heads]
    disguised = DISGUISED.findall(low)
    unmasked = sum(word.translate(PLAIN).decode() in insults for word in disguised)
    return [len(hits), len(hits) / n, sum(weights), sum(weights) / n, near / n,
            (size - len(data.translate(None, CAPITALS))) / size,
            (size - len(data.translate(None, PUNCTUATION))) / size,
            data.count(b"!") / n, len(disguised) / n, unmasked, math.log1p(n)]


def learn_stems(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """The ``STEMS`` words and beginnings most typical of toxic documents, with their log-odds.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1), of which at most
    ``STEM_DOCS`` are used. Beginnings that may be typical by chance are left out.
    """
    sample = store(labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(STEM_DOCS))
    total = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return {}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.concat(words, *[F.transform(words, lambda word: F.substring(word, 1, k)) for k in STEM_LETTERS])
    counts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).where("stem <> ''")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    rate, usual = F.col("toxic") / (F.col("toxic") + F.col("clean")), F.lit(total["toxic"] / total["n"])
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (1 - usual) / usual)
    # How much likelier the counts are at this stem's own rate of toxic documents than at the usual one.
    evidence = F.col("toxic") * F.log(rate / usual) + F.when(rate < 1, F.col("clean") * F.log(
        (1 - rate) / (1 - usual))).otherwise(0)
    top = (counts.where("toxic > 0").select("stem", odds.alias("odds"), evidence.alias("evidence"))
           .where(f"odds > 1 and evidence > {EVIDENCE}").orderBy(F.desc("evidence"), "stem")
           .limit(STEMS).collect())
    return {r["stem"]: r["odds"] for r in top}


def features(docs: DataFrame, stems: dict[str, float]) -> DataFrame:
    """``doc_id, features`` for each row of ``docs``; a null text counts as empty."""
    insults, you = set(INSULTS), set(SECOND_PERSON)
    heads = {stem[:STEM_LETTERS[0]] for stem in stems}

    def run(batches):
        for batch in batches:
            found = [text_features(t.as_py() or "", insults, you, stems, heads) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "features array<double>")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    Labels (``doc_id, toxic``) teach the model only where ``held_out`` is false; rows with a null
    label, or a label for no document, teach nothing, and of contradicting labels toxic counts. Without labels of both kinds to learn
    from, every score is 0. Null and empty texts are scored like any other. Repeated rows
    stay repeated; columns besides ``doc_id`` and ``text`` are ignored.
    """
    part = fold(F.col("doc_id"))
    labels = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where("toxic in (0, 1)").where(part != TEST_FOLD).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    kinds = {(row["part"], row["toxic"]) for row in labels.select(part.alias("part"), "toxic").distinct().collect()}
    # With few labels a part of them may lack a kind; then all of them teach every step, and none is left to calibrate.
    steps = (STEM_FOLDS, TREE_FOLDS, (CALIBRATION_FOLD,))
    apart = all({toxic for i, toxic in kinds if i in folds} == {0, 1} for folds in steps)
    stems = learn_stems(docs, labels.where(part.isin(*STEM_FOLDS)) if apart else labels)
    table = store(features(docs, stems)).withColumn("vector", array_to_vector("features"))
    taught = table.join(labels, "doc_id").select("vector", part.alias("part"), F.col("toxic").cast("double"))
    for_trees = taught.where(F.col("part").isin(*TREE_FOLDS)) if apart else taught
    result = table.select("doc_id", (part == TEST_FOLD).alias("held_out"), "vector")
    if for_trees.select("toxic").distinct().count() < 2:
        return result.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.3,
                          seed=7).fit(for_trees)
    chance = vector_to_array("probability")[1]
    # The calibration sees a weighted point for each thousandth, not each document.
    points = (trees.transform(taught.where((F.col("part") == CALIBRATION_FOLD) & F.lit(apart)))
              .groupBy(F.round(chance, 3).alias("chance"))
              .agg(F.avg("toxic").alias("toxic"), F.count("*").cast("double").alias("weight")))
    scored = trees.transform(result).withColumn("chance", chance)
    score = F.col("chance")
    if not points.isEmpty():
        calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", weightCol="weight",
                                         predictionCol="calibrated").fit(points)
        scored = calibration.transform(scored)
        score = 0.99 * F.col("calibrated") + 0.01 * F.col("chance")  # keeps the order within a flat stretch
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table in ``root``, learned from its ``labels``."""
    return toxicity(spark.read.parquet(f"{root}/documents.parquet"),
                    spark.read.parquet(f"{root}/labels.parquet"))
