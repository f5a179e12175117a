"""How likely a text is under a maximum-entropy model of its words, learnt from the corpus.

Frequent words hang in a tree: a class, a smaller class in it, a word. Each step is a softmax over few
branches, whose scores add up the branch's own frequency and one weight for each feature of
the words before: the last one, the last two, and the one before the last. Features share a table of weights of fixed size
by hashing. All rarer words are one branch of the first step, told apart by their frequency alone.

Training goes in rounds. Each has its own share of the documents; every task counts how often each
weight was wanted, and how often it would be if the model drew the words; Spark adds these counts up over tasks, and the
weights move by their ratio. Counts of words are exact: those of frequent ones go to every task, the others are joined.
"""

from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.sources.stored import store

BRANCHES = 40
# The last branch of the first step holds the rare words.
FREQUENT = (BRANCHES - 1) * BRANCHES ** 2
ROWS = 1 << 15
ROUNDS = 3
# How far weights move, and how many occurrences count as a hint only.
RATE, DOUBT = 0.5, 16.0
# Words whose branches are held at once, and words of texts read together.
TOKENS_AT_ONCE = 4_000
TEXTS_AT_ONCE = 500_000
REMEMBERED = 300_000
ALL = np.ones(BRANCHES, np.float32)
END = b""
START = FREQUENT + (1 << 16)
FOLDS, TEST_FOLD = 7, 2


def tokens(text: str | None) -> list[bytes]:
    """The words between ASCII white space, A-Z as a-z, and one end."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each token occurs in ``docs.text``."""
    def run(batches):
        counts = Counter()

        def flush():
            found = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()),
                                                "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens(text.as_py()))
                if len(counts) > REMEMBERED:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Model:
    """The frequent words, the frequencies in their tree, and the weights of features."""

    def __init__(self, words: list[bytes], counts: np.ndarray, n_tokens: int, n_words: int):
        self.n_tokens, self.n_words = n_tokens, n_words
        self.counts = np.append(counts, np.zeros(FREQUENT - len(counts), np.int64))
        # Beside their occurrences, rare words have one more each, and so has what never occurred.
        self.rare = n_tokens - int(counts.sum()) + n_words - len(words) + 1
        self.rank = dict(zip(words, range(len(words))))
        tree = self.counts.reshape(BRANCHES - 1, BRANCHES, BRANCHES)
        first = np.append(tree.sum(axis=(1, 2)), self.rare)
        steps = np.concatenate([first[None], tree.sum(axis=2), tree.reshape(-1, BRANCHES)])
        with np.errstate(divide="ignore"):
            self.own = np.maximum(np.log(steps / np.maximum(steps.sum(axis=1, keepdims=True), 1)), -1e4).astype(np.float32)
        self.weights = np.zeros((ROWS, BRANCHES), np.float32)


def spread(numbers: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers, good in their upper bits."""
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (numbers ^ numbers >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


class Batch:
    """The tokens of some texts as numbers: their ranks (-1 if rare) and the features of the words before."""

    def __init__(self, texts: list[list[bytes]], model: Model):
        self.words = [word for text in texts for word in text]
        self.sizes = np.array([*map(len, texts)])
        self.ranks = np.fromiter(map(model.rank.get, self.words, repeat(-1)), np.int64, len(self.words))
        self.rare = np.flatnonzero(self.ranks < 0)
        before = self.ranks.copy()
        before[self.rare] = [FREQUENT + (crc32(self.words[i]) & 0xFFFF) for i in self.rare.tolist()]
        starts = np.cumsum(self.sizes) - self.sizes
        last, second = np.roll(before, 1), np.roll(before, 2)
        last[starts] = second[starts] = START
        second[np.minimum(starts + 1, len(before) - 1)] = START
        last, second = last.astype(np.uint64), second.astype(np.uint64)
        self.features = [spread(last), spread(second << np.uint64(20)), spread(last << np.uint64(40) | second)]

    def steps(self, model: Model):
        """For each step down the tree: which tokens take it, their branches and rows of weights, the
        log-likelihood of each, and how likely all branches are, up to a factor."""
        for start in range(0, len(self.ranks), TOKENS_AT_ONCE):
            part = np.arange(start, min(start + TOKENS_AT_ONCE, len(self.ranks)))
            known = part[self.ranks[part] >= 0]
            ranks = self.ranks[known]
            first = np.where(self.ranks[part] < 0, BRANCHES - 1, self.ranks[part] // BRANCHES ** 2)
            for tokens_here, nodes, branches in (
                    (part, np.zeros(len(part), np.int64), first),
                    (known, 1 + ranks // BRANCHES ** 2, ranks // BRANCHES % BRANCHES),
                    (known, BRANCHES + ranks // BRANCHES, ranks % BRANCHES)):
                salt = spread(nodes.astype(np.uint64))
                rows = [(spread(feature[tokens_here] ^ salt) >> np.uint64(49)).astype(np.uint16) for feature in self.features]
                scores = model.own.take(nodes, axis=0)
                for row in rows:
                    scores += model.weights.take(row, axis=0)
                taken = scores[np.arange(len(branches)), branches]
                likely = np.exp(scores, out=scores)
                yield tokens_here, branches, rows, taken - np.log(likely @ ALL), likely


def batches_of(texts: pa.Array, size: int = TEXTS_AT_ONCE):
    """The tokens of ``texts``, a number of texts at a time."""
    held, n = [], 0
    for text in texts:
        held.append(tokens(text.as_py()))
        n += len(held[-1])
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def weight_sums(docs: DataFrame, model: Model) -> np.ndarray:
    """How often each weight was wanted in ``docs.text``, and how often when the model draws the branches."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        model, draw = known.value, np.random.default_rng(0)
        wanted, expected = np.zeros((2, ROWS * BRANCHES))
        for batch in batches:
            for texts in batches_of(batch.column("text")):
                for _, branches, rows, _, likely in Batch(texts, model).steps(model):
                    so_far = np.cumsum(likely, axis=1, out=likely)
                    drawn = (so_far[:, :-1] <= so_far[:, -1:] * draw.random((len(branches), 1), np.float32)).sum(axis=1)
                    for row in rows:
                        row = row * np.int64(BRANCHES)
                        np.add.at(wanted, row + branches, 1.0)
                        np.add.at(expected, row + drawn, 1.0)
        yield table(range(0, ROWS, 64), [*np.stack([wanted, expected]).astype(np.float32).reshape(2, -1, 64 * BRANCHES).transpose(1, 0, 2)])

    def add(batches):
        sums = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums")):
                values = np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
                sums[part] = sums[part] + values if part in sums else values
        yield table(sums.keys(), [x.astype(np.float32) for x in sums.values()])

    def table(parts, values):
        return pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()),
                                           "sums": pa.array([x.tobytes() for x in values], pa.binary())})

    kind = "part int, sums binary"
    found = docs.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).orderBy("part").toArrow()
    if not len(found):
        return np.zeros((2, ROWS, BRANCHES))
    sums = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in found["sums"]]).reshape(-1, 2, 64, BRANCHES)
    return sums.transpose(1, 0, 2, 3).reshape(2, ROWS, BRANCHES)


def learn(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> Model:
    """A model of ``docs.text``, whose words ``counts`` (``word, n``) has."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    model = Model(head["word"].to_pylist(), head["n"].to_numpy(), *total)
    share = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for i in range(rounds):
        wanted, expected = weight_sums(docs.where(share == i), model)
        model.weights += (RATE * np.log((wanted + DOUBT) / (expected + DOUBT))).astype(np.float32)
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``n_tokens, n_known, base_score, score``.

    A text's tokens are its words and one end; ``n_known`` of them occur in ``counts`` (``word, n``). ``score`` is
    the text's log10 probability under the model and ``base_score`` that of its words' frequencies alone, each word
    having one occurrence more than counted. Null and empty texts have the end only. Repeated rows stay repeated.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    results = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", "rare_words", *results)]

    def run(batches):
        model = known.value
        frequency = np.log10(model.counts + 1.0)
        for batch in batches:
            done = 0
            for texts in batches_of(batch.column("text")):
                words = Batch(texts, model)
                likely = np.zeros(len(words.words))
                for at, _, _, found, _ in words.steps(model):
                    likely[at] += found
                starts = np.cumsum(words.sizes) - words.sizes
                is_known = words.ranks >= 0
                ends = np.cumsum(np.bincount(np.searchsorted(starts, words.rare, "right") - 1, minlength=len(texts)))
                rare = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()),
                                                pa.array([words.words[i] for i in words.rare.tolist()], pa.binary()))
                columns = (words.sizes, np.add.reduceat(is_known.astype(np.int64), starts),
                           np.add.reduceat(np.where(is_known, frequency[words.ranks], 0), starts),
                           np.add.reduceat(likely, starts) / np.log(10))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(done, len(texts)) for c in kept), *map(pa.array, columns), rare],
                    [*kept, *results, "rare_words"])
                done += len(texts)

    columns = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    rows = store(docs.select(*kept, "text").mapInArrow(run, ", ".join(
        [*columns, "n_tokens long, n_known long, base_score double, score double, rare_words array<binary>"]))
        .withColumn("rare_row", F.monotonically_increasing_id()))
    # A rare word's frequency is joined; the frequent ones aren't here, so no word has many rows.
    rare = (rows.select("rare_row", F.explode("rare_words").alias("word")).join(counts, "word")
            .groupBy("rare_row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "rare_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more - F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))).alias("base_score"),
        (F.col("score") + more - F.size("rare_words") * F.log10(F.lit(float(model.rare)))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)) == TEST_FOLD


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table in ``root``, learnt from six sevenths of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = store(word_counts(training))
    model = learn(training, counts)
    return score(docs, model, counts).withColumn("train_tokens", F.lit(model.n_tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
