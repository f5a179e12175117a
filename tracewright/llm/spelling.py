"""Words of a corpus and the more frequent words that they may be misspellings of.

Two words are near if one inserted, deleted or replaced letter makes them equal. Of such a pair,
everything before the error or everything after the middle is the same, so words meet by half of their
letters. Each group that meets gets a bit-sliced index: for every position and letter, the set of the group's words
with that letter there, one bit a word. Walking through a word's letters, a few operations on
whole sets keep track of all words without an error so far and of all with one, whose letters then stand
one place earlier, later or where they were. The bits are in order of frequency, so the lowest one is the best form.
"""

import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.sources.stored import store

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form is at least so many times as frequent as its variant.
LEAST_RATIO = 2
# Larger groups meet by all letters but one instead, which leaves at most a few thousand words in each.
LARGE_GROUP = 20_000
REMEMBERED = 300_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of ``docs.text`` with enough letters and occurrences; A-Z count as a-z."""
    def run(batches):
        counts = Counter()

        def flush():
            found = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                                "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes leaves letters outside ASCII as they are.
                counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > REMEMBERED:
                    yield flush()
        yield flush()

    found = docs.select("text").mapInArrow(run, "word string, n long").where(F.length("word") >= least_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_in_group(size: int, first: int, last: int, words: list[str]) -> list[tuple[int, int, int]]:
    """``word, near words, best near word`` as positions in ``words``, for words that have any.

    Only pairs count whose shorter word has ``size`` letters and that first differ at a place from ``first`` to
    ``last``. The words are the same before ``first`` and, seen from the end, after ``last``.
    """
    sets, short = {}, 0
    for i, word in enumerate(words):
        if len(word) == size:
            short |= 1 << i
        for place in range(first, len(word)):
            key = place, word[place]
            sets[key] = sets.get(key, 0) | 1 << i
    everything, found = (1 << len(words)) - 1, []
    for i, word in enumerate(words):
        same, replaced, longer, shorter = everything, 0, 0, 0
        for place in range(first, len(word)):
            letter = word[place]
            here = sets.get((place, letter), 0)
            wrong = same & ~here if place <= last else 0
            # Sets of words with one error: their letters go on here, one place later or one earlier.
            replaced = replaced & here | wrong
            longer = (longer | wrong) & sets.get((place + 1, letter), 0)
            shorter = shorter & sets.get((place - 1, letter), 0) | wrong
            same &= here
            if not (same or replaced or longer or shorter):
                break
        if len(word) == size:
            near = replaced & short | (longer | (same if last == size else 0)) & ~short
        else:
            near = shorter & short
        if near:
            found.append((i, near.bit_count(), (near & -near).bit_length() - 1))
    return found


def meeting_keys(parts: str) -> str:
    """SQL for the keys by which a ``word`` meets near ones, for errors in each of the given ``parts``.

    ``parts`` is an array of structs ``size, first, last``. Beside the key's letters, the place of the error and the
    size of the shorter word are in the key: a word is the shorter one of some pairs and the longer one of others.
    """
    return (f"transform({parts}, p -> struct(p.size as size, p.first as first, p.last as last, "
            "concat(left(word, p.first), ' ', right(word, greatest(p.size - p.last - 1, 0))) as letters))")


SIZES = "array(length(word) - 1, length(word))"
HALVES = (f"flatten(transform({SIZES}, s -> array(struct(s as size, 0 as first, s div 2 - 1 as last), "
          "struct(s as size, s div 2 as first, s as last))))")
PLACES = "transform(sequence(first, last), i -> struct(size as size, i as first, i as last))"
GROUP = ["size", "first", "last", "letters"]


def near_words(words: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """``word, n_near, form, form_n`` for words of ``words`` (``word, n``) that have near ones.

    ``form`` is the most frequent near word, the first in code-point order if several are.
    """
    halves = words.select("word", "n", F.expr(f"inline({meeting_keys(HALVES)})"))
    large = store(halves.groupBy(GROUP).count().where(F.col("count") > large_group).select(GROUP))
    parted = (halves.join(large, GROUP, "left_semi").select("word", "n", F.explode(F.expr(PLACES)).alias("p"))
              .select("word", "n", F.expr(f"inline({meeting_keys('array(p)')})")))
    keyed = halves.join(large, GROUP, "left_anti").unionByName(parted)

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(name).to_pylist() for name in (*GROUP, "word", "n")))

        found = []
        for (size, first, last, _), group in groupby(rows(), key=lambda row: row[:4]):
            group = [row[4:] for row in group]
            if len(group) > 1:
                found += [(group[i][0], n_near, *group[best])
                          for i, n_near, best in near_in_group(size, first, last, [word for word, _ in group])]
            if len(found) > 10_000:
                yield table(found)
                found = []
        yield table(found)

    def table(found):
        columns = [*zip(*found)] or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "form", "form_n"])

    near = (keyed.repartition(*GROUP).sortWithinPartitions(*GROUP, F.desc("n"), "word")
            .mapInArrow(run, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct(-F.col("form_n"), "form"))
    return (near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")))


def spelling_variants(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word of ``docs.text`` (see :func:`word_counts`) once.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of them, or null unless it is
    ``least_ratio`` times as frequent as the word. ``root`` follows forms to the last one and is the word itself if it
    has none. Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = store(word_counts(docs))
    form = F.col("form_n") >= F.col("n") * least_ratio
    found = store(words.join(near_words(words), "word", "left").select(
        "word", F.when(form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form, F.col("form_n")).alias("form_n")))
    # Frequencies at least double from form to form, so chains are short, and each round doubles the way that is known.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = store(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            break
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
