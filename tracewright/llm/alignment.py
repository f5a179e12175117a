"""Which tokens of two vocabularies cover the same text.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut the same text in
different places. The libraries' spans give the cuts; where a character has several bytes, a
token may end inside it, and the bytes that the tokens decode to settle the cut. Between two places
where tokens of both end lies a group of tokens that say the same.

No token reaches across the start of a word, so each distinct word of a chunk of documents is
encoded and aligned once, many words at a time. A chunk is stored as arrays of numbers, so that its
texts needn't be read again once the pairs of linked tokens have been counted over all documents.
The long arrays are stored as bytes and each chunk in a file of its own: Spark reads many rows of a file at
once, and would hold every number of a nested array together with its levels.
"""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracewright.llm.pieces import MODEL_FILE, WORD, gather, read_model
from tracewright.llm.token_counts import TOKENIZER_FILE
from tracewright.sources.stored import store

UNITS_AT_ONCE = 1000
CHUNK_CHARACTERS = 8_000_000
# The most frequent pairs, whose counts every task gets; the counts of the others are joined.
HEAD_PAIRS = 1 << 21
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
# Arrays of 32-bit numbers that are stored as bytes.
PACKED = ["doc_words", "words", "word_links", "links"]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_cuts(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the ends of its span and the sizes of the decoded tokens.

    Tokens that share a character have spans that end together; there the sizes decide.
    """
    inside = np.zeros(len(ends), bool)
    inside[:-1] |= ends[1:] == ends[:-1]
    inside[1:] |= ends[1:] == ends[:-1]
    return np.where(inside, np.cumsum(sizes), ends)


class Aligner:
    """Aligns the tokens of two vocabularies over words that start with a space.

    :meth:`add` appends words; the attributes hold, for each word in turn, ``numbers`` (tokens of A and of B,
    groups, links), its groups as ``text`` and its ``links`` as A id * 2^32 + B id. A word that
    either vocabulary doesn't give back byte for byte has the text None.
    """

    def __init__(self, tokenizer: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(alphabet.__getitem__, name)) for name in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # An id in digits, followed by what stands after it: the next id, the other side or the next group.
        self.written = [f"{i}{sign}".encode() for sign in ",|;" for i in range(max(len(self.bytes_a), len(names)))]
        self.clear()

    def clear(self) -> None:
        self.numbers, self.text, self.links = [], [], []

    def add(self, units: list[str]) -> None:
        """Aligns ``units``. Only a unit on its own may end in white space."""
        found = self.encode("".join(units))
        if found:
            self.align(units, *found)
        elif len(units) > 1:
            half = len(units) // 2
            self.add(units[:half])
            self.add(units[half:])
        else:
            self.numbers.append(np.zeros((1, 4), np.int64))
            self.text.append(None)

    def encode(self, text: str):
        """Ids and ends in bytes under A and B, or None if the tokens' bytes aren't the text's."""
        # B puts the first space there itself, but not before an empty text.
        if text.isascii():
            ids_a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            ids_b = np.array(self.b.encode(text[1:]) or [self.b.piece_to_id("▁")])
            return ids_a, np.cumsum(self.sizes_a[ids_a]), ids_b, np.cumsum(self.sizes_b[ids_b])
        a = self.a.encode(text, add_special_tokens=False)
        ids_a, ends_a = np.array(a.ids), np.array(a.offsets)[:, 1]
        pieces = [(piece.id, piece.end + 1) for piece in self.b.encode(text[1:], return_type="proto").pieces]
        ids_b, ends_b = np.array(pieces).T
        data = text.encode()
        if not data == b"".join(map(self.bytes_a.__getitem__, a.ids)) == b"".join(map(self.bytes_b.__getitem__, ids_b)):
            return None
        starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        ends_a = np.append(starts, len(data))[ends_a]
        return ids_a, byte_cuts(ends_a, self.sizes_a[ids_a]), ids_b, byte_cuts(ends_b, self.sizes_b[ids_b])

    def align(self, units, ids_a, ends_a, ids_b, ends_b) -> None:
        cut_a, cut_b = np.zeros((2, ends_a[-1] + 1), bool)
        cut_a[ends_a] = cut_b[ends_b] = True
        # How many tokens of A and B, groups and links end up to each byte: a link ends with either token.
        done = np.cumsum([cut_a, cut_b, cut_a & cut_b, cut_a | cut_b], axis=1, dtype=np.int32)
        cuts = np.flatnonzero(cut_a | cut_b)
        before = done[:2, cuts - 1]
        self.links.append(ids_a[before[0]].astype(np.int64) << 32 | ids_b[before[1]])
        ends = done[:, np.cumsum([len(unit.encode()) for unit in units])]
        self.numbers.append(np.diff(ends, axis=1, prepend=0).T)
        # Each group's tokens of A come first, then those of B.
        last_a, last_b = cut_b[ends_a], cut_a[ends_b]
        groups = np.append(0, ends_a[last_a])
        written, signs = np.empty(len(ids_a) + len(ids_b), np.int32), len(self.written) // 3
        written[np.arange(len(ids_a)) + done[1, groups[done[2, ends_a - 1]]]] = ids_a + last_a * signs
        written[np.arange(len(ids_b)) + done[0, groups[done[2, ends_b - 1] + 1]]] = ids_b + last_b * 2 * signs
        written = [*map(self.written.__getitem__, written.tolist())]
        self.text += [b"".join(written[start:end]) for start, end in pairwise([0, *(ends[0] + ends[1]).tolist()])]

    def add_all(self, units: list[str]) -> list[str]:
        """Aligns all ``units`` and returns them in the order of the results."""
        plain, other, ending = [], [], []
        for unit in units:
            (ending if unit[-1].isspace() else plain if unit.isascii() else other).append(unit)
        for part in (plain, other):
            for start in range(0, len(part), UNITS_AT_ONCE):
                self.add(part[start:start + UNITS_AT_ONCE])
        for unit in ending:
            self.add([unit])
        return plain + other + ending


class Numbered(dict):
    """Distinct words, numbered as they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def lists(values: np.ndarray, sizes) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def distinct(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The distinct ones of some positions in ``seen``, which is written over."""
    places = np.arange(len(values))
    seen[values] = places
    return values[seen[values] == places]


def align_chunk(aligner: Aligner, ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """One stored row: the documents' own results and, as arrays, what counts of pairs are added up by."""
    aligner.clear()
    # Of the texts only the numbers of their words are held.
    index, split = Numbered(), []
    for text in texts:
        units = WORD.findall(f" {text.as_py()}") if text.as_py() else []
        split.append(np.fromiter(map(index.__getitem__, units), np.int32, len(units)))
    order = aligner.add_all(list(index))
    place = np.empty(len(order), np.int32)
    place[np.fromiter(map(index.__getitem__, order), np.int64, len(order))] = np.arange(len(order))
    numbers = np.concatenate([np.zeros((0, 4), np.int64), *aligner.numbers])
    pairs, links = np.unique(np.concatenate([np.zeros(0, np.int64), *aligner.links]), return_inverse=True)
    ends = np.cumsum(numbers[:, 3])
    starts, holders = ends - numbers[:, 3], np.zeros(len(pairs), np.int64)
    seen_words, seen_pairs = np.empty(len(order), np.int64), np.empty(len(pairs), np.int64)
    totals, digests, words = np.zeros((len(texts), 4), np.int64), [], []
    for doc, units in enumerate(split):
        at = place[units]
        parts = [*map(aligner.text.__getitem__, at)]
        if None in parts or not parts:
            digests.append("")
            words.append(at[:0])
            continue
        digests.append(hashlib.sha256(b"".join(parts)[:-1]).hexdigest())
        totals[doc] = numbers[at].sum(axis=0)
        words.append(at)
        once = distinct(at, seen_words)
        holders[distinct(gather(links, starts[once], numbers[once, 3]), seen_pairs)] += 1
    row = {"doc_id": lists(ids, [len(ids)]), "groups_sha256": lists(digests, [len(ids)])}
    row |= {name: lists(totals[:, i], [len(ids)]) for i, name in enumerate(NUMBERS)}
    flat = [[*map(len, words)], np.concatenate([np.zeros(0, np.int32), *words]), numbers[:, 3], links]
    row |= {name: pa.array([np.asarray(values, np.int32).tobytes()]) for name, values in zip(PACKED, flat)}
    return row | {"pairs": lists(pairs, [len(pairs)]), "holders": lists(holders, [len(pairs)])}


def aligned_chunks(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """One row of arrays for each chunk of ``docs``, as :func:`align_chunk` makes them."""
    files = docs.sparkSession.sparkContext.broadcast((read_model(tokenizer_path).decode(), read_model(model_path)))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*files.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.searchsorted(sizes, np.arange(CHUNK_CHARACTERS, sizes[-1], CHUNK_CHARACTERS)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
                if start < end:
                    part = batch.slice(start, end - start)
                    row = align_chunk(aligner, part.column("doc_id"), part.column("text"))
                    yield pa.RecordBatch.from_pydict(row)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id array<{id_type}>, groups_sha256 array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, "
        "n_links array<long>, doc_words binary, words binary, word_links binary, links binary, "
        "pairs array<long>, holders array<long>"))


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``pair, n, best``: how many documents link two tokens, and whether none links the one of A to another more often."""
    pairs = (chunks.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy(F.col("pairs").alias("pair"))
             .agg(F.sum("holders").alias("n")))
    # An A token has at most as many rows here as B has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return pairs.select("pair", "n", (F.col("n") == most).alias("best"))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``, the stretches having the given sizes."""
    total, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies match in each row of ``docs`` (``doc_id, text``).

    ``n_a, n_b, n_groups``: tokens under A and B, and the smallest groups of tokens that cover the same bytes.
    ``n_links``: pairs of an A and a B token that share bytes. ``groups_sha256`` is the digest of the groups, written
    as ``a1,a2|b1;a3|b2,b3``. A pair of ids counts once for each document that links it: ``count_sum`` adds
    these counts up over the document's links, and ``n_best`` is the number of links whose count is the highest of
    their A token.

    Null and empty texts, and texts that either vocabulary doesn't give back byte for byte, have zeros and an empty
    digest. Repeated rows stay repeated, each counting as a document; other columns are ignored.
    """
    chunks = store(aligned_chunks(docs, tokenizer_path, model_path), maxRecordsPerFile=1)
    counts = store(pair_counts(chunks))
    head = counts.orderBy(F.desc("n"), "pair").limit(head_pairs).orderBy("pair").toArrow()
    known = docs.sparkSession.sparkContext.broadcast([head[name].to_numpy() for name in ("pair", "n", "best")])

    def run(batches):
        pair, n, best = known.value
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in ("doc_id", *NUMBERS, "groups_sha256", "pairs")}
                doc_words, words, word_links, links = (
                    np.frombuffer(batch.column(name)[i].as_buffer(), np.int32) for name in PACKED)
                pairs = row["pairs"].to_numpy()
                at = np.searchsorted(pair, pairs)
                at[at == len(pair)] = 0
                found = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
                columns = [sums(sums(values[links], word_links)[words], doc_words) for values in (
                    np.where(found, best[at], False).astype(np.int64), np.where(found, n[at], 0))] if len(pair) else \
                    [np.zeros(len(doc_words), np.int64)] * 2
                rest, sizes = np.zeros(0, np.int64), np.zeros(len(doc_words), np.int64)
                if not found.all():
                    ends = np.cumsum(word_links)
                    own = gather(links, (ends - word_links)[words], word_links[words])
                    sizes = sums(sums(~found[links] * 1, word_links)[words], doc_words)
                    rest = pairs[own[~found[own]]]
                yield pa.RecordBatch.from_arrays(
                    [*(row[name] for name in ("doc_id", *NUMBERS)), *map(pa.array, columns), row["groups_sha256"],
                     lists(rest, sizes)], ["doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256", "rest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = chunks.drop("holders").mapInArrow(run, (
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string, rest array<long>"))
    if len(head) < head_pairs:
        return result.drop("rest")
    result = store(result.withColumn("row", F.monotonically_increasing_id()))
    rest = (result.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("more_best"),
                 F.sum(F.col("n") * F.col("times")).alias("more_count")))
    return result.join(rest, "row", "left").select(
        "doc_id", *NUMBERS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table in ``root``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, MODEL_FILE))
