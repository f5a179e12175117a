"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces of a vocabulary that fit a text form a lattice, and a segmentation is a path
whose score is the sum of its pieces' scores. A forward Viterbi pass gives the best score up
to each position; those scores are the exact remaining cost for an A-star search backwards
from the end, which therefore yields the paths best first.

Vocabularies of the BPE kind come with the ranks of their merges instead of likelihoods. Those ranks are by
frequency, so a piece's probability is taken to fall with its rank by Zipf's law. The ids that the library
itself gives for such a vocabulary, by its merges, come from :func:`token_ids`.

No piece reaches across words, so a text falls into short units and each distinct one is searched
once, in sorted order. The n best segmentations of a document follow from the best ones of its units and the
cheapest changes to them.
"""

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
BEST = 2
UNKNOWN_PENALTY = 10.0
# Of the law of frequencies: rank r has a share in proportion to 1 / (r + ZIPF_SHIFT).
ZIPF_SHIFT = 2.7
# Pieces or characters in one batch of results.
BATCH_SIZE = 1_000_000
# Characters that are read together before they are encoded.
TEXT_SIZE = 30_000_000
# The same where memory is scarce.
PART_SIZE = 1_000_000
# Stretches that no piece reaches across: pieces have spaces at their start only, and no line ends.
UNIT = re.compile(r" *[^ \n]+| +|\n")
# A space and what follows, up to the next space that has no white space, nor the mark for it, before it.
WORD = re.compile(r" [^ ]*(?:(?<=[\s▁]) [^ ]*)*")


class Vocabulary:
    """The pieces of a model file with a space for their space mark, and their scores."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.pieces, self.bytes, text = {}, {}, []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i):
                text.append(b"")
            else:
                self.pieces[piece.replace("▁", " ")] = (processor.get_score(i), (i,))
                text.append(piece.replace("▁", " ").encode())
        if all(score <= 0 and score.is_integer() for score, _ in self.pieces.values()):
            shares = {piece: 1 / (ZIPF_SHIFT - score) for piece, (score, _) in self.pieces.items()}
            total = sum(shares.values())
            self.pieces = {piece: (math.log(shares[piece] / total), ids) for piece, (_, ids) in self.pieces.items()}
        if len(self.bytes) < 256 or not all(UNIT.fullmatch(piece) for piece in self.pieces):
            raise ValueError("only vocabularies with a piece for every byte and none across words")
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.sizes = np.array([len(piece) for piece in text])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY


class Lattice:
    """The edges into each position of a text: the best score of a path over the edge, its start and its piece ids.

    The best edge into a position gives the position's own forward score, in ``best``. A character that
    is no piece is written as its bytes, at less than the lowest score. :meth:`read` goes on from what
    the text shares with the one before, so sorted texts are read fastest.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.text, self.best, self.edges = vocabulary, "", [0.0], [[]]

    def read(self, text: str) -> list[list[tuple[float, int, tuple[int, ...]]]]:
        best, edges, vocabulary, same = self.best, self.edges, self.vocabulary, 0
        for a, b in zip(text, self.text):
            if a != b:
                break
            same += 1
        del best[same + 1:], edges[same + 1:]
        get, longest = vocabulary.pieces.get, vocabulary.longest
        for end in range(same + 1, len(text) + 1):
            into = [(best[start] + found[0], start, found[1])
                    for start in range(end - longest if end > longest else 0, end) if (found := get(text[start:end]))]
            last = text[end - 1]
            if last not in vocabulary.pieces:
                into.append((best[-1] + vocabulary.unknown, end - 1, tuple(vocabulary.bytes[b] for b in last.encode())))
            into.sort(reverse=True)
            best.append(into[0][0])
            edges.append(into)
        self.text = text
        return edges


def segmentations(unit: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best paths through a unit's lattice as score and piece ids, best first."""
    lattice = Lattice(vocabulary)
    edges, best = lattice.read(unit), lattice.best
    paths, agenda = [], [(-best[-1], len(unit), 0.0, ())]
    while agenda and len(paths) < n:
        _, end, behind, later = heapq.heappop(agenda)
        if not end:
            ids = []
            while later:
                ids += later[0]
                later = later[1]
            paths.append((behind, tuple(ids)))
            continue
        for ahead, start, piece in edges[end]:
            heapq.heappush(agenda, (-(ahead + behind), start, ahead - best[start] + behind, (piece, later)))
    return paths


class Units:
    """The best path of each distinct unit of some texts, and how much worse its second best is.

    The second best path joins the best one at some position and follows it from there, so its score
    follows from the forward scores; the search for it is left to the few units where it is wanted.
    """

    def __init__(self, texts: list[str], vocabulary: Vocabulary):
        self.vocabulary, found = vocabulary, set()
        for text in texts:
            found.update(UNIT.findall(f" {text}"))
        found = sorted(found)
        self.index = dict(zip(found, range(len(found))))
        lattice, ids, scores, losses, ends = Lattice(vocabulary), array("i"), array("d"), array("d"), array("q", [0])
        for unit in self.index:
            edges, end, path, loss = lattice.read(unit), len(unit), [], math.inf
            while end:
                into = edges[end]
                if len(into) > 1 and into[0][0] - into[1][0] < loss:
                    loss = into[0][0] - into[1][0]
                end = into[0][1]
                path.append(into[0][2])
            for piece in reversed(path):
                ids.extend(piece)
            scores.append(edges[-1][0][0])
            losses.append(loss)
            ends.append(len(ids))
        self.ids, self.scores, self.losses, self.ends = map(np.asarray, (ids, scores, losses, ends))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with the given starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


def encode(text: str, units: Units, n: int) -> list[tuple[float, np.ndarray]]:
    """The ``n`` best segmentations of one of the texts of ``units``, best first.

    An empty text has a single one, without pieces.
    """
    words = UNIT.findall(f" {text}") if text else []
    at = np.fromiter(map(units.index.__getitem__, words), np.int64, len(words))
    sizes = units.ends[at + 1] - units.ends[at]
    ends, ids = np.cumsum(sizes), gather(units.ids, units.ends[at], sizes)
    # Of all single changes only the n - 1 cheapest can take part, and those are in as many units.
    changes = []
    for word in np.argsort(units.losses[at], kind="stable")[:n - 1].tolist():
        own = tuple(ids[ends[word] - sizes[word]:ends[word]].tolist())
        changes += [(units.scores[at[word]] - score, word, other)
                    for score, other in segmentations(words[word], units.vocabulary, n) if other != own]
    changes = heapq.nsmallest(n - 1, changes, key=lambda change: change[:2])
    found = [(sum(loss for loss, _, _ in some), {word: other for _, word, other in some})
             for size in range(len(changes) + 1) for some in combinations(changes, size)
             if len({word for _, word, _ in some}) == size]
    total, result = float(units.scores[at].sum()), []
    for loss, swaps in heapq.nsmallest(n, found, key=lambda x: x[0]):
        parts, done = [], 0
        for word in sorted(swaps):
            parts += [ids[done:ends[word] - sizes[word]], np.array(swaps[word], np.int32)]
            done = ends[word]
        result.append((total - loss, np.concatenate([*parts, ids[done:]])))
    return result


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a segmentation, without the space that encoding puts in front."""
    data = gather(vocabulary.text, vocabulary.starts[ids], vocabulary.sizes[ids])
    return data.tobytes().decode(errors="replace")[1:]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def library_ids(processor: SentencePieceProcessor, texts: list[str]) -> pa.ListArray:
    """The ids that the sentencepiece library gives for each text, encoding each distinct word once."""
    # Of the texts only the numbers of their words are held.
    index, split = {}, []
    for text in texts:
        words = WORD.findall(f" {text}") if text else []
        split.append(np.fromiter((index.setdefault(word, len(index)) for word in words), np.int32, len(words)))
    # The library puts the first space there itself, but not before an empty text.
    space = [processor.piece_to_id("▁")]
    ids, lengths = array("i"), np.empty(len(index), np.int64)
    for at, word in enumerate(index):
        found = processor.encode(word[1:]) or space
        ids.extend(found)
        lengths[at] = len(found)
    ids, starts = np.asarray(ids), np.cumsum(lengths) - lengths
    columns = [gather(ids, starts[at], lengths[at]) for at in split]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, columns)]), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int32), *columns]), pa.int32()))


def parts(batch: pa.RecordBatch, text_size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in stretches with about ``text_size`` characters of ``text`` each."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    cuts = np.searchsorted(sizes, np.arange(text_size, sizes[-1], text_size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
        if start < end:
            yield batch.slice(start, end - start)


def encode_part(rows: pa.RecordBatch, kept: list[str], vocabulary: Vocabulary, n: int,
                processor: SentencePieceProcessor | None) -> Iterator[pa.RecordBatch]:
    """The ``kept`` columns of ``rows`` with ``segmentations``, and with the library's ``ids`` if its ``processor`` is given."""
    texts = [text or "" for text in rows.column("text").to_pylist()]
    own = [library_ids(processor, texts)] if processor else []
    units, found, size, start = Units(texts, vocabulary), [], 0, 0
    for end, text in enumerate(texts, 1):
        found.append(encode(text, units, n))
        size += sum(len(ids) for _, ids in found[-1])
        if size >= BATCH_SIZE or end == len(texts):
            ids = [ids for doc in found for _, ids in doc]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
            scores = pa.array([score for doc in found for score, _ in doc], pa.float64())
            column = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([scores, lists], ["score", "ids"]))
            done = rows.slice(start, len(found))
            yield pa.RecordBatch.from_arrays(
                [*(done.column(c) for c in kept), column, *(ids.slice(start, len(found)) for ids in own)],
                [*kept, "segmentations", *["ids"] * len(own)])
            found, size, start = [], 0, end


def encode_batch(batch: pa.RecordBatch, kept: list[str], vocabulary: Vocabulary, n: int, text_size: int,
                 processor: SentencePieceProcessor | None = None) -> Iterator[pa.RecordBatch]:
    """As :func:`encode_part`, part by part: what is found out about the words of one is dropped before the next."""
    for rows in parts(batch, text_size):
        yield from encode_part(rows, kept, vocabulary, n, processor)


def encode_texts(docs: DataFrame, model_path: str, n: int = BEST, text_size: int = TEXT_SIZE,
                 with_ids: bool = False) -> DataFrame:
    """``docs`` without ``text`` and with ``segmentations``, its ``n`` best ones by score.

    Each has a ``score`` and its piece ``ids``. A null text counts as empty and has a single
    segmentation without pieces. Repeated rows stay repeated. ``with_ids`` adds ``ids`` as :func:`token_ids` does.
    About ``text_size`` characters are read together: fewer take less memory and more time.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    added = ["segmentations", "ids"] if with_ids else ["segmentations"]
    kept = [c for c in docs.columns if c not in ("text", *added)]

    def run(batches):
        vocabulary = Vocabulary(model.value)
        processor = SentencePieceProcessor(model_proto=model.value) if with_ids else None
        for batch in batches:
            yield from encode_batch(batch, kept, vocabulary, n, text_size, processor)

    columns = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    columns += ["segmentations array<struct<score: double, ids: array<int>>>", "ids array<int>"][:len(added)]
    return docs.mapInArrow(run, ", ".join(columns))


def token_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` without ``text`` and with the ``ids`` that the sentencepiece library gives for it.

    A null or empty text has no ids. Repeated rows stay repeated.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def run(batches):
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for part in parts(batch, PART_SIZE):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), library_ids(processor, part.column("text").to_pylist())],
                    [*kept, "ids"])

    columns = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(run, ", ".join([*columns, "ids array<int>"]))


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` without its piece ``ids`` and with their ``text``; null ids give a null text."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = [c for c in encoded.columns if c != "ids"]

    def run(batches):
        vocabulary = Vocabulary(model.value)
        for batch in batches:
            texts = [decode(ids.values.to_numpy(), vocabulary) if ids.is_valid else None
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, "text"])

    columns = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept]
    return encoded.mapInArrow(run, ", ".join([*columns, "text string"]))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the whole ``documents`` table in ``root`` and decodes it again.

    ``doc_id, n_pieces, score, margin, ids_hash, same_text``: the size, score and a hash of the best
    segmentation, its lead over the second best (null if there is one only), and whether
    it decodes to the text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    best, second = (F.get("segmentations", F.lit(i)) for i in (0, 1))
    encoded = encode_texts(docs, path).select(
        "doc_id", "text_hash", F.size(best["ids"]).cast("long").alias("n_pieces"), best["score"].alias("score"),
        (best["score"] - second["score"]).alias("margin"), F.xxhash64(best["ids"]).alias("ids_hash"),
        best["ids"].alias("ids"))
    return decode_texts(encoded, path).select("doc_id", "n_pieces", "score", "margin", "ids_hash",
                                              (F.xxhash64("text") == F.col("text_hash")).alias("same_text"))
