"""Token alignment and spelling variants against plain versions of the same rule, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracewright.llm import alignment, spelling
from tracewright.llm.pieces import MODEL_FILE
from tracewright.llm.token_counts import TOKENIZER_FILE
from tracewright.sources import store

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, MODEL_FILE)]
PARTS = ["a", "b", "the", "Word", " ", " ", "  ", "\n", "\t", "é", "日本", "😀", "▁", "Ａ", "\x00", "\x1c", "\x85",
         "\xa0", "　", "<|endoftext|>", "<s>", "12", "!", "'s", "​", "\r", "ﬁ", "é", "<0x0A>"]


def plain_alignment(texts):
    """Every token of A against every token of B, one document at a time."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    links, results = [], []
    for text in texts:
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            links.append([])
            results.append((0, 0, 0, ""))
            continue
        spans = [[(sum(map(len, parts[:k])), sum(map(len, parts[:k + 1]))) for k in range(len(parts))]
                 for parts in (bytes_a, bytes_b)]
        links.append([(i, j) for i, (s, e) in zip(ids_a, spans[0]) for j, (t, f) in zip(ids_b, spans[1]) if s < f and t < e])
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, span) if start <= s < end)
                                   for ids, span in zip((ids_a, ids_b), spans)))
            start = end
        results.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    return [(n_a, n_b, n_groups, len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own), digest)
            for own, (n_a, n_b, n_groups, digest) in zip(links, results)]


@pytest.mark.parametrize("head_pairs", [alignment.HEAD_PAIRS, 50, 0])
def test_alignment_matches_every_pair_of_tokens(spark, head_pairs):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = {r.doc_id: tuple(r[1:]) for r in alignment.align_tokens(docs, *PATHS, head_pairs=head_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("large_group", [spelling.LARGE_GROUP, 5])
def test_near_words_match_all_pairs(spark, large_group):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.randint(3, 40) for _ in range(700)}
    found = {r.word: (r.n_near, r.form, r.form_n)
             for r in spelling.near_words(spark.createDataFrame([*counts.items()], "word string, n long"), large_group).collect()}
    expected = {}
    for word in counts:
        others = sorted((-n, other) for other, n in counts.items() if near(word, other))
        if others:
            expected[word] = (len(others), others[0][1], -others[0][0])
    assert found == expected


def test_variants_lead_to_their_last_form(spark):
    texts = ["colour " * 40, "COLOR color " * 10, "colr " * 5 + "colr", "Stone, stone; stone", None, "", "Éclair éclair " * 3,
             "seldom seldom", "four " * 9]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, word int")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    # "colr" is too short to be a word here; capitals outside A-Z stay apart.
    assert found == {"colour": (None, "colour", 40, 1, None), "color": ("colour", "colour", 20, 1, 40),
                     "stone": (None, "stone", 3, 0, None), "éclair": (None, "éclair", 3, 1, None),
                     "Éclair": (None, "Éclair", 3, 1, None)}


def test_chains_of_forms_are_followed_to_the_end(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    docs = spark.createDataFrame([(" ".join([word] * (3 << i)),) for i, word in enumerate(chain)], "text string")
    assert {r.root for r in spelling.spelling_variants(docs).collect()} == {"bbbbb"}


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_no_words_give_an_empty_table(spark, rows):
    assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []


def test_each_chunk_is_read_on_its_own(spark, monkeypatch):
    written = []
    monkeypatch.setattr(alignment, "store", lambda df, **options: written.append(store(df, **options)) or written[-1])
    monkeypatch.setattr(alignment, "CHUNK_CHARACTERS", 50)
    texts = ["some words of a text"] * 30
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = {tuple(r)[1:] for r in alignment.align_tokens(docs, *PATHS).collect()}
    assert len(found) == 1
    # As many files as chunks, so that no reader holds several.
    assert len(written[0].inputFiles()) == written[0].count() > 5
