"""Token counts under a byte-level BPE vocabulary, mostly without merging.

Text splits into pre-tokens before any merge, and most pre-tokens of a corpus are words
that the vocabulary holds whole. Which of its entries encode to exactly one token is
settled once, before the scan, by encoding each of them; their pre-tokens count as one.
Only the rest is merged, once per distinct pre-token and task.
"""

import json
import os
from unicodedata import category

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 500_000
# How this kind of vocabulary splits text: contractions, words, numbers, other signs, white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class UnknownLetters(Exception):
    """A pre-token has characters that Unicode versions class differently."""


class TokensOf(dict):
    """Pre-token to number of tokens; merges what it doesn't know and remembers a bounded part."""

    def __init__(self, whole: list[str], tokenizer: Tokenizer):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = tokenizer
        self.room = REMEMBERED

    def __missing__(self, pre_token: str) -> int:
        if not pre_token.isascii() and any(category(c) == "Cn" for c in pre_token):
            raise UnknownLetters
        n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if self.room:
            self[pre_token] = n
            self.room -= 1
        return n


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's entries that are one pre-token and encode to one token."""
    texts = sorted({tokenizer.decode([i], skip_special_tokens=True)
                    for i in range(tokenizer.get_vocab_size())} - {""})
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1 and PRE_TOKEN.fullmatch(t)]


def special_strings(definition: dict) -> list[str]:
    """Strings that count as one token wherever they stand in a text."""
    plain = definition["pre_tokenizer"].items() >= PLAIN.items() and not definition["normalizer"]
    added = definition["added_tokens"]
    if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("only byte-level BPE without normalisation and with plain added tokens")
    return [t["content"] for t in added]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``n_tokens`` is what the tokenizers library gives for the file, without begin or end
    tokens; an added token's string inside a text is that token. A null text counts as
    empty. Repeated rows stay repeated; columns besides ``doc_id`` and ``text`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    special = special_strings(json.loads(definition))
    between = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
    known = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(Tokenizer.from_str(definition))))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(known.value[0])
        tokens_of = TokensOf(known.value[1], tokenizer)

        def count(text):
            parts = between.split(text)
            try:
                return len(parts) - 1 + sum(sum(map(tokens_of.__getitem__, PRE_TOKEN.findall(p)))
                                            for p in parts)
            except UnknownLetters:
                return len(tokenizer.encode(text, add_special_tokens=False).ids)

        for batch in batches:
            counts = [count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = docs.select("doc_id", n_bytes.alias("n_bytes"), "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole ``documents`` table in ``root``."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
