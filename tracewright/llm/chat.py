"""Chat turns with typed content parts, formatted for training and read back.

A turn's parts are text, images, audio and documents. A visitor flattens them in order:
text is written with its control strings escaped, and each attachment becomes a placeholder,
recorded with its reference and the number of tokens that it expands to. The loss mask covers
what the assistant wrote and nothing else.

Each turn is one row, so a conversation of any length is formatted in parallel; its text
is that of its rows in order.
"""

import hashlib
import math
import re
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ATTACHMENT = re.compile(r"<\|(?:image|audio|document)\|>")
# Tokens of an attachment: a square of image pixels, a second of audio, a page.
IMAGE_SQUARE, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 800
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Puts a backslash before the bar of each ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """As :func:`escape`, for a text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


class PartVisitor:
    """Flattens the parts of one turn into ``text``, ``spans`` of written text and ``attachments``."""

    def __init__(self, role: str):
        self.text = f"{TURN_START}{escape_line(role)}\n"
        self.written, self.spans, self.attachments = "", [], []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.written += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 1) / IMAGE_SQUARE) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"no such content part: {part['type']}")

    def end_text(self) -> None:
        """Adds the text so far in one go, so that no control string forms where two parts meet."""
        if self.written:
            start = len(self.text)
            self.text += escape(self.written)
            self.spans.append({"start": start, "end": len(self.text)})
            self.written = ""

    def attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"type": part["type"], "ref": part["ref"], "at": len(self.text), "tokens": tokens})
        self.text += f"<|{part['type']}|>"


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns of plain text (``conv_id, turn, role, text``) as turns of one content part each."""
    return conversations.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("type"), F.col("text"), *[F.lit(None).alias(c) for c in
                                                      ("ref", "width", "height", "seconds", "pages")]))
        .cast(f"array<{PART}>").alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss, attachments`` for each row of ``turns``.

    ``turns`` has ``conv_id, turn, role, parts``. ``loss`` lists the character ranges of ``formatted`` that a
    model learns from; ``attachments`` lists type, reference, position and expanded tokens of each
    placeholder. A null role or text is empty, and null parts are none. Other columns are
    ignored, and repeated rows stay repeated.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    attachment = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("at", pa.int64()),
                                     ("tokens", pa.int64())]))

    def run(batches):
        for batch in batches:
            formatted, loss, attachments = [], [], []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts")):
                visitor = PartVisitor(role or "")
                for part in parts.as_py() or []:
                    if part:
                        visitor.visit(part)
                visitor.end_text()
                formatted.append(visitor.text + TURN_END)
                loss.append(visitor.spans if role == LEARNED_ROLE else [])
                attachments.append(visitor.attachments)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()),
                 pa.array(loss, span), pa.array(attachments, attachment)],
                ["conv_id", "turn", "formatted", "loss", "attachments"])

    turns = turns.select("conv_id", "turn", "role", "parts")
    conv_id, turn = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return turns.mapInArrow(run, f"conv_id {conv_id}, turn {turn}, formatted string, "
                                 "loss array<struct<start: long, end: long>>, "
                                 "attachments array<struct<type: string, ref: string, at: long, tokens: long>>")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments leave nothing in the text."""
    role, body = formatted[len(TURN_START):-len(TURN_END)].split("\n", 1)
    return unescape_line(role), "".join(map(unescape, ATTACHMENT.split(body)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back: one row of counts and checksums for each conversation.

    ``turns_sha256`` is over role, line end, text and line end of each turn, ``loss_sha256`` over
    the text under the loss mask. Turns go by ``turn``, equal ones by their text. A
    conversation streams through its task turn by turn and is never held whole.
    """
    def digests(turns):
        for conv_id, rows in groupby(turns, key=lambda row: row["conv_id"]):
            whole, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for row in rows:
                role, text = read_turn(row["formatted"])
                whole.update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    part = unescape(row["formatted"][span["start"]:span["end"]])
                    learned.update(part.encode())
                    loss_chars += len(part)
                n_turns += 1
                formatted_chars += len(row["formatted"])
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": whole.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(), "formatted_chars": formatted_chars}

    def run(batches):
        found = digests(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    conv_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    return (formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
