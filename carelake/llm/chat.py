"""Format chat turns made of typed parts into marked text with a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order. Text is escaped so that it can never read as markup, and
every attachment becomes a placeholder with a reference and the number of tokens
that a model's input will expand it to. :func:`read_turns` undoes the formatting.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Markup of this template and of others that the same tokenizers know.
CONTROL = (TURN, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Tokens per unit of an attachment's size: image tiles, audio seconds, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 768}

PART = "struct<type:string,text:string,ref:string,size:double>"
FORMATTED = (
    "formatted string, loss_start int, loss_end int, n_tokens_attached bigint, "
    "attachments array<struct<ref:string,type:string,position:int,tokens:bigint>>"
)
_SPECIAL = re.compile(r"\\|" + "|".join(map(re.escape, CONTROL)))
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(re.escape(TURN) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """Put a backslash inside every control string, and double every backslash."""
    return _SPECIAL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn in order and gathers its text and attachments.

    Neighbouring texts are escaped as one, or a control string could be split between them.
    """

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.said: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        if part is not None:
            getattr(self, "visit_" + str(part["type"]), self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part)

    visit_audio = visit_document = visit_image

    def _attach(self, part: dict) -> None:
        kind, size = part["type"], part["size"]
        self.end_text()
        units = -(-size // 1) if size is not None and 0 < size < 1e12 else 1
        self.attachments.append({"ref": part["ref"], "type": kind, "position": self.length, "tokens": int(units) * TOKENS_PER_UNIT[kind]})
        self._add(PLACEHOLDERS[kind])

    def end_text(self) -> None:
        self._add(escape("".join(self.said)))
        self.said = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: Iterable[dict] | None, learned: frozenset[str]) -> dict:
    """One turn's markup, with the code-point range that the loss covers."""
    flat = Flattener()
    for part in parts if parts is not None else ():
        flat.visit(part)
    flat.end_text()
    head = TURN + escape(role or "").replace("\n", "\\\n") + "\n"
    body = "".join(flat.pieces)
    end = len(head) + len(body)
    for a in flat.attachments:
        a["position"] += len(head)
    return {
        "formatted": head + body + END + "\n",
        "loss_start": len(head) if role in learned else end,
        "loss_end": end,
        "n_tokens_attached": sum(a["tokens"] for a in flat.attachments),
        "attachments": flat.attachments,
    }


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in formatted text; attachments stay as placeholders."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_chats(turns: DataFrame, learned: Iterable[str] = ("assistant",)) -> DataFrame:
    """Format every row of ``turns`` (``role`` and ``content``, an array of parts).

    Adds ``formatted``, the loss range ``loss_start`` to ``loss_end`` in it (code
    points, empty for roles that aren't ``learned``), ``attachments`` with their
    positions in it, and the tokens they expand to. A conversation is its turns'
    texts joined in order. Rows are formatted on their own, so a conversation of
    any length is never held whole. Null roles, contents, parts and texts count
    as empty; a part of an unknown type is read as text; an attachment without
    a usable size counts as one unit.
    """
    learned = frozenset(learned)
    made = ["formatted", "loss_start", "loss_end", "n_tokens_attached", "attachments"]

    @F.pandas_udf(FORMATTED)
    def markup(role: pd.Series, content: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, c, learned) for r, c in zip(role, content, strict=True)], columns=made)

    kept = [c for c in turns.columns if c not in made]
    return turns.withColumn("__markup", markup("role", F.col("content").cast(f"array<{PART}>"))).select(*kept, "__markup.*")


def as_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """Plain text turns as turns whose content is one text part."""
    part = F.struct(
        F.lit("text").alias("type"), F.col(text).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size")
    )
    return turns.withColumn("content", F.array(part))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Turns are taken by ``turn``, nulls first, ties by their text. They stream
    through sorted partitions with a running digest per conversation, so one
    conversation may be larger than memory. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline per turn), ``loss_chars`` and
    ``loss_sha256`` over the unescaped text under the loss mask, and
    ``formatted_chars``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, n, chars, loss_chars = None, 0, 0, 0
        whole, loss = hashlib.sha256(), hashlib.sha256()

        def row() -> tuple:
            return current, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for conv, text, start, end in zip(batch.conv_id, batch.formatted, batch.loss_start, batch.loss_end, strict=True):
                if conv != current:
                    if n:
                        done.append(row())
                    current, n, chars, loss_chars = conv, 0, 0, 0
                    whole, loss = hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(text):
                    whole.update(f"{role}\n{said}\n".encode())
                    n += 1
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                loss_chars += len(learned)
                chars += len(text)
            yield pd.DataFrame(done, columns=columns)
        if n:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (
        formatted.where("conv_id is not null")
        .select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .drop("turn")
        .mapInPandas(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    )
