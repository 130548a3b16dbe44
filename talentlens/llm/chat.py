"""Chat conversations as training text with a loss mask, and back.

A turn's content is a list of typed parts. A visitor turns each part into text or into a
placeholder, and notes the attachment and how many tokens will take the placeholder's place.
Control strings start with "<|"; the same characters inside roles and texts get a backslash
between them, which reading takes out again, so no text can end or open a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
_OPENER, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")

PART = "struct<type: string, text: string, uri: string, size: long>"
FORMATTED = ("conv_id long, turn long, formatted string, loss_start long, loss_end long, "
             "attachments array<struct<type: string, uri: string, offset: long, tokens: long>>")


def escape(text: str) -> str:
    return _OPENER.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class PartFlattener:
    """Visits the parts of one turn in order and gathers its text and attachments."""

    #: Units of `size` that one token stands for: pixels, milliseconds and pages.
    UNITS_PER_TOKEN = {"image": 28 * 28, "audio": 40, "document": 1 / 1000}

    def __init__(self, start: int):
        self.length = start
        self.pieces: list[str] = []
        self.waiting: list[str] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, part["type"], max(1, -int(-(part["size"] or 0) // self.UNITS_PER_TOKEN[part["type"]])))

    visit_audio = visit_document = visit_image

    def visit_other(self, part: dict) -> None:
        self._attach(part, "attachment", 1)

    def end_text(self) -> None:
        """Escapes neighbouring texts as one, since a control string may be spread over them."""
        self._add(escape("".join(self.waiting)))
        self.waiting.clear()

    def _attach(self, part: dict, name: str, tokens: int) -> None:
        self.end_text()
        self.attachments.append((part["type"], part["uri"], self.length, tokens))
        self._add(f"<|{name}|>")

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted row per turn; a conversation's text is its rows' `formatted` in order.

    turns: conv_id, turn, role, and either `parts` (an array of typed parts) or `text`. Null
    roles, texts and parts count as empty. Characters loss_start to loss_end of a row are
    under the loss mask: all content of an assistant's turn, else none. Rows are ordered by
    turn, rows that repeat a turn by `formatted`. Each attachment has the offset of its
    placeholder in the row and the number of tokens that it expands to; a part of another type
    than text, image, audio or document is an attachment of one token.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    else:
        parts = F.array(F.struct(F.lit("text").alias("type"), "text", F.lit(None).cast("string").alias("uri"),
                                 F.lit(None).cast("long").alias("size")))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                            ("loss_start", pa.int64()), ("loss_end", pa.int64()),
                            ("attachments", pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()),
                                                                ("offset", pa.int64()), ("tokens", pa.int64())])))])
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                head = START + escape(row["role"]).replace("\n", NEW_LINE) + "\n"
                content = PartFlattener(len(head))
                for part in row["parts"]:
                    if part:
                        content.visit(part)
                content.end_text()
                text = head + "".join(content.pieces) + END
                masked = row["role"] == "assistant"
                out.append({"conv_id": row["conv_id"], "turn": row["turn"], "formatted": text,
                            "loss_start": len(head), "loss_end": content.length if masked else len(head),
                            "attachments": [dict(zip(("type", "uri", "offset", "tokens"), a)) for a in content.attachments]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.mapInArrow(formatted, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; placeholders of attachments stay in the text."""
    head, _, rest = formatted.partition("\n")
    return unescape(head.removeprefix(START).replace(NEW_LINE, "\n")), unescape(rest.removesuffix(END))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all `turns` and sums up what reading the formatted text gives, per conversation.

    conv_id, n_turns, turns_sha256 (role and text, each ended by a line feed), loss_chars and
    loss_sha256 (the text under the loss mask) and formatted_chars. Turns stream through in
    order, so a conversation of any length needs the memory of a few turns.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.replace(",", "").split(" ")[::2]
        now = None
        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv_id:
                    if now:
                        done.append(now)
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                masked = unescape(formatted[start:end])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                now[3] += len(masked)
                now[4].update(masked.encode("utf-8", "surrogatepass"))
                now[5] += len(formatted)
            yield rows_of(done, names)
        yield rows_of([now] if now else [], names)

    def rows_of(done: list, names: list[str]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*([x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done)) if done else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return (format_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema))
