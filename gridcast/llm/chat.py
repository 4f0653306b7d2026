"""Format conversations for training, with a loss flag for each piece of text.

A template names the control strings around a turn, the roles that carry loss
and which role may follow which.  A small state machine walks each conversation
in turn order, emits text segments and marks turns out of order.  Control
strings inside a text are escaped with a backslash, so the formatted text can be
read back without loss.

Rows of a conversation are sorted by turn, role and text and streamed; neither
writer nor reader holds more than one turn.  A null role or text counts as
empty.  A repeated row is a repeated turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``close`` text ``closing``; ``follows`` maps a role to those that may come next."""

    opening: str = "<turn "
    close: str = ">"
    closing: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in {self.opening, self.closing.strip()}:
            text = text.replace(control, "\\" + control)
        return text

    def escape_role(self, role: str) -> str:
        return role.replace("\\", "\\\\").replace(self.close, "\\" + self.close)

    def segments(self, role: str, text: str) -> Iterator[tuple[str, bool]]:
        """Formatted pieces of one turn and whether they carry loss."""
        yield self.opening + self.escape_role(role) + self.close, False
        yield self.escape(text), role in self.learned
        yield self.closing, False

    def turn_pattern(self) -> re.Pattern[str]:
        """A whole formatted turn; its groups are the escaped role and text."""
        def until(control: str) -> str:
            return rf"((?:[^\\{re.escape(control[0])}]+|\\.|(?!{re.escape(control)}){re.escape(control[0])})*+){re.escape(control)}"
        return re.compile(re.escape(self.opening) + until(self.close) + until(self.closing), re.S)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of each conversation in order: conv_id, turn_no (from 0), segment, loss and in_order.

    ``turns`` has conv_id, turn, role and text.  ``in_order`` is false for a
    turn whose role may not follow the one before it; it is formatted all the same.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role_before, turn_no = object(), "", 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if conv != current:
                    current, role_before, turn_no = conv, "", 0
                role = role or ""
                in_order = role in template.follows.get(role_before, ())
                rows += [(conv, turn_no, s, loss, in_order) for s, loss in template.segments(role, text or "")]
                role_before, turn_no = role, turn_no + 1
            columns = list(zip(*rows)) or [[]] * 5
            types = [batch.column(0).type, pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["conv_id", "turn_no", "segment", "loss", "in_order"])

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(write, f"conv_id {kind}, turn_no long, segment string, loss boolean, in_order boolean"))


class _Reader:
    """Digests of one conversation, taken from its formatted segments as they come."""

    def __init__(self, template: ChatTemplate):
        self.pattern = template.turn_pattern()
        self.pending = ""
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def feed(self, segment: str, loss: bool, ended: bool) -> None:
        self.chars += len(segment)
        self.pending += segment
        if loss:
            text = unescape(segment)
            self.loss_chars += len(text)
            self.learned.update(text.encode())
        if ended and (turn := self.pattern.fullmatch(self.pending)):
            role, text = map(unescape, turn.groups())
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
            self.pending = ""

    def row(self, conv) -> tuple:
        if self.pending:
            raise ValueError(f"conversation {conv} ends inside a turn")
        return (conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def read_chats(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: one row each with digests of its turns and of its learned text.

    ``segments`` comes from :func:`format_chats`, in the order it was made.
    Turns are found in the formatted text itself.
    """
    kind = segments.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, id_type = None, None, None

        def done(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

        for batch in batches:
            id_type, rows = batch.column(0).type, []
            for conv, segment, loss in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2))):
                if reader is None or conv != current:
                    if reader:
                        rows.append(reader.row(current))
                    current, reader = conv, _Reader(template)
                reader.feed(segment, loss, segment == template.closing and not loss)
            yield done(rows)
        if reader:
            yield done([reader.row(current)])

    return segments.select("conv_id", "segment", "loss").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
