"""Conversations as training text that reads back to the same turns.

A turn is ``### role: text``, then ``</turn>`` on a line of its own. Text that looks like such a
mark would change how the whole reads, so each turn is parsed again after it is written: if the
parser doesn't recover its role and text, they are written with their marks escaped by a
backslash, until it does. Nearly all turns stay as they were.

The mask lists where the texts of one role (the assistant's) stand, which a model learns from.

Defined results: a null text or role is empty. Turns are ordered by their number, nulls first,
then by role and text, so repeated rows stand next to each other. Rows with a null conversation
form one conversation. Columns other than the four named ones are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD = "### "
END = "\n</turn>\n"
# A mark within a text, with the backslashes before it. Only one without a backslash is genuine.
MARK = re.compile(r"(\\*)(###|</turn>)")
ROLE = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)

# A conversation longer than this continues in another record.
RECORD_CHARS = 4_000_000
# Text that a task collects before it hands records on.
BATCH_CHARS = 8_000_000

RECORDS = "id long, shard int, part int, whole boolean, n_turns long, text string, mask array<struct<start: long, stop: long>>"


class NotATurn(ValueError):
    """The text doesn't follow the grammar."""


def escape_text(text: str) -> str:
    return MARK.sub(r"\\\1\2", text)


def unescape_text(text: str) -> str:
    return MARK.sub(lambda m: m[0][1:], text)


def read_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Each turn's role and text, and where that text stands; raises :class:`NotATurn`."""
    at = 0
    while at < len(formatted):
        role = ROLE.match(formatted, at)
        if role is None:
            raise NotATurn(f"no role at {at}")
        start = role.end()
        mark = next((m for m in MARK.finditer(formatted, start) if not m[1]), None)
        if mark is None or not formatted.startswith(END, mark.start() - 1):
            raise NotATurn(f"no end of the turn at {at}")
        stop = mark.start() - 1
        yield re.sub(r"\\(.)", r"\1", role[1], flags=re.DOTALL), unescape_text(formatted[start:stop]), start, stop
        at = stop + len(END)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn's formatted text, and where in it ``text`` stands."""
    for written_role, written_text in (
        (role, text),
        (role, escape_text(text)),
        (re.sub(r"([\\:])", r"\\\1", role), escape_text(text)),
    ):
        formatted = f"{HEAD}{written_role}: {written_text}{END}"
        start = len(HEAD) + len(written_role) + 2
        try:
            if list(read_turns(formatted)) == [(role, text, start, start + len(written_text))]:
                return formatted, start, start + len(written_text)
        except NotATurn:
            continue
    raise NotATurn("a turn can't be written so that it reads back")


class _Records:
    """Records of one task, from turns in order."""

    def __init__(self, learned_role: str, record_chars: int) -> None:
        self.learned_role = learned_role
        self.record_chars = record_chars
        self.task = TaskContext.get().partitionId()
        self.done: list[tuple] = []
        self.chars = 0
        self.begun = False
        self.first = True  # whether the open record may continue another task's conversation
        self.id, self.part = None, 0
        self.texts: list[str] = []
        self.mask: list[dict[str, int]] = []
        self.length = 0

    def close(self, whole: bool) -> None:
        if self.texts:
            self.done.append((self.id, self.task, self.part, whole, len(self.texts), "".join(self.texts), self.mask))
            self.chars += self.length
        self.texts, self.mask, self.length = [], [], 0

    def add(self, conversation: int | None, role: str, text: str) -> None:
        if not self.begun or conversation != self.id:
            if self.begun:
                self.close(whole=not self.first and self.part == 0)
                self.first = False
            else:
                self.begun = True
            self.id, self.part = conversation, 0
        elif self.length >= self.record_chars:
            self.close(whole=False)
            self.part += 1
        formatted, start, stop = write_turn(role, text)
        if role == self.learned_role:
            self.mask.append({"start": self.length + start, "stop": self.length + stop})
        self.texts.append(formatted)
        self.length += len(formatted)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [[]] * 7
        self.done, self.chars = [], 0
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        types = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.list_(span)]
        names = ["id", "shard", "part", "whole", "n_turns", "text", "mask"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
    record_chars: int = RECORD_CHARS,
) -> DataFrame:
    """Conversations as training text, with the spans to learn from in code points.

    Normally one record for each conversation. One that is longer than ``record_chars``, or that
    lies across two tasks, is in several, in the order of ``shard`` and ``part``; ``whole`` is
    false for those that may be a piece. So no task holds a conversation, however many turns it has.
    """
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _Records(learned_role, record_chars)
        for batch in batches:
            for conversation, role, text in zip(*(batch.column(c) for c in ("id", "role", "text")), strict=True):
                records.add(conversation.as_py(), role.as_py(), text.as_py())
                if records.chars > BATCH_CHARS:
                    yield records.take()
        records.close(whole=False)
        yield records.take()

    ordered = rows.repartitionByRange("id", "turn").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(write, RECORDS)


DIGESTS = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its records in order."""
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    state: dict | None = None

    def row() -> dict:
        return {**state, "turns_sha256": state["turns_sha256"].hexdigest(), "loss_sha256": state["loss_sha256"].hexdigest()}

    for batch in batches:
        done = []
        for record in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if state is None or record["id"] != state["id"]:
                if state is not None:
                    done.append(row())
                state = dict(zip(names, (record["id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0), strict=True))
            for role, text, _, _ in read_turns(record["text"]):
                state["n_turns"] += 1
                state["turns_sha256"].update(f"{role}\n{text}\n".encode())
            for span in record["mask"]:
                text = unescape_text(record["text"][span["start"] : span["stop"]])
                state["loss_chars"] += len(text)
                state["loss_sha256"].update(text.encode())
            state["formatted_chars"] += len(record["text"])
        yield _digest_batch(done, names)
    if state is not None:
        yield _digest_batch([row()], names)


def _digest_batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names=names)


def describe_conversations(records: DataFrame) -> DataFrame:
    """What is read back from formatted conversations: counts and digests of turns and learned text.

    Records that are a whole conversation are read where they lie; only pieces are brought together,
    and hashed one after the other.
    """
    pieces = records.where("not whole").repartition("id").sortWithinPartitions("id", "shard", "part")
    return records.where("whole").mapInArrow(_digest, DIGESTS).unionByName(pieces.mapInArrow(_digest, DIGESTS))
