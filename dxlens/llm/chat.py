"""Conversations as training text, with a loss flag for every segment.

A declarative template says how each role's turn begins and ends and which
roles are learnt.  A finite-state machine over the roles checks the order of
turns.  Control strings inside texts are escaped, so the output can be read back
exactly.  Turns stream through a task in order: a conversation of any length
never has to fit into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.links import rows_by_key


@dataclass(frozen=True)
class Template:
    """Marks of turns, learnt roles and allowed successions of roles."""

    begin: dict[str, str] = field(default_factory=lambda: {
        "system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    # Any other role is written out between these two.
    other_begin: str = "### Role: "
    other_end: str = "</role>"
    end: str = "</turn>\n"
    escape: str = "\\"
    learnt: frozenset[str] = frozenset({"assistant"})
    # State -> roles that may follow; "" is the start.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> list[str]:
        marks = [*self.begin.values(), self.other_begin, self.other_end, self.end]
        return [self.escape, *sorted({m.strip() for m in marks}, key=len, reverse=True)]

    def escaped(self, text: str) -> str:
        """``text`` with the escape sign before every control string."""
        return re.sub("|".join(map(re.escape, self.controls())),
                      lambda m: self.escape + m[0], text)

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def opening(self, role: str) -> str:
        return self.begin.get(role) or self.other_begin + self.escaped(role) + self.other_end

    def parse_turn(self, written: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        unmarked = rf"((?:[^{re.escape(self.escape)}]|{re.escape(self.escape)}.)*?)"
        for role, mark in self.begin.items():
            if written.startswith(mark):
                text = re.fullmatch(re.escape(mark) + unmarked + re.escape(self.end), written, re.DOTALL)
                return role, self.unescaped(text[1])
        turn = re.fullmatch(re.escape(self.other_begin) + unmarked + re.escape(self.other_end)
                            + unmarked + re.escape(self.end), written, re.DOTALL)
        return self.unescaped(turn[1]), self.unescaped(turn[2])


SEGMENTS = "conv_id long, position long, segment string, loss boolean, order_error boolean"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of each conversation, in the order of ``position``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    then role and text, nulls first.  Null roles and texts count as empty.  Only
    texts of learnt roles carry the loss flag.  ``order_error`` marks turns that
    the template doesn't allow there; a conversation that stops too early has it
    on its last segment.  All turns are formatted nevertheless.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for conv_id, rows in rows_by_key(batches, "conv_id"):
            state, position = "", 0
            held: list[tuple] = []
            for row in rows:
                out.extend(held)
                role, text = row["role"] or "", row["text"] or ""
                wrong = role not in template.follows.get(state, ())
                held = [(conv_id, position, template.opening(role), False, wrong),
                        (conv_id, position + 1, template.escaped(text), role in template.learnt, wrong),
                        (conv_id, position + 2, template.end, False, wrong)]
                state, position = role, position + 3
                if len(out) > 3000:
                    yield _batch(out)
                    out = []
            if held and state not in template.final:
                held[-1] = (*held[-1][:-1], True)
            out.extend(held)
        if out:
            yield _batch(out)

    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(run, SEGMENTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)],
        ["conv_id", "position", "segment", "loss", "order_error"])


def read_conversations(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what the formatted text says, one row per conversation.

    Roles and texts are parsed from the segments' text alone.  ``turns_sha256``
    covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss flag.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long, order_errors long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows in rows_by_key(batches, "conv_id"):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = errors = 0
            written = ""
            for row in rows:
                written += row["segment"]
                chars += len(row["segment"])
                if row["loss"]:
                    learnt = template.unescaped(row["segment"])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                # An escaped end mark never stands at the end of a text's segment alone.
                if row["segment"] == template.end:
                    role, text = template.parse_turn(written)
                    turns.update(f"{role}\n{text}\n".encode())
                    written, n = "", n + 1
                    errors += row["order_error"]
            out.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, errors))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], _NAMES)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], _NAMES)

    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        run, schema)


_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
          "order_errors"]
