"""Conversations as training text, with a mask for the parts to learn from.

A template declares the roles: what stands around a turn, which roles may follow,
and whether its text counts toward the loss. A finite-state machine walks every
conversation turn by turn. Turns stream through in order, so a conversation of any
length needs the memory of one batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Template:
    """``follow`` maps a role to the roles allowed after it, None being the start; ``learn`` lists the roles to learn from."""

    opening: str
    closing: str
    follow: dict[str | None, tuple[str, ...]]
    learn: tuple[str, ...]
    control: tuple[str, ...] = ()

    def markers(self) -> re.Pattern[str]:
        """Matches control strings, and those that escaping has already changed."""
        found = {self.opening, self.closing.strip(), *self.control}
        return re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in sorted(found)))

    def escape(self, text: str) -> str:
        """Puts a backslash after the first character of every control string in the text."""
        return self.markers().sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.markers().sub(lambda m: m[0][1:], text)


TURNS = Template(
    opening="<|turn|>", closing="<|end|>\n", learn=("assistant",), control=("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"),
    follow={None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_turns(turns: DataFrame, template: Template = TURNS) -> DataFrame:
    """(conv_id, turn, in_order, segments), one row per turn, sorted by conversation and turn within each partition.

    A conversation's segments, strung together, are its training text; loss marks
    those to learn from. in_order tells whether the template allows the role at
    this point; turns out of order are formatted all the same. Turns of equal
    number stay, ordered by role and text; null roles and texts count as empty.
    """
    columns = ["conv_id", "turn", "role", "text"]
    kind = dict(turns.dtypes)
    ordered = turns.select(columns).repartition("conv_id").sortWithinPartitions(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), None
        for batch in batches:
            fits, rows = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                state = state if conv == last else None
                fits.append(role in template.follow.get(state, ()))
                last, state = conv, role or ""
                rows.append([(f"{template.opening}{template.escape(role or '')}\n", False), (template.escape(text or ""), role in template.learn), (template.closing, False)])
            segments = pa.array([[{"text": t, "loss": x} for t, x in row] for row in rows], SEGMENTS)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(fits, pa.bool_()), segments], names=["conv_id", "turn", "in_order", "segments"])

    return ordered.mapInArrow(run, f"conv_id {kind['conv_id']}, turn {kind['turn']}, in_order boolean, segments array<struct<text: string, loss: boolean>>")


def read_back(formatted: DataFrame, template: Template = TURNS) -> DataFrame:
    """One row per conversation with what its training text says: digests of the turns and of the text under the loss mask.

    Takes the result of ``format_turns`` as it comes, in order. turns_sha256 covers
    role, line break, text, line break per turn; loss_chars and loss_sha256 cover
    the unescaped text to learn from.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held is None or row["conv_id"] != last:
                    done += [held] if held else []
                    last, held = row["conv_id"], [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in row["segments"])
                role, _, said = text[len(template.opening) : -len(template.closing)].partition("\n")
                learnt = template.unescape("".join(s["text"] for s in row["segments"] if s["loss"]))
                held[1] += 1
                held[2].update(f"{template.unescape(role)}\n{template.unescape(said)}\n".encode())
                held[3] += len(learnt)
                held[4].update(learnt.encode())
                held[5] += len(text)
                held[6] &= row["in_order"]
            yield table(done)
        yield table([held] if held else [])

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, [x.hexdigest() if hasattr(x, "hexdigest") else x for x in row], strict=True)) for row in rows], schema=arrow)

    kind = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    conv = formatted.select("conv_id").limit(0).toArrow().schema.field(0).type
    arrow = pa.schema([*zip(names, [conv, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()], strict=True)])
    return formatted.mapInArrow(run, schema)
