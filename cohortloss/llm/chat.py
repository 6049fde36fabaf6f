"""Chat formatting by a finite-state machine over roles.

A template lists, per role, the text around a turn, whether the turn's own text counts for the loss, and the
roles that may follow.  The machine reads a conversation turn by turn, checks the order of roles, and emits
segments of text with a loss flag each.

Control strings inside a text are escaped: the template's escape character goes before the first character of
each, and before each escape character.  Reading removes it again, so every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    """How a turn is written: ``before`` + text + ``after``; ``follows`` are the states it may come after."""

    before: str
    after: str
    loss: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    roles: dict[str, Role]
    other: Role  # for any role the template doesn't name; the name's length and the name go before the text
    escape: str = "\\"
    controls: tuple[str, ...] = field(default=())

    def pattern(self) -> re.Pattern:
        strings = {self.escape, *self.controls, *(m for r in [*self.roles.values(), self.other] for m in (r.before, r.after))}
        return re.compile("|".join(map(re.escape, sorted(filter(None, strings), key=len, reverse=True))))


INSTRUCT = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", False, (START,)),
        "user": Role("[INST] ", " [/INST]", False, (START, "system", "assistant", "tool")),
        "assistant": Role("<s>", "</s>", True, ("user", "tool")),
        "tool": Role("[TOOL]", "[/TOOL]", False, ("assistant", "tool")),
    },
    other=Role("[ROLE]", "[/ROLE]", False, ()),
)


class Formatter:
    """The machine: ``turn`` moves it one turn on and returns the turn's segments."""

    def __init__(self, template: Template):
        self.template, self.controls = template, template.pattern()
        self.state, self.valid = START, True

    def escaped(self, text: str) -> str:
        return self.controls.sub(lambda m: self.template.escape + m[0], text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        rule = self.template.roles.get(role)
        self.valid &= rule is not None and self.state in rule.follows
        self.state = role
        if rule is None:
            rule, text = self.template.other, f"{len(role)}\n{role}{text}"
        return [(rule.before, False), (self.escaped(text), rule.loss), (rule.after, False)]


class Reader:
    """Reads roles and texts back from formatted segments."""

    def __init__(self, template: Template):
        self.template = template
        self.marks = {r.before: (name, r.after) for name, r in template.roles.items()}
        self.marks[template.other.before] = (None, template.other.after)
        self.begin = re.compile("|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))))
        self.escapes = re.compile(re.escape(template.escape) + "(" + template.pattern().pattern + ")")

    def unescaped(self, text: str) -> str:
        return self.escapes.sub(lambda m: m[1], text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        at = 0
        while at < len(formatted):
            mark = self.begin.match(formatted, at)
            role, after = self.marks[mark[0]]
            # The turn ends at the first end mark that isn't escaped.
            end = re.compile(self.escapes.pattern + "|" + f"(?P<end>{re.escape(after)})", re.S)
            stop = next(m for m in end.finditer(formatted, mark.end()) if m["end"] is not None)
            text = self.unescaped(formatted[mark.end():stop.start()])
            at = stop.end()
            if role is None:
                length, _, text = text.partition("\n")
                role, text = text[:int(length)], text[int(length):]
            yield role, text


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns of one conversation together, in order; equal turn numbers by role, then text."""
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_turns(conversations: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per turn: conv_id, turn, segments (text and loss flag) and whether all roles so far were in order.

    Null texts and roles count as empty, turns without a number come first, and repeated rows are turns of
    their own.  Turns stream through, so a conversation of any length takes constant memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, current = Formatter(template), object()
        for batch in batches:
            conv, turn, role, text = (c.to_pylist() for c in batch.columns)
            segments, valid = [], []
            for c, r, t in zip(conv, role, text, strict=True):
                if c != current:
                    machine, current = Formatter(template), c
                segments.append([{"text": s, "loss": loss} for s, loss in machine.turn(r, t)])
                valid.append(machine.valid)
            yield pa.record_batch([pa.array(conv, pa.int64()), pa.array(turn, pa.int64()),
                                   pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
                                   pa.array(valid, pa.bool_())], ["conv_id", "turn", "segments", "valid"])

    return _ordered(conversations).mapInArrow(run, "conv_id bigint, turn bigint, segments array<struct<text:string,loss:boolean>>, valid boolean")


def read_back(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation, read from the output of ``format_turns`` in its order.

    n_turns, and a digest of role, line break, text, line break of every turn; length and digest of all text under
    the loss mask, escapes removed; length of the formatted text; whether the order of roles was valid.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current, row = Reader(template), object(), None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

        def closed(rows: list[list]) -> pa.RecordBatch:
            columns = zip(*([r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5], r[6]] for r in rows), strict=True)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            done = []
            for conv, segments, valid in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if row is None or conv != current:
                    done += [row] if row else []
                    current, row = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in reader.turns(whole):
                    row[1] += 1
                    row[2].update(f"{role}\n{text}\n".encode())
                learned = "".join(reader.unescaped(s["text"]) for s in segments if s["loss"])
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(whole)
                row[6] = valid
            if done:
                yield closed(done)
        if row:
            yield closed([row])

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint, valid boolean")
