"""Repair of damaged conversations by the cheapest edits.

A good conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.  Each row is
kept, given another role, or deleted, and empty turns may be inserted.  A Viterbi search over the four places in that
pattern finds the cheapest edits.  The paths that are still open form a tree of back pointers, and each node counts its
successors.  When all open paths share an ancestor, the edits up to it are final and leave the tree, so memory holds only
the undecided end of a conversation, whatever its length.

Among equally cheap repairs the one whose edit initials come first in ASCII order wins.  Two open paths have passed the same rows
and differ somewhere, so their order is settled where they part; each path carries its rank among the others, which
compares the whole undecided ends without reading them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Where a turn of each role leads: 0 before any turn, 1 after the system turn, 2 after a user, 3 after an assistant.
STEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Empty turns that complete a conversation from each place.
ENDING = {0: "", 1: "ua", 2: "a", 3: ""}
EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()), ("edit", pa.string()),
                   ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64())])
EDITS_DDL = "conv_id bigint, turn bigint, old_role string, fault string, edit string, role string, text string, cost bigint"
SUMMARY = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])
SUMMARY_DDL = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
               "repaired_sha256 string")


def _moves(place: int, initial: str, fault: str) -> list[tuple]:
    """(next place, cost, edit initials, roles of the turns they give) for one row; the best one per next place."""
    best = {}

    def offer(to: int, cost: int, edits: str, roles: tuple) -> None:
        if to not in best or (cost, edits) < best[to][:2]:
            best[to] = (cost, edits, roles)

    ways = [(place, 0, "", ())]  # with up to two empty turns before the row; more lead nowhere new
    for at, cost, edits, roles in ways:
        offer(at, cost + DELETE, edits + "D", roles)
        if fault not in ("blank", "duplicate"):
            extra = cost + (TRUNCATED if fault == "truncated" else 0)
            if (at, initial) in STEP:
                offer(STEP[at, initial], extra + KEEP, edits + "K", (*roles, None))
            for new in "ua":
                if (at, new) in STEP:
                    offer(STEP[at, new], extra + REROLE, edits + "R", (*roles, ROLES[new]))
        if len(edits) < 2:
            ways += [(STEP[at, new], cost + INSERT, edits + "I", (*roles, ROLES[new])) for new in "ua" if (at, new) in STEP]
    return [(to, *way) for to, way in best.items()]


MOVES = {(place, initial, fault): _moves(place, initial, fault)
         for place in range(4) for initial in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}


def _excess() -> dict[tuple[int, int], int]:
    """How much more a path at the first place can need than one at the second, whatever turns follow.

    The first can copy the other's edits after deleting a system turn or inserting the turns that it lacks.
    """
    lacks = {(0, 1): "", (0, 2): "u", (0, 3): "", (1, 0): "ua", (1, 2): "u", (1, 3): "ua", (2, 0): "a", (2, 1): "a", (2, 3): "a", (3, 0): "", (3, 1): "", (3, 2): "u"}
    return {(a, b): INSERT * len(turns) + (DELETE if b == 0 else 0) for (a, b), turns in lacks.items()}


EXCESS = _excess()


@dataclass(slots=True)
class Node:
    """An edited row on an open path."""

    parent: Node | None
    row: tuple | None = None
    edits: str = ""
    roles: tuple = ()
    cost: int = 0
    next: list[Node] = field(default_factory=list)


class Repair:
    """The search through one conversation; rows are (turn, role, text, fault)."""

    def __init__(self):
        self.root = Node(None)
        self.open = {0: (0, 0, self.root)}  # place: cost, rank, last edit

    def add(self, row: tuple) -> list[Node]:
        """Take the next row and return the edits that are final now."""
        _, role, _, fault = row
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        best = {}
        for place, (cost, rank, node) in self.open.items():
            for to, more, edits, roles in MOVES[place, initial, fault]:
                way = (cost + more, rank, edits)
                if to not in best or way < best[to][0]:
                    best[to] = (way, node, roles, more)
        order = sorted(best, key=lambda to: best[to][0][1:])
        old, self.open = self.open, {}
        for rank, to in enumerate(order):
            (cost, _, edits), node, roles, more = best[to]
            if all(best[other][0][0] + EXCESS[other, to] >= cost for other in best if other != to):
                new = Node(node, row, edits, roles, more)
                node.next.append(new)
                self.open[to] = (cost, rank, new)
        for _, _, node in old.values():
            _cut(node)
        return self._final()

    def end(self) -> list[Node]:
        """The rest of the cheapest repair."""
        ways = {place: (cost + INSERT * len(ENDING[place]), rank) for place, (cost, rank, _) in self.open.items()}
        place = min(ways, key=ways.get)
        for other, (_, _, node) in self.open.items():
            if other != place:
                _cut(node)
        out = self._final()
        turns = ENDING[place]
        if turns:
            out.append(Node(None, None, "I" * len(turns), tuple(ROLES[t] for t in turns), INSERT * len(turns)))
        return out

    def _final(self) -> list[Node]:
        out = []
        while len(self.root.next) == 1:
            self.root = self.root.next[0]
            self.root.parent = None
            out.append(self.root)
        return out


def _cut(node: Node) -> None:
    """Remove a path without successors up to where another one branches off."""
    while not node.next and node.parent is not None:
        node.parent.next.remove(node)
        node = node.parent


def _edited(conversation: int, nodes: list[Node]) -> Iterator[tuple]:
    """Output rows of final edits: inserted turns, then the row itself."""
    for node in nodes:
        roles = list(node.roles)
        for edit in node.edits:
            if edit == "I":
                yield conversation, None, None, None, "I", roles.pop(0), "", INSERT
            else:
                turn, role, text, fault = node.row
                new = None if edit == "D" else roles.pop(0) or role
                yield conversation, turn, role, fault or None, edit, new, None if edit == "D" else text, node.cost - INSERT * node.edits.count("I")


def faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and each row's first fault, sorted by conversation and turn.

    ``blank``: nothing but white space; ``duplicate``: role and text stood earlier in the conversation; ``truncated``: doesn't end in
    a full stop, exclamation or question mark.  Rows of one turn are taken by role and text.
    """
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")).repartition("conv_id")
    # The hash comes first so that long texts are seldom compared.
    seen = F.row_number().over(Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("seen", seen)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text")


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put every conversation in order, one row per edit.

    ``turns`` has conv_id, turn, role and text.  Costs: keep (K) 0, give the role user or assistant (R) 1, delete (D) 2, insert an empty turn (I) 5;
    a truncated row that isn't deleted adds 5, and blank and duplicate rows must go.  ``old_role`` and ``fault`` describe the row as it came,
    ``role`` and ``text`` the turn as it is now; deleted rows have neither.  Rows come in order, each conversation in one piece.

    Null roles and texts count as one space.  A null turn comes before all others.  Rows with a null conv_id form a conversation of their own.  A conversation
    of any length takes memory for its undecided end only.  Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            current, search = None, None
            for batch in batches:
                for conversation, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if search is None or conversation != current:
                        if search is not None:
                            yield from _edited(current, search.end())
                        current, search = conversation, Repair()
                    yield from _edited(current, search.add(tuple(row)))
            if search is not None:
                yield from _edited(current, search.end())

        return _batches(edits(), EDITS, 2000)

    return faults(turns).mapInArrow(run, EDITS_DDL)


def _initials(role: str | None) -> str:
    return (role or "")[:1]


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, which must not have been shuffled since.

    ``gaps``: missing turn numbers between the first and the last; ``blank``, ``duplicate``, ``truncated``: rows by fault; ``illegal``: neighbouring rows
    that don't follow each other in a good conversation; ``cost``; ``audit``: initials of all edits; ``repaired_sha256``: digest of the repaired turns as
    lines of ``role:text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, total = None, None
            for batch in batches:
                for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if total is None or conversation != current:
                        if total is not None:
                            yield current, *total.result()
                        current, total = conversation, _Summary()
                    total.add(*edit)
            if total is not None:
                yield current, *total.result()

        return _batches(rows(), SUMMARY, 2000)

    return edits.mapInArrow(run, SUMMARY_DDL)


class _Summary:
    """Running figures of one conversation."""

    def __init__(self):
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn, old_role, fault, edit, role, text, cost) -> None:
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            if self.role is not None and _initials(self.role) + _initials(old_role) not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        self.audit.append(edit)
        self.cost += cost

    def result(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
