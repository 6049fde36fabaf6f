"""Repairs of small conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from cohortloss.llm import conversation_repair

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Cost, edit initials and turns of the best repair, by a plain search in order of (cost, initials)."""
    # A repair that can still be completed: every beginning of a good conversation.
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, k, roles, turns = heapq.heappop(queue)
        if k == len(rows) and GOOD.fullmatch(roles):
            ends = [(cost, audit, list(turns))]
            while queue and queue[0][0] == cost:
                c, a, n, r, t = heapq.heappop(queue)
                if n == len(rows) and GOOD.fullmatch(r):
                    ends.append((c, a, list(t)))
                for more in steps(c, a, n, r, t, rows):
                    heapq.heappush(queue, more)
            return min(ends)
        for more in steps(cost, audit, k, roles, turns, rows):
            heapq.heappush(queue, more)
    raise AssertionError


def steps(cost, audit, k, roles, turns, rows):
    def fits(r):
        return any(GOOD.fullmatch(r + rest) for rest in ("", "a", "ua"))

    if not audit.endswith("III"):
        for role in ("user", "assistant"):
            if fits(roles + role[0]):
                yield cost + 5, audit + "I", k, roles + role[0], (*turns, (role, ""))
    if k < len(rows):
        role, text, fault = rows[k]
        yield cost + 2, audit + "D", k + 1, roles, turns
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            for new, edit, price in ((role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                if fits(roles + new[0]):
                    yield cost + price + extra, audit + edit, k + 1, roles + new[0], (*turns, (new, text))


def expected(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, role or " ", " " if text is None else text) for c, t, role, text in rows if c == conv), key=lambda r: (r[0] is not None, r))
        judged, seen = [], set()
        for _, role, text in own:
            bare = text.strip(" \t\n\v\f\r")
            judged.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        turns = [t for t, *_ in own if t is not None]
        cost, audit, kept = cheapest(judged)
        out[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(sum(f == fault for *_, f in judged) for fault in ("blank", "duplicate", "truncated")),
                     sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(own and judged, judged[1:])), cost, audit,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())
    return out


def test_repairs_match_a_search_over_all_edits(spark):
    # Made-up damaged conversations: wrong roles, missing ends, blank, repeated and null values.
    draw = random.Random(11)
    rows = []
    for conv in range(400):
        for _ in range(draw.randint(1, 7)):
            role = draw.choices(["user", "assistant", "system", "critic", None], [6, 5, 2, 1, 1])[0]
            text = draw.choice(["one.", "two!", "three? \n", "four", "five ", "", " \t", None, "six.", "seven."])
            rows.append((conv, draw.choice([None, *range(9)]), role, text))
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, fault string, cost int").repartition(7)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.summarise(conversation_repair.repair(frame)).collect()}
    assert got == expected(rows)
    assert conversation_repair.summarise(conversation_repair.repair(frame.limit(0))).collect() == []


def test_only_the_undecided_end_is_held():
    search, most, done = conversation_repair.Repair(), 0, 0
    for k in range(20_000):
        done += len(search.add((k, "assistant" if k % 2 else "user", "text.", "" if k % 50 else "truncated")))
        most = max(most, k + 1 - done)
    assert most < 100
    assert done + len(search.end()) == 20_000
