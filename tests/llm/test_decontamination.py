"""Benchmark passages in documents against a plain comparison of words."""

from __future__ import annotations

import random
import re

import pytest

from cohortloss.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        found = list(WORD.finditer(lower(text)))
        words, hit, names = [m[0] for m in found], set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= of
        spans = []
        for k in sorted(hit):
            if spans and spans[-1][0] + spans[-1][1] == k:
                spans[-1] = (spans[-1][0], spans[-1][1] + 1, spans[-1][2], found[k].end())
            else:
                spans.append((k, 1, found[k].start(), found[k].end()))
        out.append((doc, len(words), spans, sorted(str(n) for n in names if n is not None)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("signs", [1 << 20, 900])  # one automaton, and several passes
def test_passages_match_a_plain_comparison(spark, signs):
    # Made-up questions and texts that quote them with other punctuation and case, across borders and next to each other.
    draw = random.Random(4)
    vocabulary = ["the", "é", "Ö", "x1", "ab", "b", "日本", "ten", "Istanbul", "no"]
    items = [(i, " ".join(draw.choices(vocabulary, k=n))) for i, n in enumerate([3, 10, 11, 25, 40, 4, 12])]
    items += [(3, "a second text of the same item with more than ten words in it"), (8, None), (9, " ?! "), (None, "an item without an id"), items[2], (11, items[3][1])]
    docs = []
    for i in range(60):
        parts = draw.choices(vocabulary, k=draw.randint(0, 30))
        for _, text in draw.sample(items, 2):
            words = (text or "").split()
            at = draw.randint(0, len(words))
            parts += [*words[at:], *draw.choices(vocabulary, k=draw.randint(0, 2)), *words[:draw.randint(0, len(words))]]
        docs.append((i, "".join(draw.choice([w, w.upper() if w.isascii() else w]) + draw.choice([" ", "  ", ", ", "\n", "\x00-", "🙂 "]) for w in parts)))
    docs += [(100, None), (101, ""), (102, "..."), (103, items[3][1][:60]), (104, items[3][1][60:]), docs[5], (None, items[1][1])]
    frame = spark.createDataFrame([(*d, "own", 1) for d in docs], "doc_id bigint, text string, spans string, n_words int").repartition(3)
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, passage string")
    got = decontamination.find_passages(frame, bench, signs=signs).collect()
    assert sorted(((r.doc_id, r.n_words, [tuple(s) for s in r.spans], r.item_ids) for r in got), key=repr) == expected(docs, items)
    assert not any(r.spans or r.item_ids for r in decontamination.find_passages(frame, bench.limit(0)).collect())
    assert decontamination.find_passages(frame.limit(0), bench).collect() == []
