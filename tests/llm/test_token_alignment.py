"""Token groups and links against a plain comparison of whole texts encoded at once."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cohortloss.llm import token_alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary, read the other way round."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}


def groups_of(text: str | None, a, b, signs) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = ([bytes(signs[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return []
    ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
    out, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [e.index(end, k) + 1 for e, k in zip(ends, at, strict=True)]
        out.append((ids[0][at[0]:upto[0]], ids[1][at[1]:upto[1]]))
        at = upto
    return out


def test_groups_and_link_counts_match_whole_texts(spark):
    # Made-up texts: every kind of border between letters, marks, digits and white space, and odd rows.
    draw = random.Random(5)
    parts = ["a", "the", "é", "ß", " ", "  ", "\n", ".", "(", "'s", "'", "12", "\t", "²", "ж", "—", "日", "\r", "_", "</s>", "\x00", "W"]
    rows = [(i, "".join(draw.choices(parts, k=60))) for i in range(1500)]
    rows += [(9000 + i, t) for i, t in enumerate([None, "", " ", "   ", "x▁y", "<|endoftext|></s> <s> <unk> <0x0A>", "日本語 テキスト です。 🙂🙂", "a" * 5000, " " * 3000 + "x", "привет мир  как"])]
    rows += [rows[3], rows[3]]
    a, b, signs = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_signs()
    a.encode_special_tokens = True
    groups = [groups_of(text, a, b, signs) for _, text in rows]
    links = [[(x, y) for left, right in g for x in left for y in right] for g in groups]
    count = collections.Counter(link for found in links for link in set(found))
    best = collections.defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = [(i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found), sum(count[x] == best[x[0]] for x in found),
                 sum(count[x] for x in found), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g))
                for (i, _), g, found in zip(rows, groups, links, strict=True)]
    docs = spark.createDataFrame([(*r, 1, "b") for r in rows], "doc_id bigint, text string, links int, batch string").repartition(5)
    assert sorted(tuple(r) for r in token_alignment.align(docs, BYTES, PIECES).collect()) == sorted(expected)
    assert token_alignment.align(docs.limit(0), BYTES, PIECES).collect() == []


def test_pieces_of_a_merge_leave_out_no_common_end():
    draw = np.random.default_rng(2)
    for work in (1, 2, 3, 7, 1000):
        for _ in range(50):
            a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(1, 50)), 60)) for _ in range(2))
            i, j = token_alignment.common_ends(a, b, work)
            assert a[i[1:] - 1].tolist() == b[j[1:] - 1].tolist() == np.intersect1d(a, b).tolist()


def test_large_groups_are_counted_by_distinct_tokens(monkeypatch):
    a, b = np.array([1, 1, 2, 3, 1], np.int32), np.array([7, 8, 7, 9], np.int32)
    i, j = np.array([0, 3, 5]), np.array([0, 3, 4])
    plain = [x.tolist() for x in token_alignment.linked(a, b, i, j)]
    monkeypatch.setattr(token_alignment, "GROUP_LINKS", 1)
    assert [x.tolist() for x in token_alignment.linked(a, b, i, j)] == plain
