"""How the tokens of two tokenizers correspond, text by text, and how common each correspondence is.

Both tokenizers cut the same bytes.  A group is the stretch between two places where both have a token end, and
every token of one side is linked to every token of the other in its group.  Finding the groups means merging two
sorted lists of token ends.  The merge is divided by its diagonals: a binary search on each tells how many ends of
either side come before it, which gives pieces of equal work that don't depend on each other.  A piece yields the
ends that both sides share; a group that crosses pieces comes together when their results are strung in order.

How many documents hold a link is counted over the corpus.  Batches of documents send each distinct link once, with
its number of documents, and get its corpus-wide count back; links of single documents are never shuffled one by one.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.llm.batches import kept, slices
from cohortloss.llm.words import text_bytes
from cohortloss.sources.tables import stored_table

#: Runs of text that a worker remembers, about 250 bytes each; after that it starts afresh.
KEPT_RUNS = 250_000
#: Bytes of text that are matched at a time.
TEXT_BYTES = 2 << 20
#: Token ends per piece of a merge.
PIECE_ENDS = 1 << 16
#: Links of one group that are written out one by one; a larger group is counted by distinct tokens.
GROUP_LINKS = 1 << 12
BATCH = ("batch bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
         "links array<int>, times array<int>, link_a array<int>, link_b array<int>, link_docs array<int>")
JUDGED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII letters or to signs of two bytes, which hold no white space from U+00C0 on."""
    low = data | 0x20
    out = (low >= 0x61) & (low <= 0x7A)
    wide = (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    out[:-1] |= wide
    out[1:] |= wide
    return out


def run_starts(data: np.ndarray, at: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where the texts of a batch can be cut without changing a token.

    These are blanks behind visible signs, and borders between letters and marks (``joined``: pairs of bytes that stand
    side by side in a token of the second tokenizer).  Apostrophes stay with their neighbours.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    letter = _letters(data)
    mark = (data > 0x20) & (data < 0x7F) & ~letter & (data != 0x27) & ((data < 0x30) | (data > 0x39))
    visible = (data > 0x20) & (data < 0x7F) | letter
    line = data == 0x0A  # a lone one; white space in a row may form one token
    line[1:] &= visible[:-1]
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data), bool)
    cut[1:] = (after == 0x20) & visible[:-1]
    cut[1:] |= (letter[:-1] & mark[1:] | (mark[:-1] | line[:-1]) & letter[1:]) & ~joined[before, after]
    cut[at[:-1]] = True
    return np.flatnonzero(cut)


class Pools:
    """Token ids and their lengths in bytes for each distinct run of text, by both tokenizers."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        signs = dict.fromkeys(pre_tokenizers.ByteLevel.alphabet())
        names = self.a.get_vocab()
        self.a_size = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():  # a byte-level token has one sign per byte; an added one is plain text
            self.a_size[i] = len(name) if all(c in signs for c in name) else len(name.encode())
        pieces_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_b)]
        self.b_size = np.array([len(x) for x in self.b_bytes], np.int64)
        self.joined = np.zeros((256, 256), bool)
        for i, x in enumerate(self.b_bytes):
            if not (self.b.is_control(i) or self.b.is_unknown(i)):
                self.joined[list(x[:-1]), list(x[1:])] = True
        self.blank = [self.b.piece_to_id("▁")]
        self.inside = len(self.b.encode("\0"))
        # Decimal ids with what follows them: a comma, or the end of the side.
        widest = len(str(max(len(self.a_size), len(self.b_size)))) + 1
        self.text = np.array([f"{i}{mark}" for size, end in ((self.a_size, "|"), (self.b_size, ";")) for i in range(len(size)) for mark in (",", end)], f"S{widest}")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.faithful = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.start = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def places(self, runs: list[str]) -> np.ndarray:
        """Where each run's tokens lie in the pools; new runs are encoded first."""
        if len(self.known) > KEPT_RUNS:
            self._forget()
        new = [r for r in runs if r not in self.known]
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            a = [e.ids for e in self.a.encode_batch_fast(part, add_special_tokens=False)]
            # The second tokenizer puts the first blank there itself, except before nothing.  A run without one goes
            # behind a zero byte, which joins no token.
            b = self.b.encode([r[1:] if r[0] == " " else f"\0{r}" for r in part], num_threads=1)
            b = [(ids or self.blank) if r[0] == " " else ids[self.inside:] for ids, r in zip(b, part, strict=True)]
            same = np.ones(len(part), bool)
            if b"".join(map(self.b_bytes.__getitem__, itertools.chain.from_iterable(b))) != "".join(part).encode():
                same = np.array([b"".join([self.b_bytes[t] for t in ids]) == r.encode() for ids, r in zip(b, part, strict=True)])
            self.faithful = np.concatenate([self.faithful, same])
            for side, got in enumerate((a, b)):
                ends = np.cumsum([len(ids) for ids in got]) + self.start[side][-1]
                self.start[side] = np.concatenate([self.start[side], ends])
                self.ids[side] = np.concatenate([self.ids[side], np.fromiter(itertools.chain.from_iterable(got), np.int32)])
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
        return np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))

    def stream(self, side: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of runs in order, and how many come before each run (one more entry)."""
        first = self.start[side][places]
        each = self.start[side][places + 1] - first
        before = np.concatenate([[0], np.cumsum(each)])
        return self.ids[side][np.repeat(first - before[:-1], each) + np.arange(before[-1])], before


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Borders of pieces with ``work`` ends each: how many ends of either side lie before them.

    Equal ends stay in one piece, so that no common end is lost between two.
    """
    d = np.arange(work, len(a) + len(b), work)
    low, high = np.maximum(0, d - len(b)), np.minimum(d, len(a))
    while (open_ := low < high).any():
        mid = (low + high) // 2
        mine = open_ & (a[np.minimum(mid, len(a) - 1)] <= b[np.maximum(d - 1 - mid, 0)])
        low, high = np.where(mine, mid + 1, low), np.where(open_ & ~mine, mid, high)
    i, j = low, d - low
    j = j + ((i > 0) & (j < len(b)) & (a[i - 1] == b[np.minimum(j, len(b) - 1)]))
    return np.concatenate([[0], i, [len(a)]]), np.concatenate([[0], j, [len(b)]])


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the groups as counts of tokens of either side, from both sides' ascending token ends.

    Both sides must end at the same place.  The first border is (0, 0).
    """
    i, j = diagonals(a, b, work)
    left, right = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for i0, i1, j0, j1 in zip(i[:-1].tolist(), i[1:].tolist(), j[:-1].tolist(), j[1:].tolist(), strict=True):
        if i0 < i1 and j0 < j1:
            place = np.minimum(np.searchsorted(b[j0:j1], a[i0:i1]), j1 - j0 - 1)
            shared = np.flatnonzero(b[j0:j1][place] == a[i0:i1])
            left.append(shared + i0 + 1)
            right.append(place[shared] + j0 + 1)
    return np.concatenate(left), np.concatenate(right)


def linked(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links (first id << 32 | second id) of groups with borders ``i`` and ``j``, and how often each occurs."""
    n_a, n_b = np.diff(i), np.diff(j)
    plain = np.flatnonzero(n_a * n_b <= GROUP_LINKS)
    size = (n_a * n_b)[plain]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    wide = np.repeat(n_b[plain], size)
    keys = a[np.repeat(i[plain], size) + step // wide].astype(np.int64) << 32 | b[np.repeat(j[plain], size) + step % wide]
    keys, times = np.unique(keys, return_counts=True)
    for g in np.flatnonzero(n_a * n_b > GROUP_LINKS).tolist():
        (x, nx), (y, ny) = (np.unique(s[k[g]:k[g + 1]], return_counts=True) for s, k in ((a, i), (b, j)))
        both, place = np.unique(np.concatenate([keys, (x.astype(np.int64)[:, None] << 32 | y).ravel()]), return_inverse=True)
        total = np.zeros(len(both), np.int64)
        np.add.at(total, place, np.concatenate([times, np.outer(nx, ny).ravel()]))
        keys, times = both, total
    return keys, times


def _align(pools: Pools, doc_ids: pa.Array, texts: pa.Array, number: int) -> Iterator[pa.RecordBatch]:
    """One row per document, then one with the distinct links of them all."""
    schema = pa.schema([("batch", pa.int64()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()),
                        *[(c, pa.list_(pa.int32())) for c in ("links", "times", "link_a", "link_b", "link_docs")]])
    texts = texts.fill_null("")
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    data, at = text_bytes(pc.binary_join_element_wise("", texts, " "))
    begin = run_starts(data, at, pools.joined)
    runs = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(np.append(begin, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    places = pools.places(runs.dictionary.to_pylist())[runs.indices.to_numpy()]
    owner = np.searchsorted(at, begin, "right") - 1
    bad = empty.copy()
    bad[owner[~pools.faithful[places]]] = True
    places, owner = places[~bad[owner]], owner[~bad[owner]]
    run_at = np.searchsorted(owner, np.arange(len(texts) + 1))
    (a, before_a), (b, before_b) = pools.stream(0, places), pools.stream(1, places)
    i, j = common_ends(np.cumsum(pools.a_size[a]), np.cumsum(pools.b_size[b]))
    # The written form: the first side's ids of a group, then the second side's.
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[i[1:] - 1] = last_b[j[1:] - 1] = True
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.repeat(j[:-1], np.diff(i))] = 2 * a.astype(np.int64) + last_a
    written[np.arange(len(b)) + np.repeat(i[1:], np.diff(j))] = 2 * (b.astype(np.int64) + len(pools.a_size)) + last_b
    a_at, b_at = before_a[run_at], before_b[run_at]
    g_at = np.searchsorted(i, a_at)
    rows, found = [], []
    for k in range(len(texts)):
        own = slice(g_at[k], g_at[k + 1] + 1)
        keys, times = linked(a, b, i[own], j[own])
        groups = pools.text[written[a_at[k] + b_at[k]:a_at[k + 1] + b_at[k + 1]]].tobytes().translate(None, b"\0")[:-1].decode()
        rows.append((int(a_at[k + 1] - a_at[k]), int(b_at[k + 1] - b_at[k]), int(g_at[k + 1] - g_at[k]), int(times.sum()), groups, times.astype(np.int32)))
        found.append(keys)
    links, place, docs = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    edges = np.cumsum([0, *map(len, found)])
    place = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(place.astype(np.int32)))
    times = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([r[5] for r in rows])))
    n = len(texts)
    columns = [pa.array([r[c] for r in rows], pa.int64()) for c in range(4)]
    none = pa.nulls(n, pa.list_(pa.int32()))
    yield pa.record_batch([pa.array(np.full(n, number)), doc_ids, *columns, pa.array([r[4] for r in rows], pa.string()), place, times, none, none, none], schema=schema)
    whole = [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (links >> 32, links & 0xFFFFFFFF, docs)]
    yield pa.record_batch([pa.array([number]), *[pa.nulls(1, f.type) for f in schema][1:9], *whole], schema=schema)


def _judge(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts of each document's links; all documents are of one batch."""
    size = 1 + max(counts["place"].to_numpy(), default=-1)
    count, best = np.zeros(size, np.int64), np.zeros(size, bool)
    count[counts["place"].to_numpy()], best[counts["place"].to_numpy()] = counts["count"].to_numpy(), counts["best"].to_numpy()
    links, times = (docs[c].combine_chunks() for c in ("links", "times"))
    each = pc.list_value_length(links).to_numpy()
    links, times = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(each)])
    sums = [np.concatenate([[0], np.cumsum(x)])[edges] for x in (times * best[links], times * count[links])]
    out = docs.drop_columns(["batch", "links", "times"])
    for name, total in zip(("n_best", "count_sum"), sums, strict=True):
        out = out.append_column(name, pa.array(np.diff(total), pa.int64()))
    return out.select([part.split()[0] for part in JUDGED.split(", ")])


def align(docs: DataFrame, byte_level: str, pieces: str, keep_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """The tokens of two tokenizers matched in every text: one row per document with its groups and links.

    ``byte_level`` is a `tokenizers` file of byte-level BPE and ``pieces`` a `sentencepiece` model that puts a blank
    before the text; executors must be able to read both.  The first tokenizer sees that blank too.  Special tokens are
    not added, and their strings inside texts are plain text.

    ``n_a``, ``n_b``: tokens of either side.  ``n_links``: pairs of tokens that share a group.  A link's count is the
    number of documents of the corpus that hold its two ids linked; ``count_sum`` adds it up over the document's links,
    and ``n_best`` counts links that are the most common one of their first id, ties included.  ``groups`` lists the
    ids, such as ``11,12|7;13|8,9``; ``keep_groups`` may reduce it before it is stored, since it is longer than the text.

    A text that is null or empty, or that a tokenizer changes (one with U+2581, which stands for a blank), has no tokens: all
    numbers are 0 and ``groups`` is empty.  Repeated rows count as documents of their own.  Other columns are ignored.
    An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = kept(f"pools:{byte_level}:{pieces}", lambda: Pools(byte_level, pieces))
        number = itertools.count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                if len(part):
                    yield from _align(pools, part.column(0), part.column(1), next(number))

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, BATCH)
    stored = stored_table(docs.sparkSession, rows.withColumn("groups", keep_groups(F.col("groups"))), "token-links")
    own = stored.where("link_docs is null").drop("link_a", "link_b", "link_docs")
    links = stored.where("link_docs is not null").select("batch", F.posexplode(F.arrays_zip("link_a", "link_b", "link_docs")).alias("place", "link"))
    links = links.select("batch", "place", F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b"), F.col("link.link_docs").alias("docs"))
    counts = links.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # A first id has at most as many partners as the second tokenizer has ids.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    judged = links.join(counts, ["a", "b"]).select(F.col("batch").alias("of_batch"), "place", "count", "best")
    return own.groupBy("batch").cogroup(judged.groupBy("of_batch")).applyInArrow(_judge, JUDGED)
