"""Packing token streams into fixed windows with little padding.

Documents keep their order.  Each partition is one stream of tokens, cut into windows of at most
``size`` tokens.  A dynamic program chooses the cuts: a window costs its padding, a cut inside a
document a small penalty at the end of a sentence and a larger one elsewhere.  Over cut positions c,

    cost(j) = penalty(j) + size - c(j) + min over i with c(j) - c(i) <= size of cost(i) + c(i)

so one pass with a monotone queue of candidates finds the optimum in linear time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloss.llm.batches import kept, slices
from cohortloss.llm.tokens import RunEncoder

END_OF_DOCUMENT = 2
SENTENCE_CUT, WORD_CUT = 4, 48
#: Where a sentence is longer than this, cuts inside it are offered too.
LONGEST_SENTENCE = 128
STREAM_TOKENS = 1 << 19
#: Text encoded at a time; the encoder needs about 30 times as much memory meanwhile.
ENCODED_BYTES = 1 << 20
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary())])
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
             "token_ids binary")


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int, open_end: bool = False) -> list[int]:
    """Positions of the cheapest windows over ascending cut candidates; the first and last are always cuts.

    No two neighbouring candidates may be more than ``size`` apart.  With an ``open_end`` the last window's
    padding is free.
    """
    cuts, fees = at.tolist(), penalty.tolist()
    came = [0] * len(cuts)
    values = [cuts[0]] * len(cuts)  # cost + position
    queue: deque[tuple[int, int, int]] = deque([(cuts[0], cuts[0], 0)])  # (value, position, candidate)
    for j in range(1, len(cuts)):
        here = cuts[j]
        while here - queue[0][1] > size:
            queue.popleft()
        best, _, came[j] = queue[0]
        values[j] = value = best + size + fees[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    out, j = [cuts[-1]], len(cuts) - 1
    if open_end and j:
        within = range(int(np.searchsorted(at, cuts[-1] - size)), j)
        came[j] = min(within, key=lambda i: (values[i] - cuts[i], i))
    while j:
        j = came[j]
        out.append(cuts[j])
    return out[::-1]


def candidates(ids: np.ndarray, documents: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions in a stream and their penalties; ``documents`` are the positions where documents start."""
    fee = np.full(len(ids) + 1, -1, np.int64)
    fee[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_CUT
    fee[documents] = 0
    fee[[0, -1]] = 0
    at = np.flatnonzero(fee >= 0)
    gaps = np.flatnonzero(np.diff(at) > LONGEST_SENTENCE)
    if len(gaps):
        more = np.concatenate([np.arange(at[g] + LONGEST_SENTENCE, at[g + 1], LONGEST_SENTENCE) for g in gaps])
        fee[more] = WORD_CUT
        at = np.flatnonzero(fee >= 0)
    return at, fee[at]


class _Stream:
    """The tokens of one partition that aren't in a finished window yet."""

    def __init__(self, encoder: RunEncoder, size: int, first: int):
        self.encoder, self.size, self.next = encoder, size, first
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple] = []  # doc_id, its position in the stream, its tokens
        self.held = 0

    def add(self, doc_ids: list, ids: np.ndarray, at: np.ndarray) -> None:
        for doc, a, b in zip(doc_ids, at[:-1].tolist(), at[1:].tolist(), strict=True):
            self.docs.append((doc, self.held, b - a + 1))
            self.ids += [ids[a:b], np.array([END_OF_DOCUMENT], np.uint32)]
            self.held += b - a + 1

    def windows(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Cut what is held.  Unless it is the last time, the final window stays open."""
        if not self.held:
            return
        ids = np.concatenate(self.ids)
        starts = np.array([max(0, at) for _, at, _ in self.docs])
        cuts = best_cuts(*candidates(ids, starts, self.encoder.sentence_ends), self.size, open_end=True)
        if last:  # a window as long as a power of two needs no padding
            rest = cuts.pop() - cuts[-1]
            for k in range(rest.bit_length() - 1, -1, -1):
                if rest >> k & 1:
                    cuts.append(cuts[-1] + (1 << k))
        else:
            cuts.pop()
        end = cuts[-1]
        if len(cuts) > 1:
            edges = np.union1d(cuts, starts[starts < end])
            window = np.searchsorted(cuts, edges[:-1], "right") - 1
            owner = np.searchsorted(starts, edges[:-1], "right") - 1
            raw = ids.astype("<u4").tobytes()  # sliced as bytes: Arrow never frees memory views it has read
            rows = [self.docs[k] for k in owner.tolist()]
            begin, length = edges[:-1], np.diff(edges)
            yield pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()), pa.array(begin - np.array([r[1] for r in rows])),
                pa.array(length), pa.array([r[2] for r in rows], pa.int64()), pa.array(window + self.next),
                pa.array(begin - np.array(cuts)[window]),
                pa.array([raw[4 * a:4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist(), strict=True)], pa.binary())],
                schema=PIECE)
            self.next += len(cuts) - 1
        self.docs = [(doc, at - end, n) for doc, at, n in self.docs if at + n > end]
        self.ids, self.held = [ids[end:]], len(ids) - end


def pack(docs: DataFrame, tokenizer: str, size: int = 4096) -> DataFrame:
    """Each document's tokens, closed by id 2, in windows of at most ``size`` tokens.

    ``tokenizer`` is the path of a `tokenizers` file that every executor can read.  One row per piece: doc_id, start (the
    document's tokens before it), length, doc_tokens, sequence_id, offset in the window, and token_ids
    as little-endian unsigned 32-bit values.  A null or empty text is the closing id alone.  Repeated
    rows are packed each time.  The last window of a partition is split into powers of two, which
    need no padding.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"encoder:{tokenizer}", lambda: RunEncoder(tokenizer))
        stream = _Stream(encoder, size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, 1):
                for few in slices(part, 1, ENCODED_BYTES):
                    ids, at = encoder.encode(few["text"])
                    stream.add(few["doc_id"].to_pylist(), ids, at)
                if stream.held >= STREAM_TOKENS:
                    yield from stream.windows(last=False)
        yield from stream.windows(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECE_DDL)
