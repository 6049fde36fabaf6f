"""Passages of benchmark questions and answers inside documents.

One Aho-Corasick automaton holds every window of the benchmark's words.  Documents are normalised the same way and
scanned once.  Each sign of the normalised text remembers its place in the original, so the passages come back as
ranges of the text as it was.

A word is a run of digits, letters a-z (A-Z count as them) and signs beyond ASCII; everything else separates words.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloss.llm.batches import kept, slices
from cohortloss.llm.words import text_bytes
from cohortloss.sources.tables import stored_table

WINDOW = 10
#: Signs in the windows of one automaton, which takes about 50 bytes for each.  A larger benchmark is scanned for in several passes.
AUTOMATON_SIGNS = 4_000_000
#: A byte's normalised form; separators are blanks.
_NORMAL = np.full(256, 0x20, np.uint8)
_NORMAL[0x30:0x3A], _NORMAL[0x61:0x7B], _NORMAL[0x80:] = np.arange(0x30, 0x3A), np.arange(0x61, 0x7B), np.arange(0x80, 0x100)
_NORMAL[0x41:0x5B] = np.arange(0x61, 0x7B)
SPANS = "array<struct<word:bigint,words:bigint,start:bigint,end:bigint>>"


def words(text: Column) -> Column:
    """The words of a text in normal form."""
    # lower() would change letters beyond ASCII too.
    normal = F.translate(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(normal, " "), lambda w: w != "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``window`` words with the items that have them; a shorter item is one window, an empty one none."""
    all_words = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    each = all_words.select("item_id", F.explode(F.transform(starts, lambda i: F.concat_ws(" ", F.slice("w", i, window)))).alias("passage"))
    return each.groupBy("passage").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


class Scanner:
    """The automaton over passages, each framed by blanks."""

    def __init__(self, passages: list[str], items: list[list[str]]):
        self.automaton = ahocorasick.Automaton()
        for k, passage in enumerate(passages):
            # One sign per byte: places in the text are then places in its bytes.
            self.automaton.add_word(f" {passage} ".encode().decode("latin-1"), k)
        self.automaton.make_automaton()
        self.words = np.array([p.count(" ") + 1 for p in passages], np.int64)
        self.items = items

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each occurrence ends (at the blank behind it), and which passage it is."""
        found = np.array(list(self.automaton.iter(text)), np.int64).reshape(-1, 2) if len(self.automaton) else np.zeros((0, 2), np.int64)
        return found[:, 0], found[:, 1]


def _scan(scanner: Scanner, texts: pa.Array, spans: list, items: list) -> tuple[np.ndarray, list, list]:
    """Each text's number of words, its hit ranges and its items, those of earlier passes included."""
    data, at = text_bytes(pc.binary_join_element_wise("", texts.fill_null(""), "\0", "\n"))
    normal = _NORMAL[data]
    normal[at[1:] - 1] = 0  # a wall between texts; blanks stand on both sides of each text
    keep = np.ones(len(normal), bool)
    keep[1:] = (normal[1:] != 0x20) | (normal[:-1] != 0x20)
    origin, normal = np.flatnonzero(keep), normal[keep]
    solid = normal > 0x20
    first = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1  # each text begins with a blank
    last = np.flatnonzero(solid[:-1] & ~solid[1:])
    word_at = np.searchsorted(origin[first], at)
    end, passage = scanner.hits(normal.tobytes().decode("latin-1"))
    upto = np.searchsorted(first, end)
    cover = np.zeros(len(first) + 1, np.int64)
    np.add.at(cover, upto - scanner.words[passage], 1)
    np.add.at(cover, upto, -1)
    for k in [k for k, s in enumerate(spans) if s]:
        for s in spans[k]:
            cover[word_at[k] + s["word"]] += 1
            cover[word_at[k] + s["word"] + s["words"]] -= 1
    hit = np.zeros(len(first) + 2, bool)
    hit[1:-1] = np.cumsum(cover)[:-1] > 0
    owner = np.searchsorted(word_at, np.arange(len(first)), "right") - 1
    begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.isin(np.arange(len(first)), word_at)))
    ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.isin(np.arange(1, len(first) + 1), word_at)))
    spans = [[] for _ in spans]
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        k = int(owner[a])
        lead, upto_end = (data[at[k] + 1:origin[x] + e] for x, e in ((first[a], 0), (last[b], 1)))
        spans[k].append({"word": a - int(word_at[k]), "words": b - a + 1, "start": _signs(lead), "end": _signs(upto_end)})
    found = {}
    for pair in np.unique(owner[upto - 1] * len(scanner.items) + passage).tolist():
        k, p = divmod(pair, len(scanner.items))
        found.setdefault(k, set(items[k])).update(scanner.items[p])
    return np.diff(word_at), spans, [sorted(found.get(k, mine)) for k, mine in enumerate(items)]


def _signs(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, signs: int = AUTOMATON_SIGNS) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or the whole of a shorter one.

    ``docs`` has doc_id and text, ``items`` item_id and text.  One row per document: doc_id, ``n_words``, ``spans`` (ranges of
    neighbouring hit words: first word, number of words, and start and end in the text as it came, in code points), and
    ``item_ids``, the sorted distinct ids, as strings, of all items with a window in the text.

    Null and empty texts have no words.  Items without an id mark words but are not named.  Repeated documents are judged
    each on its own, repeated items count once.  Other columns are ignored.  Without items, nothing is hit; without
    documents, the result is empty.
    """
    passages = item_windows(items, window)
    size = passages.agg(F.coalesce(F.sum(F.octet_length("passage") + 2), F.lit(0))).first()[0]
    passes = -(-size // signs) or 1
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.lit(0).cast("bigint").alias("n_words"),
                       F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"))
    schema = f"doc_id bigint, text string, n_words bigint, spans {SPANS}, item_ids array<string>"
    for k in range(passes):
        # No more than about ``signs`` signs, by the size just measured.
        part = passages.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == k).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(json.dumps([part["passage"].to_pylist(), part["items"].to_pylist()]))
        rows = rows.mapInArrow(_pass(shared, last=k == passes - 1), schema)
        if k < passes - 1:
            rows = stored_table(docs.sparkSession, rows, "passages")
    return rows.drop("text")


def _pass(shared: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One scan of texts with the passages and items in ``shared``; the last one leaves out the texts."""
    name = f"passages:{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = kept(name, lambda: Scanner(*json.loads(shared.value)))
        for batch in batches:
            for part in slices(batch, 1):
                if len(part):
                    count, spans, items = _scan(scanner, part.column(1), part.column(3).to_pylist(), part.column(4).to_pylist())
                    text = pa.nulls(len(part), pa.string()) if last else part.column(1)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), text, pa.array(count), pa.array(spans, part.schema.field(3).type), pa.array(items, pa.list_(pa.string()))],
                        names=part.schema.names)

    return run
