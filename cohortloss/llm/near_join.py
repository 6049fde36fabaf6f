"""Near-duplicate join on word shingles by parity sketches.

A document is the set of its distinct shingles.  Its sketch has one cell per range of hash values and holds
the XOR of the shingle hashes that fall there.  A shingle that only one of two documents has can change
one cell at most, so the number of differing cells is a lower bound of their symmetric difference.  At a
Jaccard similarity of 0.8 that difference is at most a quarter of either set.  By the pigeonhole
principle two similar documents therefore agree in one of their first ``size / 4 + 1`` filled cells, in
whatever order all documents rank cells by content, and in one more for each further cell.  These cells are
the join keys, kept apart by size band; a document gives a quarter more than it must.

Keys that one text alone has, nearly all, go at once, and so do texts with too few shared keys, such as those
that share a licence line.  What is left is compared by a bit sketch, whose Hamming distance is a lower bound of the
same kind in 128 bytes, then by a finer one that grows with the text, and only then by the full shingle sets.  Each text
first meets a few hubs per key, and after that only texts that no link found so far joins it to.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloss.llm.batches import forget, slices
from cohortloss.llm.components import connected_components
from cohortloss.llm.words import mix, shingle_sets
from cohortloss.sources.tables import stored_table

WIDTH, PERCENT = 5, 80
#: One key more than needed for so many needed ones.
EXTRA = 4
#: Bands of set sizes grow by this factor.
BAND = 8
LEAST_CELLS = 4096
#: A shingle is common if so many of this number of documents have it, over the whole table.  Cells made of these alone
#: rank last, which keeps runs of equal keys short.  The ranking has no influence on which links are found.
COMMON, COMMON_OF = 3, 4000
#: Shingles that a task holds while it counts those of its documents, and the least text of a task if there are many small partitions.
COUNTED_AT_ONCE, COUNTED_CHARS = 4_000_000, 32 << 20
#: Ids copied to every executor at 16 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000
#: How often texts with too few shared keys are dropped; each time fewer keys are shared.
PRUNINGS = 2
#: Bits of the small sketch, as 64-bit words.
WORDS = 16
#: Bits per shingle of the fine sketch, at least; few shingles then share a bit and cancel out.
FINE = 4
#: Hubs per key that a text is held against, in each of the rounds before all remaining pairs are compared.
HUBS = (2, 10)
#: Keys per text that are compared to find a pair at one key instead of all it shares.
FIRST_KEYS = 8
#: Texts of one key that a task holds against as many others; the blocks of a longer run meet in tasks of their own.
BLOCK = 1000
#: Pairs that a task collects before it passes them on.
PAIRS_AT_ONCE = 200_000


def _differ(size, percent: int = PERCENT):
    """The most shingles by which a set of this size differs from a similar one."""
    return size * (100 - percent) // percent


def _band(size: int) -> int:
    band = 0
    while size >= BAND:
        size //= BAND
        band += 1
    return band


def sketch_keys(shingles: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Join keys of one document from its sorted shingle hashes; ``common`` marks the common ones.

    The document joins the band of its own size and, if a similar set may be that much smaller, the band below.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    out = []
    for band in {_band(n), _band(-(-n * percent // 100))}:
        smaller = min(n, BAND ** (band + 1) - 1)
        differ = _differ(smaller, percent)
        length = differ + differ // EXTRA + 1
        cells = np.uint64(max(LEAST_CELLS, BAND ** band * 4))
        cell = ((shingles >> np.uint64(32)) * cells) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        content = np.bitwise_xor.reduceat(shingles, first)
        rank = mix(content + np.uint64(band + 1)) >> np.uint64(1)
        rank |= np.minimum.reduceat(common, first).astype(np.uint64) << np.uint64(63)
        out.append(np.partition(rank, length - 1)[:length] if len(rank) > length else rank)
    return np.concatenate(out)


def _sets(docs: DataFrame, function: Callable, ddl: str, *more: str) -> DataFrame:
    """Map (doc_id, text, more columns) batch by batch; ``function`` gets the batch and its shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for part in slices(batch, 1):
                yield function(part, shingle_sets(part.column(1), WIDTH))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *more).mapInArrow(run, ddl)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _repeated(shingles: np.ndarray) -> pa.RecordBatch:
    """The hashes that occur often enough to be passed on, and how often.  Sorts in place, so that a task holds its shingles once."""
    shingles.sort()
    found = np.unique(shingles[COMMON - 1:][shingles[COMMON - 1:] == shingles[:max(0, len(shingles) - COMMON + 1)]])
    n = np.searchsorted(shingles, found, "right") - np.searchsorted(shingles, found)
    return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["s", "n"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that many of all documents share.

    Tasks count block by block and pass on what several documents of a block share, so rare shingles never reach a shuffle.
    Small partitions are read together, or too few documents would meet in a block.
    """
    rows, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty(COUNTED_AT_ONCE, np.uint64), 0
        for part in itertools.chain.from_iterable(slices(batch, 0) for batch in batches):
            for shingles in shingle_sets(part.column(0), WIDTH):
                if size + len(shingles) > len(held):
                    yield _repeated(held[:size])
                    held, size = held if len(shingles) <= len(held) else np.empty(len(shingles), np.uint64), 0
                held[size:size + len(shingles)] = shingles
                size += len(shingles)
        yield _repeated(held[:size])

    each = docs.select(F.col("text").cast("string")).coalesce(max(1, chars // COUNTED_CHARS)).mapInArrow(run, "s bigint, n bigint")
    least = max(COMMON, rows * COMMON // COMMON_OF)
    common = each.groupBy("s").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(common.select("s").toPandas()["s"].to_numpy(np.int64).view(np.uint64))


def _content(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; none for an empty one."""
    if not len(shingles):
        return None
    return int(mix(np.sum(mix(shingles), keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def contents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and content, which equal sets share."""

    def name(part: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([part.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(_content, sets)), pa.int64())],
                               ["doc_id", "n_shingles", "content"])

    return _sets(docs, name, "doc_id bigint, n_shingles bigint, content bigint")


def join_keys(docs: DataFrame) -> DataFrame:
    """One row (key, content) per join key.  They are many, so they go straight into a shuffle and aren't stored."""
    frequent = common_shingles(docs)

    def sketch(part: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
        if len(frequent):
            common = frequent[np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)] == flat
        else:
            common = np.zeros(len(flat), bool)
        ends = np.cumsum([0, *map(len, sets)])
        keys = [sketch_keys(s, common[a:b]) for s, a, b in zip(sets, ends[:-1], ends[1:], strict=True)]
        content = np.repeat(np.array([_content(s) or 0 for s in sets], np.int64), [len(k) for k in keys])
        return pa.record_batch([pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(content)], ["key", "content"])

    return _sets(docs, sketch, "key bigint, content bigint")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and content, the distinct ones whose key another content has too.

    A row needs its neighbours only, so a run of any length passes through in constant memory.
    """
    held = np.zeros((0, 2), np.int64)  # the last row, which waits for its successor
    before = None  # the key of the row before that one
    for batch in batches:
        rows = np.concatenate([held, np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])])
        if not len(rows):
            continue
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])]
        same = rows[1:, 0] == rows[:-1, 0]
        again = np.concatenate([[before is not None and rows[0, 0] == before], same])
        keep = again[:-1] | same
        yield pa.record_batch([pa.array(rows[:-1, 0][keep]), pa.array(rows[:-1, 1][keep])], ["key", "content"])
        before = rows[-2, 0] if len(rows) > 1 else before
        held = rows[-1:]
    if len(held) and before is not None and held[0, 0] == before:
        yield pa.record_batch([pa.array(held[:, 0]), pa.array(held[:, 1])], ["key", "content"])


def _bits(shingles: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The parity of the shingles that fall on each bit; ``words`` is a power of two."""
    parity = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def _fine_bits(shingles: np.ndarray) -> np.ndarray:
    """A bit sketch that is long enough for the size of the set."""
    return _bits(shingles, max(WORDS, 1 << (FINE * len(shingles) // 64).bit_length()))


def _small(ids: DataFrame) -> DataFrame:
    """Stored ids, copied to every executor if they are few enough; else Spark joins them by a shuffle."""
    ids = stored_table(ids.sparkSession, ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _near(a: str, b: str, one: Column | None = None, other: Column | None = None) -> Column:
    """Whether sizes and bit sketches of two aliases allow a link; the sketches are their ``bits`` if not given."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    one, other = F.col(f"{a}.bits") if one is None else one, F.col(f"{b}.bits") if other is None else other
    distance = F.reduce(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (distance * (100 + PERCENT) <= (n + m) * (100 - PERCENT))


def _as_long(sketch: str, other: str) -> Column:
    """A fine sketch, folded once if it is longer than the other; sizes that allow a link differ by one doubling at most."""
    half = (F.size(sketch) / 2).cast("int")
    folded = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), folded).otherwise(F.col(sketch))


#: What ``_candidates`` reads of each text at each key, before its bit sketch and its first keys.
FIELDS = ("key", "low", "high", "own", "content", "root", "n")


def _meetings(member: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One array per text, key and pair of blocks in which the text meets others of that key, in the order of keys and blocks.

    ``keys`` has a row for each of ``member`` or more, where those are quicker to count.
    """
    # Few keys need several blocks, so their number is copied to the rows and not joined by a shuffle.
    large = (member if keys is None else keys).groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("several")).where("several > 1")
    member = member.join(_small(large), "key", "left").withColumn("blocks", F.coalesce("several", F.lit(1).cast("bigint")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    member = member.withColumn("own", F.pmod(F.xxhash64("content"), "blocks")).select("*", other)
    member = member.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    # Missing first keys are filled up with one that comes before no other.
    head = F.slice(F.concat("head", F.array_repeat(F.lit(2**63 - 1), FIRST_KEYS)), 1, FIRST_KEYS)
    return (member.select(*FIELDS[:3], F.concat(F.array(*(F.col(c).cast("bigint") for c in FIELDS)), "bits", head).alias("row"))
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").select("row"))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of texts that meet, belong to different groups and may link by size and bit sketch, each at their first common key.

    Every row is held against the one next to it, then the one after that, and so on to the end of its run, for all runs of a batch at once.
    """
    held = np.zeros((0, len(FIELDS) + WORDS + FIRST_KEYS), np.int64)
    for batch in itertools.chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, batch.column(0).flatten().to_numpy().reshape(-1, held.shape[1])])
        ends = np.append(np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1, len(rows))
        if batch is not None:  # the last run may go on in the next batch
            ends = ends[:-1]
        held, rows = rows[ends[-1] if len(ends) else 0:], rows[:ends[-1] if len(ends) else 0]
        key, low, high, own, content, root, n = rows.T[:len(FIELDS)]
        bits, head = rows[:, len(FIELDS):-FIRST_KEYS].view(np.uint64), rows[:, -FIRST_KEYS:]
        last = np.repeat(ends, np.diff(ends, prepend=0))
        a, step, found, size = np.arange(len(rows)), 0, [np.zeros((0, 2), np.int64)], 0
        while len(a):
            step += 1
            a = a[a + step < last[a]]
            b = a + step
            fits = (root[a] != root[b]) & ((low[a] == high[a]) | (own[a] != own[b])) & (100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b]))
            x, y = a[fits], b[fits]
            distance = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            near = distance * (100 + PERCENT) <= (n[x] + n[y]) * (100 - PERCENT)
            x, y = x[near], y[near]
            earlier = ((head[x][:, :, None] == head[y][:, None, :]) & (head[x] < key[x][:, None])[:, :, None]).any(axis=(1, 2))
            found.append(np.sort(np.column_stack([content[x], content[y]])[~earlier], axis=1))
            size += len(found[-1])
            if size >= PAIRS_AT_ONCE or not len(a):
                pairs, found, size = np.concatenate(found), [], 0
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _paired(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of contents with the columns of both texts as ``x`` and ``y``."""
    one = texts.join(pairs, F.col("content") == F.col("a")).select("a", "b", F.struct(*texts.columns).alias("x"))
    other = texts.join(_small(pairs.select("b").distinct()), F.col("content") == F.col("b")).select("b", F.struct(*texts.columns).alias("y"))
    return one.join(other, "b")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of contents whose shingle sets are similar enough.

    Full sets are long, so only pairs that the fine sketches allow bring them together.
    """
    fine = _near("x", "y", _as_long("x.fine", "y.fine"), _as_long("y.fine", "x.fine"))
    pairs = _small(_paired(_small(pairs), sets.select("content", "n", "fine")).where(fine).select("a", "b"))
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    links = _paired(pairs, sets.select("content", "shingles")).where(
        100 * both >= PERCENT * (F.size("x.shingles") + F.size("y.shingles") - both)).select("a", "b")
    return stored_table(sets.sparkSession, links, "links")


def link_contents(docs: DataFrame, sketched: DataFrame) -> DataFrame:
    """(node, root): contents joined by chains of links, each with the smallest content of its group."""
    spark = docs.sparkSession
    shared = stored_table(spark, join_keys(docs).repartition("key").sortWithinPartitions("key", "content")
                          .mapInArrow(_shared, "key bigint, content bigint"), "shared-keys")
    texts = sketched.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    # The smallest similar set has the fewest keys, and all it must share lie among this text's.
    least = (F.floor(F.floor(F.ceil(F.col("n") * PERCENT / 100) * (100 - PERCENT) / PERCENT) / EXTRA) + 1).cast("int")
    for _ in range(PRUNINGS):
        dense = shared.groupBy("content").agg(F.count("*").alias("keys")).join(texts, "content").where(F.col("keys") >= least)
        shared = shared.join(_small(dense.select("content")), "content")
        several = shared.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("key")
        shared = stored_table(spark, shared.join(several, "key"), "shared-keys")
    wanted = _small(shared.select("content").distinct().join(texts, "content").select("doc_id", "content"))

    def full(part: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        # Where an id repeats, only the text that was meant.
        own = np.array([_content(s) == c for s, c in zip(sets, part.column(2).to_pylist(), strict=True)], bool)
        part, sets = part.filter(pa.array(own)), list(itertools.compress(sets, own))
        sizes = pa.array([len(s) for s in sets], pa.int32())
        return pa.record_batch([part.column(2), sizes, _lists([_bits(s) for s in sets]), _lists([_fine_bits(s) for s in sets]), _lists(sets)],
                               ["content", "n", "bits", "fine", "shingles"])

    ddl = "content bigint, n int, bits array<bigint>, fine array<bigint>, shingles array<bigint>"
    sets = stored_table(spark, _sets(docs.select("doc_id", "text").join(wanted, "doc_id"), full, ddl, "content"), "sets")
    small = sets.select("content", "n", "bits")

    links, groups = None, None
    for turn, hubs in enumerate(HUBS):
        member = shared.withColumn("root", F.col("content")) if groups is None else _open(shared, groups)
        order = [F.xxhash64(F.lit(turn * 100 + i), "content") for i in range(hubs)]
        centres = member.groupBy("key").agg(F.array_distinct(F.array(*(
            F.struct(F.min_by("content", o).alias("hub"), F.min_by("root", o).alias("hub_root")) for o in order))).alias("hubs"))
        # Texts of one group need no further link.
        pairs = member.join(centres, "key").select("content", "root", F.inline("hubs")).where("hub_root <> root")
        pairs = pairs.select(F.least("hub", "content").alias("a"), F.greatest("hub", "content").alias("b")).distinct()
        pairs = (pairs.join(small.alias("x"), F.col("a") == F.col("x.content")).join(small.alias("y"), F.col("b") == F.col("y.content"))
                 .where(_near("x", "y")).select("a", "b"))
        found = _verified(pairs, sets)
        links = found if links is None else links.union(found)
        groups = stored_table(spark, connected_components(links), "groups")

    # All other pairs across the groups found, each at the first key that both texts have.  Linked texts share ``least`` keys or
    # more, so their first common one is never among the last ``least - 1`` of either.
    member = stored_table(spark, _open(shared, groups), "open-keys")
    each = member.groupBy("content").agg(F.first("root").alias("root"), F.array_sort(F.collect_set("key")).alias("keys")).join(small, "content")
    each = each.withColumn("keys", F.slice("keys", 1, F.greatest(F.size("keys") - least + 1, F.lit(0))))
    each = each.select("content", "root", "n", "bits", F.slice("keys", 1, FIRST_KEYS).alias("head"), F.explode("keys").alias("key"))
    rest = _meetings(each, member).mapInArrow(_candidates, "a bigint, b bigint").distinct()
    more = _verified(rest, sets)
    return stored_table(spark, connected_components(links.union(more)), "groups") if more.take(1) else groups


def _open(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the keys that texts of several groups share, with each text's group."""
    member = shared.join(groups, shared["content"] == groups["node"], "left").select("key", "content", F.coalesce("root", "content").alias("root"))
    split = member.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    return member.join(split, "key")


def near_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every document.

    Words are runs of characters between white space, A-Z as a-z; a set holds the distinct shingles of five
    words.  A text with fewer words is one shingle; one without words, or null, has none and no links.
    Documents link at a Jaccard similarity of 0.8 or more.  Repeated rows are each returned; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    sketched = stored_table(spark, contents(docs), "contents")
    groups = link_contents(docs, sketched)
    texts = sketched.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("least"))
    texts = texts.join(groups, texts["content"] == groups["node"], "left").select("content", "least", F.coalesce("root", "content").alias("root"))
    least = texts.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = stored_table(spark, texts.join(least, "root").select("content", "component_id"), "labels")
    return (sketched.select("doc_id", "n_shingles", "content").join(labels, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each linked group, the one with the smallest doc_id, with all its columns.

    Rows are told apart by id and text, so a row is not dropped for another one with its id.  Equal rows share their fate.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "doc_id", F.xxhash64("doc_id", "text").alias("id"))
    groups = near_groups(rows.select(F.col("id").alias("doc_id"), "text")).select(F.col("doc_id").alias("id"), F.col("component_id").alias("group")).distinct()
    members = stored_table(docs.sparkSession, rows.select("id", "doc_id").join(groups, "id"), "near-groups")
    keepers = members.groupBy("group").agg(F.min(F.struct("doc_id", "id")).alias("first"))
    dropped = members.join(keepers, "group").where("id <> first.id").select("id").distinct()
    return rows.join(dropped, "id", "left_anti").select("row.*")
