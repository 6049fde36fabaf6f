"""URL filtering with a sorted digest array.

Every rule, a host with a path prefix, and every listed URL is one key.  The keys' 64-bit xxhash values lie sorted in a
file that each executor memory-maps, so its workers share one copy.  A URL asks for all keys that could cover
it: each parent domain of its host with each stored length of path.  A vectorised binary search finds the digests,
and the stored strings confirm them, so a collision can't decide anything.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.llm.batches import kept

ALLOW, BLOCK = "allow", "block"


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path; both empty without `://`."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {i: i + 32 for i in range(65, 91)}


def _key(host: str, path: str) -> bytes:
    return f"{host}{path}".encode("utf-8", "surrogatepass")


PARTS = ("digest", "start", "text", "verdict", "lengths")


class DigestArray:
    """Sorted digests with the strings and verdicts behind them, read through memory maps of a file each."""

    def __init__(self, files: dict[str, str]):
        stored = {name: np.load(path, mmap_mode="r") for name, path in files.items()}
        self.digest, self.start, self.text, self.verdict = (stored[k] for k in ("digest", "start", "text", "verdict"))
        self.lengths = stored["lengths"].tolist()

    @staticmethod
    def arrays(rules: list[tuple[str, str, str]]) -> dict[str, np.ndarray]:
        """What the files hold for (host, path, verdict) rules, by PARTS."""
        keys = sorted((xxhash.xxh64_intdigest(_key(host, part)), _key(host, part), verdict == BLOCK) for host, part, verdict in rules)
        return {"digest": np.array([k[0] for k in keys], np.uint64), "start": np.cumsum([0, *(len(k[1]) for k in keys)]),
                "text": np.frombuffer(b"".join(k[1] for k in keys), np.uint8), "verdict": np.array([k[2] for k in keys], bool),
                "lengths": np.array(sorted({len(part) for _, part, _ in rules}), np.int64)}

    def probes(self, host: str, path: str) -> list[bytes]:
        """Keys that would cover a URL, the longest first."""
        labels = host.split(".")
        keys = [_key(".".join(labels[i:]), path[:n]) for i in range(len(labels)) for n in self.lengths if n <= len(path)]
        return sorted(keys, key=len, reverse=True)

    def judge(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest rule that covers each (host, path), and its verdict."""
        probes = [self.probes(*u) for u in urls]
        flat = [p for ps in probes for p in ps]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        at = np.searchsorted(self.digest, digests)
        hit = at < len(self.digest)
        hit[hit] = self.digest[at[hit]] == digests[hit]
        found, first = [], 0
        hits, places = hit.tolist(), at.tolist()
        for ps in probes:
            rule = (None, None)
            for i in (i for i in range(first, first + len(ps)) if hits[i]):
                k = places[i]
                while k < len(self.digest) and self.digest[k] == digests[i]:  # keys with equal digests lie together
                    if self.text[self.start[k]:self.start[k + 1]].tobytes() == flat[i]:
                        rule = (flat[i].decode("utf-8", "surrogatepass"), BLOCK if self.verdict[k] else ALLOW)
                        break
                    k += 1
                if rule[0]:
                    break
            found.append(rule)
            first += len(ps)
        return found


def share_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> str:
    """Hand the files of a digest array to every executor; returns the start of their names."""
    folder, mark = tempfile.mkdtemp(prefix="url-rules-"), f"url-rules-{uuid.uuid4().hex[:12]}"
    for name, values in DigestArray.arrays(rules).items():
        path = os.path.join(folder, f"{mark}-{name}.npy")
        np.save(path, values)
        spark.sparkContext.addFile(path)
    return mark


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule and verdict for every row.

    ``rules`` are (host, path prefix, verdict).  A rule covers its host and all subdomains where the path starts with its
    own; the longest wins.  A URL that none covers gets a null rule and the ``default`` verdict.  A null URL,
    or one without `://`, has an empty host and path.  Repeated rows are each judged; an empty table gives an
    empty result.
    """
    name = share_rules(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = kept(f"rules:{name}", lambda: DigestArray({part: SparkFiles.get(f"{name}-{part}.npy") for part in PARTS}))
        for batch in batches:
            urls = [split_url(u) for u in batch.column(1).to_pylist()]
            found = stored.judge(urls)
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.string()) for c in (
                [u[0] for u in urls], [u[1] for u in urls], [r for r, _ in found], [v or default for _, v in found]))],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string")).mapInArrow(
        run, "page_id bigint, host string, path string, rule string, verdict string")
