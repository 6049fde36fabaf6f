"""Vectorised word and shingle hashes over whole batches of texts.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return; A-Z count as a-z.  These separators are single bytes in UTF-8, so words are found in the
encoded bytes of a whole batch at once, without a Python call per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240607)
#: One random odd 64-bit value per byte; upper-case ASCII letters share the value of the lower-case one.
_BYTE = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INV = np.uint64(pow(int(_P), -1, 2**64))
_BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts in them (one more entry than texts)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    if not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the first word of each text (one more entry)."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    own = at[:-1][at[:-1] < len(data)]
    first[own] = inside[own]  # a text's first word never joins the text before it
    start = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    end = np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    longest = max(_BLOCK, int((end - start).max(initial=0)))
    powers, inverse = _powers(_P, longest), _powers(_P_INV, longest)
    done = 0
    while done < len(start):  # blocks of whole words, so that the tables of powers stay small
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + _BLOCK, "right")))
        size = int(end[upto - 1] - base)
        run = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[base:base + size]] * powers[:size], out=run[1:])
        s, e = start[done:upto] - base, end[done:upto] - base
        hashes[done:upto] = (run[e] - run[s]) * inverse[s] + (e - s).astype(np.uint64)
        done = upto
    return mix(hashes), np.searchsorted(start, at).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles of `width` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, at = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    factor = _powers(_P, width + 1)
    for i in range(width):
        rolled += words[i:i + len(rolled)] * factor[i]
    rolled = mix(rolled)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            with np.errstate(over="ignore"):
                out.append(mix(np.sum(words[a:b] * factor[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
