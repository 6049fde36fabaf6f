"""Document fingerprints by spot signatures.

A signature is a short chain of content words that follows a common word.  Common words spread evenly over prose
and are rare in menus, tables and code, so the set of a text's signatures stands for its prose.  Two sets can only be as
similar as their lengths are, so a pair whose lengths are too far apart is settled without a look at its members.
Sets can also be partitioned by length, so that a search only has to compare neighbouring partitions.

Everything here is a Spark expression: a text is never handed to Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish that start a chain and are skipped inside it.
ANCHORS = ("a an and are as at be by for from had has he in is it not of on or that the this to was were which with "
           "au aux avec ce dans des du elle en est et il la le les ne par pas pour que qui sur un une "
           "als auf aus das dem den der des die ein eine er für im ist mit nicht sich sie und von war zu "
           "al como con de del el era es las lo los más no para por se su sus una y").split()
#: One in so many other words starts a chain too, chosen by hash, so that lists and tables have signatures as well.
SPREAD = 4
#: Content words per chain.
CHAIN = 2
#: Similarity below which the exact value is of no interest; it bounds how far apart two lengths may be.
FLOOR = 0.05

_MARK = "~"
#: The anchors as a pattern, those with the same first letter together, so that most words fail at once.
_ANCHOR = "|".join(f"{first}(?:{'|'.join(sorted({w[1:] for w in ANCHORS if w[0] == first}))})" for first in sorted({w[0] for w in ANCHORS}))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text as 32-bit numbers.

    A text in which no chain starts has one signature, of the whole text.  An empty or null text has none.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Each common word becomes a mark on the content word behind it.
    marked = F.split(F.trim(F.regexp_replace(words, f"(?<= )(?:{_ANCHOR}) ", _MARK)), " ")

    def chain(words: Column) -> Column:
        def signature(word: Column, i: Column) -> Column:
            links = [F.ltrim(F.coalesce(F.get(words, i + k), F.lit("")), F.lit(_MARK)) for k in range(CHAIN)]
            starts = word.startswith(_MARK) | (F.pmod(F.crc32(word), F.lit(SPREAD)) == 0)
            return F.when(starts & (links[0] != ""), F.xxhash64(*links).bitwiseAND(0xFFFFFFFF))

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, signature))))

    whole = F.array(F.xxhash64(text).bitwiseAND(0xFFFFFFFF))
    found = _once(_once(marked, chain), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<bigint>")).otherwise(found)


def fingerprint(signatures: Column) -> Column:
    """Signatures as text: eight hexadecimal digits each, joined by commas."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), ",")


def length_partition(signatures: Column, floor: float = FLOOR) -> Column:
    """Sets whose partitions are two or more apart can't reach the ``floor``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / -math.log(floor)).cast("int")


def likeness(one: Column, other: Column, floor: float = FLOOR) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths rule out ``floor``, 1 for two empty sets."""
    a, b = F.size(one), F.size(other)
    both = F.size(F.array_intersect(one, other))
    return (F.when((a == 0) & (b == 0), 1.0).when(F.least(a, b) < floor * F.greatest(a, b), 0.0)
            .otherwise(both / (a + b - both)))
