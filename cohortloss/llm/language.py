"""Language identification by cross-parsing entropy.

A suffix automaton holds labelled text of one language and accepts exactly its substrings.  A new text is
parsed from left to right into the longest phrases that the automaton knows; the better the language
fits, the longer the phrases.  The language that needs the fewest phrases per character wins.

Phrases end at word ends.  A word's phrase count then depends on the word alone, so a worker counts it
once, and the whole of every text can be parsed.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloss.llm.batches import kept, slices

UNKNOWN = "und"
#: The labelled sample per language: rows, and characters of each.
ROWS, CHARS = 160, 600
KEPT_WORDS = 500_000
#: Text judged at a time; counting its words takes about 30 times as much memory meanwhile.
JUDGED_BYTES = 1 << 20
#: Parts of a language among which the search for its sample is spread.
SHARES = 256


class SuffixAutomaton:
    """The smallest automaton that accepts the substrings of a text.

    Most states have a single transition, so the first of each state stands in flat arrays and only further ones in dictionaries.
    """

    def __init__(self, text: str):
        steps = self._build(text)
        self.start = steps[0]
        self.chars = "".join(next(iter(s), "\0") for s in steps)
        self.to = array("i", (next(iter(s.values()), -1) for s in steps))
        self.more = {i: s for i, s in enumerate(steps) if len(s) > 1}

    @staticmethod
    def _build(text: str) -> list[dict[str, int]]:
        """Transitions per state."""
        steps: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for ch in text:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at != -1 and ch not in steps[at]:
                steps[at][ch] = new
                at = link[at]
            if at != -1:
                old = steps[at][ch]
                if length[old] == length[at] + 1:
                    link[new] = old
                else:
                    copy = len(steps)
                    steps.append(steps[old].copy())
                    length.append(length[at] + 1)
                    link.append(link[old])
                    link[old] = link[new] = copy
                    while at != -1 and steps[at].get(ch) == old:
                        steps[at][ch] = copy
                        at = link[at]
            last = new
        return steps

    def phrases(self, text: str) -> int:
        """How many longest-match phrases cover a text; an unknown character is a phrase of its own."""
        count, state, chars, to, more = 0, 0, self.chars, self.to, self.more
        for ch in text:
            if chars[state] == ch and ch != "\0":
                state = to[state]
                continue
            after = more[state].get(ch) if state in more else None
            if after is None:
                count += 1
                after = self.start.get(ch, 0)
            state = after
        return count + 1


def training_sample(docs: DataFrame, rows: int = ROWS, chars: int = CHARS) -> dict[str, str]:
    """Bounded labelled text per language: the first ``chars`` characters of ``rows`` documents, no two of them equal.

    Documents are taken in the order of a hash of their id.  Rows without text or label are passed over.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = (usable.select("lang", "doc_id", F.substring("text", 1, chars).alias("part"))
              .groupBy("lang", "part").agg(F.min(F.xxhash64("doc_id")).alias("at")))
    # The first of each share of a language, then the first of these: no task sees all of a language.
    for key in (["lang", F.pmod("at", F.lit(SHARES))], ["lang"]):
        picked = picked.withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy("at", "part"))).where(F.col("n") <= rows)
    out: dict[str, list[str]] = {}
    for r in sorted(picked.collect(), key=lambda r: (r.lang, r.n)):
        out.setdefault(r.lang, []).append(r.part)
    return {lang: " ".join(parts) for lang, parts in out.items()}


def _words(text: str) -> str:
    """Letters in lower case, words set apart by single spaces."""
    return " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "


class Parser:
    """Counts phrases of words under every learned language."""

    def __init__(self, sample: dict[str, str]):
        self.langs = sorted(sample)
        # Phrases never cross a blank, so a word that comes again adds nothing.
        self.automata = [SuffixAutomaton(f" {' '.join(dict.fromkeys(_words(sample[lang]).split()))} ") for lang in self.langs]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, len(self.langs) + 1), np.int32)

    def _count(self, run: str) -> list[int]:
        """Letters of a blank-separated run, then its phrases in each language."""
        words = [f" {w} " for w in _words(run).split()]
        return [sum(map(len, words)) - 2 * len(words), *(sum(map(a.phrases, words)) for a in self.automata)]

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Per text its letters, then its phrases in each language."""
        lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        runs = lists.flatten().dictionary_encode()
        names = pc.utf8_trim(runs.dictionary, ".,;:!?()[]\"'-").to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = list(dict.fromkeys(x for x in names if x not in self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.counts = np.concatenate([self.counts, np.array([self._count(x) for x in new], np.int32)])
        place = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        each = self.counts[place[runs.indices.to_numpy()]]
        at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sums = np.zeros((len(each) + 1, each.shape[1]), np.int64)
        np.cumsum(each, axis=0, out=sums[1:])
        return sums[at[1:]] - sums[at[:-1]]

    def judge(self, texts: pa.Array) -> pa.RecordBatch:
        totals = self.totals(texts)
        if not self.langs:
            return pa.record_batch([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang_pred", "score"])
        phrases = totals[:, 1:].astype(float)
        best = phrases.argmin(axis=1)  # ties: the first language by name
        ranked = np.sort(phrases, axis=1)
        second = ranked[:, 1] if len(self.langs) > 1 else np.full(len(texts), np.inf)
        lettered = totals[:, 0] > 0
        score = np.where(lettered, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
        return pa.record_batch([pa.array(np.where(lettered, np.array(self.langs, object)[best], UNKNOWN), pa.string()),
                                pa.array(score)], ["lang_pred", "score"])


def identify(docs: DataFrame, sample: dict[str, str]) -> DataFrame:
    """``docs`` with lang_pred and score, judged by text alone.

    lang_pred is a language of the sample, or `und` where the text is null or has no letter, or the
    sample is empty.  score, from 0 to 1, is the share of phrases saved against the second-best language.
    Columns of these names are replaced; repeated rows and all other columns are kept.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    key = "parser:" + hashlib.sha256(repr(sorted(sample.items())).encode()).hexdigest()
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = kept(key, lambda: Parser(sample))
        for batch in batches:
            for part in slices(batch, at, JUDGED_BYTES):
                judged = parser.judge(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, *judged.columns], [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out(fold: int = 2, folds: int = 4) -> F.Column:
    """Whether a document belongs to the fold that is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
