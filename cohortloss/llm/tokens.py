"""Token ids of whole texts, each distinct word encoded once per worker.

The tokenizer drops white space before it merges pieces, so the ids of a text are those of its
blank-separated runs in order.  A run of Latin letters with ASCII punctuation behind it falls into
these two pieces, whatever its neighbours are; any other run is given to the tokenizer as it is.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces a worker remembers, about 200 bytes each; after that it starts afresh.
KEPT_PIECES = 200_000
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-&(-/:-@\[-`{-~]"  # marks: all ASCII punctuation but the apostrophe
_PLAIN = f"^(?P<word>{_LETTERS}*)(?P<marks>{_MARKS}*)$"


class RunEncoder:
    """Encodes Arrow arrays of texts with the `tokenizers` file at ``path``, special tokens not added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab = self.whole.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.sentence_ends = np.array([vocab[t] for t in (".</w>", "!</w>", "?</w>") if t in vocab], np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.known = {"": 0}  # piece: its place in self.start
        self.pool, self.start = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, plain: list[str], other: list[str]) -> None:
        """Encode new pieces; plain ones consist of letters or of marks alone."""
        ids, ends = [self.pool], [self.start]
        held = len(self.pool)
        for i in range(0, len(plain), 4000):
            part = plain[i:i + 4000]
            got = np.array(self.words.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ids.append(got)
            ends.append(np.flatnonzero(self.ends[got]) + 1 + held)
            held += len(got)
        for i in range(0, len(other), 4000):
            got = [e.ids for e in self.whole.encode_batch_fast(other[i:i + 4000], add_special_tokens=False)]
            ids.append(np.array([x for one in got for x in one], np.uint32))
            ends.append(np.cumsum([len(one) for one in got]) + held)
            held += len(ids[-1])
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(plain) + len(other)), strict=True))
        self.pool, self.start = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (one more entry than texts)."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        runs = lists.flatten().dictionary_encode()
        split = pc.extract_regex(runs.dictionary, _PLAIN)
        odd = split.is_null()
        word = pc.if_else(odd, runs.dictionary, pc.utf8_lower(split.field("word")))
        pieces = pa.concat_arrays([word, pc.if_else(odd, "", split.field("marks"))]).dictionary_encode()
        names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_PIECES:
            self._forget()
        known = self.known
        new = np.array([x not in known for x in names], bool)
        if new.any():
            strange = np.zeros(len(names), bool)
            strange[pieces.indices.to_numpy()[:len(odd)][odd.to_numpy(zero_copy_only=False)]] = True
            self._learn([names[i] for i in np.flatnonzero(new & ~strange)], [names[i] for i in np.flatnonzero(new & strange)])
        place = np.fromiter(map(known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]
        both = np.empty((len(runs), 2), np.int64)  # each run's word, then its marks
        at = runs.indices.to_numpy()
        both[:, 0], both[:, 1] = place[:len(odd)][at], place[len(odd):][at]
        first = self.start[both.ravel()]
        each = self.start[both.ravel() + 1] - first
        before = np.concatenate([[0], np.cumsum(each)])
        ids = self.pool[np.repeat(first - before[:-1], each) + np.arange(before[-1])]
        offsets = lists.offsets.to_numpy()
        return ids, before[2 * (offsets - offsets[0])]
