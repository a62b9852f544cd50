"""Byte-pair encoding of many texts at once, one distinct word at a time.

A tokenizer whose pre-tokenizer cuts at white space gives a text the ids of its
words in order.  So each distinct word of a block is encoded once and its ids
are copied to wherever the word stands.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from linetally.llm.word_arrays import TextBlock

# Most words whose ids a worker process remembers from one block to the next.
MAX_REMEMBERED_WORDS = 2_000_000


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without its truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# An ASCII letter is never joined to these marks by a pre-tokenizer, so a word
# may be cut between them; "word," then shares the ids of "word".
CLOSING_MARKS = np.zeros(256, bool)
CLOSING_MARKS[list(b".,;:!?)")] = True
LETTERS = np.zeros(256, bool)
LETTERS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


class WordCoder:
    """Encodes blocks of texts with a tokenizer, which sees each distinct word once.

    Words are told apart by 64-bit hashes.  ``lexicon``, if given, knows the
    ids of frequent words (``linetally.llm.lexicon``); others are merged by the
    tokenizer.
    """

    def __init__(self, tokenizer, lexicon=None):
        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if ids("Two words,\nhere.)") != [i for part in ("Two", "words", ",", "here", ".)") for i in ids(part)]:
            raise ValueError("this tokenizer does not cut texts at white space and punctuation")
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the words seen, ascending
        self._slots = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to remembered words, and their places in ``_hashes``."""
        at = np.searchsorted(self._hashes, hashes)
        inside = at < len(self._hashes)
        inside[inside] = self._hashes[at[inside]] == hashes[inside]
        return inside, at

    def _word_ids(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct words start and end in ``_ids``; ``hashes`` ascend."""
        if len(self._hashes) > MAX_REMEMBERED_WORDS:
            self._forget()
        known, _ = self._known(hashes)
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            slots = len(self._ends) - 1 + np.arange(len(new))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum()))])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            place = np.searchsorted(self._hashes, hashes[new])
            self._hashes = np.insert(self._hashes, place, hashes[new])
            self._slots = np.insert(self._slots, place, slots)
        slots = self._slots[self._known(hashes)[1]]
        return self._ends[slots], self._ends[slots + 1]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and the offset of each text's first id (one more entry closes the last)."""
        starts, ends = block.words(cut=LETTERS[block.data[:-1]] & CLOSING_MARKS[block.data[1:]])
        distinct, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        first_start, first_end = starts[first], ends[first]
        frequent, rest = np.zeros(0, np.uint32), slice(None)
        low, high = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        if self.lexicon is not None:
            found, low, high = self.lexicon.find(block.data, first_start, first_end)
            frequent, rest = self.lexicon.ids, ~found
        low[rest], high[rest] = self._word_ids(block.data, distinct[rest], first_start[rest], first_end[rest])
        low[rest] += len(frequent)
        high[rest] += len(frequent)
        pool = np.concatenate([frequent, self._ids])

        size = (high - low)[which]
        before = np.concatenate([[0], np.cumsum(size)])
        # The k-th id of the result stands as far into the pool as into its word.
        ids = pool[np.arange(before[-1]) + np.repeat(low[which] - before[:-1], size)]
        return ids, before[np.searchsorted(starts, block.offsets)]
