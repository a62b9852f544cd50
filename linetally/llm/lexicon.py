"""A minimal acyclic transducer from frequent words to their token ids.

Words with the same ending share its states, and each transition carries how
many words sort before the path it opens.  The sum along a word's path is the
word's number, which points to its ids.  The transitions lie in flat arrays, so
a file of them can be memory-mapped by every worker process of a machine, and
all words of a block are looked up together, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from linetally.llm.files import load_array


def build(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    """Compile distinct words, in ascending byte order, into the arrays of a ``Lexicon``."""
    register: dict[tuple, int] = {}  # what a finished state accepts, to the state
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # the open states along the last word: final, transitions

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, moves = path.pop()
            key = (final, tuple(moves))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], register[key])

    last = b""
    for number, word in enumerate(words):
        if number and word <= last:
            raise ValueError("words must be distinct and in ascending byte order")
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))

    below = []  # how many words each state accepts; a state comes after those it leads to
    keys, targets, skipped = [], [], []
    for state, (final, moves) in enumerate(states):
        count = int(final)
        for byte, target in moves:
            keys.append(state << 8 | byte)
            targets.append(target)
            skipped.append(count)
            count += below[target]
        below.append(count)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return {
        "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int32), "skipped": np.array(skipped, np.int32),
        "final": np.array([final for final, _ in states]), "offsets": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
        "ids": np.fromiter((i for word in ids for i in word), np.uint32, int(sizes.sum())),
    }


class Lexicon:
    """Looks words up in a compiled transducer."""

    def __init__(self, keys, targets, skipped, final, offsets, ids):
        self.keys, self.targets, self.skipped, self.final, self.offsets, self.ids = keys, targets, skipped, final, offsets, ids

    @classmethod
    def open(cls, uri: str) -> "Lexicon":
        """The transducer whose arrays were saved below ``uri``."""
        return cls(*(load_array(uri, name) for name in ("keys", "targets", "skipped", "final", "offsets", "ids")))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each byte range of ``data``: is it a known word, and where its ids start and end in ``ids``."""
        state = np.full(len(starts), len(self.final) - 1, np.int64)
        number = np.zeros(len(starts), np.int64)
        found = np.zeros(len(starts), bool)
        live, depth = np.arange(len(starts)), 0
        while len(live):
            over = starts[live] + depth == ends[live]
            found[live[over]] = self.final[state[live[over]]]
            live = live[~over]
            if not len(self.keys):
                break
            wanted = state[live] << 8 | data[starts[live] + depth]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            live, at = live[known], at[known]
            number[live] += self.skipped[at]
            state[live] = self.targets[at]
            depth += 1
        number[~found] = 0
        return found, np.where(found, self.offsets[number], 0), np.where(found, self.offsets[np.minimum(number + 1, len(self.offsets) - 1)], 0)
