"""Words, lines and their rolling hashes for many texts at once, in numpy.

A column of texts is read as one run of UTF-8 bytes.  Separators (U+0020 and
U+0009 to U+000D) and line feeds are single bytes in UTF-8 and never part of
another character, so words and lines can be cut without decoding the text.

The hash of any byte range is a difference of two prefix sums of
``value[byte] * BASE ** position`` modulo 2**64, shifted back to position 0.
It costs one pass over the bytes, whatever ranges are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in blocks of about this many bytes, because each byte
# takes some 40 bytes of scratch arrays.  A longer text is a block of its own.
BLOCK_BYTES = 2 << 20

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, "TextBlock"]]:
    """Cut a column of strings into blocks of whole texts; each comes with its first row's number.

    A NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, TextBlock(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class TextBlock:
    """The bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.in_word = ~SEPARATORS[data]
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, in order; a word never crosses two texts.

        ``cut`` flags bytes after which a word also ends, if it goes on.
        """
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        starts = self.in_word.copy()
        starts[1:] &= ~self.in_word[:-1]
        starts[inner] = self.in_word[inner]
        ends = self.in_word.copy()
        ends[:-1] &= ~self.in_word[1:]
        ends[inner - 1] = self.in_word[inner - 1]
        if cut is not None:
            ends[:-1] |= cut
            starts[1:] |= cut
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every line and the text it is in; an empty text has one empty line."""
        feeds = np.flatnonzero(self.data == 10)
        text = np.concatenate([np.arange(len(self)), self.text_of(feeds)])
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        order = np.lexsort((starts, text))
        ends = np.concatenate([self.offsets[1:], feeds])
        return starts[order], ends[np.lexsort((ends, text))], text[order]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, flags: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """How many bytes are flagged in each text, or in each given range."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:] if ends is None else ends] - total[self.offsets[:-1] if starts is None else starts]

    def characters(self) -> np.ndarray:
        """Flags the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; ``fold_case`` reads A to Z as a to z."""
        if fold_case not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            values = (_FOLDED if fold_case else _VALUES)[self.data]
            np.cumsum(np.multiply(values, _power_table(_BASE, len(self.data))[:len(self.data)], out=values), out=sums[1:])
            self._sums[fold_case] = sums
        sums = self._sums[fold_case]
        return mixed((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(self.data) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(word_hashes) - size + 1)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + word_hashes[k:k + n]
    return mixed(h)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags every key that occurs twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    flags = np.zeros(len(keys), bool)
    if len(twice):
        # Most keys are ruled out by their low bits, so few need the search.
        maybe = np.zeros(1 << 16, bool)
        maybe[twice & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(maybe[keys & np.uint64(0xFFFF)])
        flags[at] = twice[np.minimum(np.searchsorted(twice, keys[at]), len(twice) - 1)] == keys[at]
    return flags


def copied(keys: np.ndarray) -> np.ndarray:
    """Flags every key that an earlier place has already."""
    flags = repeated(keys)
    at = np.flatnonzero(flags)
    flags[at[np.unique(keys[at], return_index=True)[1]]] = False
    return flags
