"""Quality rules for web text, built on how much of a text repeats itself.

Rolling hashes of several n-gram lengths find every run of words and every line
that stands earlier in the same text already, and the rules judge which share of
the text's characters lies inside these copies.  Length and symbol rules complete the
verdict.  All texts of an Arrow batch are measured together in numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.word_arrays import TextBlock, copied, repeated, text_blocks, word_windows

MIN_WORDS = 50
# Largest allowed percentage of words inside 3-word windows that occur twice.
MAX_REPEATED_WORDS = 50
# Largest allowed share of word characters inside copied n-grams, by n, and in
# copied lines.  The first occurrence is no copy.  The values are those of the
# MassiveText quality rules (Rae et al., 2021, table A1).
MAX_NGRAM_COVERAGE = {5: 0.15, 7: 0.13, 10: 0.10}
MAX_LINE_COVERAGE = 0.20
# Largest allowed number of markup symbols per word.
MAX_SYMBOLS_PER_WORD = 0.10

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = (", ".join(f"{name} BIGINT" for name in COUNTS) + ", base_failed BOOLEAN, kept BOOLEAN, line_coverage DOUBLE, "
          + ", ".join(f"coverage_{n} DOUBLE" for n in MAX_NGRAM_COVERAGE))


def _covered(flags: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Flags the words inside any flagged window of ``size`` words."""
    edge = np.zeros(n_words + 1, np.int32)
    at = np.flatnonzero(flags)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The figures of ``RESULT``, one array entry for each text of the block."""
    starts, ends = block.words()
    text = block.text_of(starts)
    first_word = np.searchsorted(starts, block.offsets)
    n_words = np.diff(first_word)
    letters = block.characters() & block.in_word
    chars = block.count(letters, starts, ends)
    salt = text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = block.hashes(starts, ends)

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[first_word[1:]] - total[first_word[:-1]]

    def words_in(found: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        windows = word_windows(hashes, size)
        last = text[size - 1:]
        whole = text[:len(windows)] == last
        flags = np.zeros(len(windows), bool)
        flags[whole] = found(windows[whole] ^ salt[:len(windows)][whole])
        return _covered(flags, size, len(starts))

    line_starts, line_ends, line_text = block.lines()
    line_chars = block.count(letters, line_starts, line_ends)
    full = line_chars > 0
    line_keys = block.hashes(line_starts[full], line_ends[full]) ^ (line_text[full].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    _, firsts = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_text[full], minlength=len(block))
    in_copied_lines = np.bincount(line_text[full], line_chars[full] * copied(line_keys), len(block))

    word_chars = per_text(chars)
    share = np.maximum(word_chars, 1)
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": n_lines - np.bincount(line_text[full][firsts], minlength=len(block)),
        "n_repeat_words": per_text(words_in(repeated, 3)),
        "line_coverage": in_copied_lines / share,
    }
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_WORDS * n_words)
    kept = ~out["base_failed"] & (out["line_coverage"] <= MAX_LINE_COVERAGE) & (out["n_symbols"] <= MAX_SYMBOLS_PER_WORD * n_words)
    for size, most in MAX_NGRAM_COVERAGE.items():
        out[f"coverage_{size}"] = per_text(chars * words_in(copied, size)) / share
        kept &= out[f"coverage_{size}"] <= most
    return out | {"kept": kept}


def repetition(text: str | Column) -> Column:
    """A struct (``RESULT``) with the repetition figures and the verdict ``kept`` of each whole text.

    Words are runs of anything but U+0020 and U+0009 to U+000D, compared
    exactly.  NULL and empty texts have no words, so they fail the length rule.
    """

    @F.arrow_udf(RESULT)
    def figures(column: pa.Array) -> pa.Array:
        parts = [measure(block) for _, block in text_blocks(column)]
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[name] for p in parts]) if parts else []) for name in names], names)

    return figures(text)
