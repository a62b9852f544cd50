"""How the tokens of two tokenizers lie on each other, text by text and over a corpus.

A byte-level BPE tokenizer and a sentencepiece model both cut the same bytes: a
space and the text.  Where a token of each ends at the same byte, the text falls
into groups, and the two tokens that end there are linked.

Neither tokenizer joins a word with the space after it, or a letter with a comma.
So texts are cut there, and each distinct piece between cuts is aligned once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from linetally.llm.word_arrays import TextBlock, text_blocks
from linetally.llm.word_coder import CLOSING_MARKS, LETTERS, load_tokenizer
from linetally.sources.storage import shared_work_dir

# Distinct pieces of text that a worker process remembers.
MAX_REMEMBERED = 300_000
# Rows worked on at once, which bounds the scratch arrays.
ROWS = 256
# Pieces given to a tokenizer at once.
AT_ONCE = 500
# The white space beyond ASCII, as numbers made of its bytes.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

ALIGNED = ["n_a", "n_b", "groups", "links"]


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Bytes with a visible Latin-1 character stand for themselves; the others
    follow from U+0100 in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All ``a_id << 32 | b_id`` whose tokens can end together, ascending.

    The shorter of two such tokens is the end of the longer one.  So there are
    never more than the tokens of both vocabularies have bytes.
    """
    found = []
    for one, other, shift, other_shift in ((a, b, 32, 0), (b, a, 0, 32)):
        ids = defaultdict(list)
        for i, token in enumerate(other):
            ids[token].append(i << other_shift)
        for i, token in enumerate(one):
            for start in range(len(token)):
                if (end := token[start:]) in ids:
                    found += [i << shift | j for j in ids[end]]
    return np.unique(np.array(found, np.int64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class _Tokens:
    """The tokens of consecutive pieces of text by one tokenizer."""

    def __init__(self, encode: Callable[[list[str]], list[tuple]], texts: list[str], skip: int, vocabulary: pa.LargeBinaryArray, block: TextBlock):
        """``encode`` gives ids and character spans of each text; its first ``skip`` tokens come before the piece."""
        parts = []
        for first in range(0, len(texts), AT_ONCE):  # in small parts, because each span is a Python object
            coded = encode(texts[first:first + AT_ONCE])
            counts = np.fromiter((len(ids) for ids, _ in coded), np.int64, len(coded)) - skip
            ids = np.fromiter(chain.from_iterable(ids[skip:] for ids, _ in coded), np.int64, int(counts.sum()))
            parts.append((counts, ids, np.fromiter(chain.from_iterable(chain.from_iterable(spans[skip:] for _, spans in coded)), np.int64, 2 * len(ids))))
        self.counts, self.ids, spans = map(np.concatenate, zip(*parts))
        spans = spans.reshape(-1, 2)
        self.piece = np.repeat(np.arange(len(texts)), self.counts)
        joined = vocabulary.take(pa.array(self.ids))
        at = np.frombuffer(joined.buffers()[1], np.int64)[:len(self.ids) + 1]
        self.data = np.frombuffer(joined.buffers()[2], np.uint8)[:at[-1]] if len(self.ids) else np.zeros(0, np.uint8)
        self.offsets = at[np.concatenate([[0], np.cumsum(self.counts)])]

        # The spans settle where a token ends, unless that is inside a character:
        # then the next token has the same character, or the span is empty.  There
        # the tokens' own bytes are counted.
        characters = np.append(np.flatnonzero(block.characters()), len(block.data))
        first = np.searchsorted(characters, block.offsets[:-1])[self.piece] - (skip > 0)
        last = np.append(self.piece[1:] != self.piece[:-1], True) if len(self.ids) else np.zeros(0, bool)
        inside = (spans[:, 0] == spans[:, 1]) | ~last & (np.append(spans[1:, 0], 0) < spans[:, 1])
        counted = block.offsets[:-1][self.piece] + at[1:] - self.offsets[:-1][self.piece]
        self.ends = np.where(inside, counted, characters[np.minimum(first + spans[:, 1], len(characters) - 1)])


class Aligner:
    """Aligns texts by two tokenizers and remembers the pieces it has seen."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = load_tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        a_bytes = [bytes(alphabet[c] for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if self.b.encode("\n", return_type=str) != ["▁", "<0x0A>"] or any(re.search(r"[^▁][▁ \t\n\v\f]|[A-Za-z][.,:;!?)]", piece) for piece in pieces):
            raise ValueError("this sentencepiece model has tokens that go on after a word")
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.possible = possible_links(a_bytes, b_bytes)
        self.size = max(len(a_bytes), len(b_bytes))
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # by ascending hash
        self._counts = np.zeros((0, 3), np.int64)  # tokens of each, and whether the bytes are not kept
        self._text, self._text_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self._links, self._link_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _code_a(self, texts: list[str]) -> list[tuple]:
        return [(e.ids, e.offsets) for e in self.a.encode_batch(texts, add_special_tokens=False)]

    def _code_b(self, texts: list[str]) -> list[tuple]:
        # A line feed keeps the space that this tokenizer adds apart from the text.
        return [(e["ids"], e["offsets"]) for e in self.b.encode([f"\n{t}" for t in texts], return_type="offset_mapping", num_threads=1)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Align new pieces and add them to what is remembered."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        block = TextBlock(np.frombuffer(b"".join(pieces), np.uint8), offsets)
        a = _Tokens(self._code_a, texts, 0, self.a_bytes, block)
        b = _Tokens(self._code_b, texts, 2, self.b_bytes, block)
        lost = np.zeros(len(pieces), bool)
        for tokens in (a, b):
            if not np.array_equal(tokens.data, block.data):
                lost |= [tokens.data[i:j].tobytes() != p for i, j, p in zip(tokens.offsets, tokens.offsets[1:], pieces)]

        # Groups end where both have a token's end.  A lost piece gets none.
        ends = np.intersect1d(a.ends[~lost[a.piece]], b.ends[~lost[b.piece]], assume_unique=True)
        links = self.possible[:0]
        order, names, piece = [], [], []
        for tokens, kind in ((a, 0), (b, 1)):
            group = np.searchsorted(ends, tokens.ends)
            closes = np.isin(tokens.ends, ends, assume_unique=False) & ~lost[tokens.piece]
            links = (links if kind else 0) + (tokens.ids[closes] << (0 if kind else 32))
            kept = ~lost[tokens.piece]
            order.append((2 * group + kind)[kept])
            names.append((tokens.ids + np.where(closes, 1 + kind, 0) * self.size)[kept])
            piece.append(tokens.piece[kept])
        by_group = np.argsort(np.concatenate(order), kind="stable")
        written = self.names.take(pa.array(np.concatenate(names)[by_group]))
        at = np.frombuffer(written.buffers()[1], np.int64)[:len(by_group) + 1] if len(by_group) else np.zeros(1, np.int64)
        text = np.frombuffer(written.buffers()[2], np.uint8)[:at[-1]] if len(by_group) else np.zeros(0, np.uint8)
        upto = np.cumsum(np.bincount(np.concatenate(piece), minlength=len(pieces)))
        self._text_ends = np.concatenate([self._text_ends, self._text_ends[-1] + at[upto]])
        self._text = np.concatenate([self._text, text])
        self._links = np.concatenate([self._links, np.searchsorted(self.possible, links).astype(np.int32)])
        self._link_ends = np.concatenate([self._link_ends, self._link_ends[-1] + np.searchsorted(ends, offsets[1:], "right")])
        self._counts = np.concatenate([self._counts, np.stack([a.counts, b.counts, lost], 1)])

    def _places(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What is remembered of each piece, which is learned first if it is new."""
        distinct, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > MAX_REMEMBERED:
            self._forget()
        place = np.searchsorted(self._hashes, distinct)
        known = place < len(self._hashes)
        known[known] = self._hashes[place[known]] == distinct[known]
        new = np.flatnonzero(~known)
        slots = np.empty(len(distinct), np.int64)
        slots[known] = self._slots[place[known]]
        if len(new):
            raw = block.data.tobytes()
            slots[new] = len(self._counts) + np.arange(len(new))
            self._learn([raw[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self._hashes, self._slots = np.insert(self._hashes, place[new], distinct[new]), np.insert(self._slots, place[new], slots[new])
        return slots[which]

    def align(self, block: TextBlock) -> list[pa.Array]:
        """The ``ALIGNED`` columns of texts that start with the added space; one that is only this space has no tokens."""
        data = block.data
        cut = np.zeros(len(data), bool)
        # Some tokens end with a carriage return, so there is no cut before one.
        cut[1:] = block.in_word[:-1] & ~block.in_word[1:] & (data[1:] != 13) | LETTERS[data[:-1]] & CLOSING_MARKS[data[1:]]
        starts = np.flatnonzero(cut)
        # Nor is there one within a run of white space that goes beyond ASCII.
        last = [data[np.maximum(starts - i, 0)].astype(np.int64) for i in (1, 2, 3)]
        cut[starts[np.isin(last[0] | last[1] << 8, WIDE_SPACES) | np.isin(last[0] | last[1] << 8 | last[2] << 16, WIDE_SPACES)]] = False
        cut[block.offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        slots = self._places(block, starts, np.append(starts[1:], len(data)))
        upto = np.searchsorted(starts, block.offsets)  # the pieces of each text

        totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self._counts[slots], 0)])[upto]
        totals = totals[1:] - totals[:-1]
        kept = (totals[:, 2] == 0) & (np.diff(block.offsets) > 1)
        slots, per_text = slots[np.repeat(kept, np.diff(upto))], np.where(kept, np.diff(upto), 0)
        upto = np.concatenate([[0], np.cumsum(per_text)])

        pool = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self._counts), [None, pa.py_buffer(self._text_ends), pa.py_buffer(self._text)])
        joined = pool.take(pa.array(slots))
        at = np.frombuffer(joined.buffers()[1], np.int64)[:len(slots) + 1] if len(slots) else np.zeros(1, np.int64)
        groups = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(at[upto]), joined.buffers()[2] if len(slots) else pa.py_buffer(b""))
        sizes = np.diff(self._link_ends)[slots]
        links = self._links[_ranges(self._link_ends[slots], sizes)]
        link_offsets = np.concatenate([[0], np.cumsum(sizes)])[upto]
        return [
            pa.array(np.where(kept, totals[:, 0], 0)), pa.array(np.where(kept, totals[:, 1], 0)),
            pc.utf8_rtrim(groups, ";").cast(pa.string()), pa.ListArray.from_arrays(pa.array(link_offsets, pa.int32()), pa.array(links)),
        ]


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align_tokens(documents: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with the alignment of a space and each whole text.

    * ``n_a``, ``n_b``: tokens of the byte-level BPE tokenizer ``a_path`` and the
      sentencepiece model ``b_path``, without special tokens, whose strings in a
      text are plain text;
    * ``groups``: their ids between common ends, like ``a1,a2|b1;a3|b2,b3``;
    * ``links``: for each group, the place of its last two tokens in ``possible_links``.

    Texts that are NULL, empty or not kept byte for byte by a tokenizer have no
    tokens: 0, 0, an empty string and an empty list.  Columns of these names are replaced.
    """
    others = [c for c in documents.columns if c != text and c not in ALIGNED]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                # The rows come as the text and all others, so names cannot clash.
                part = batch.slice(first, ROWS)
                texts = pc.binary_join_element_wise("", part.column(0).cast(pa.string()).fill_null(""), " ")
                for row, block in text_blocks(texts):
                    yield pa.RecordBatch.from_arrays([*(c.slice(row, len(block)) for c in part.columns[1:]), *aligner.align(block)], [*others, *ALIGNED])

    schema = StructType([*(documents.schema[c] for c in others), StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("groups", StringType()), StructField("links", ArrayType(IntegerType()))])
    return documents.select(F.col(f"`{text}`"), *(F.col(f"`{c}`") for c in others)).mapInArrow(aligned, schema)


def with_link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """A stored result of ``align_tokens`` with how common its links are in all of it.

    A link counts as often as its two ids are linked anywhere.  Adds ``count_sum``,
    the sum over a text's links, and ``n_best``, how many of them are the most
    common ones of their second id, ties included.

    The table of counts has at most as many rows as the two vocabularies have bytes
    (some 500,000), whatever the corpus, so every task gets it whole.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    possible = _aligner(a_path, b_path).possible
    counts = np.zeros(len(possible), np.int64)
    counts[counted["link"].to_numpy()] = counted["count"].to_numpy()
    b_ids = possible & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max()) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    best = counts == most[b_ids]

    @F.arrow_udf("n_best BIGINT, count_sum BIGINT")
    def strength(links: pa.Array) -> pa.Array:
        at, flat = links.offsets.to_numpy(), links.values.to_numpy()
        sums = np.zeros((2, len(links)), np.int64)
        for first in range(0, len(links), ROWS):
            own = at[first:first + ROWS + 1]
            for total, values in zip(sums, (best, counts)):
                running = np.concatenate([[0], np.cumsum(values[flat[own[0]:own[-1]]], dtype=np.int64)])
                total[first:first + ROWS] = np.diff(running[own - own[0]])
        return pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_best", "count_sum"])

    return aligned.drop("n_best", "count_sum").withColumn("_strength", strength("links")).select("*", "_strength.*").drop("_strength")
