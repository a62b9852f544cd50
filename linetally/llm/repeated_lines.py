"""Lines that several documents share, kept only in the first of them.

A first pass marks the hashes of all lines in two Bloom filters: one for lines
seen once, one for lines seen again.  Only lines that the second filter holds
can be repeats.  These few are shuffled, compared as text, and lose all copies
but those of the smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.word_arrays import TextBlock, text_blocks
from linetally.sources.storage import shared_work_dir

# Lines whose key has fewer code points are never dropped.
MIN_KEY_CHARS = 10
# Filter bits for each document, and the most bits of a filter.  Each worker
# holds one filter, of 64 MB at most.  A fuller filter suspects more lines; it
# never misses a repeat.
BITS_PER_DOCUMENT = 512
MAX_FILTER_BITS = 1 << 29
SLICE_BITS = 1 << 19
HASHES = 3

KEPT = "text STRING, n_lines BIGINT, n_dropped BIGINT"


def line_keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line's key, the text it is in, and the key's hash.

    A key is the line without separators at its ends, A to Z read as a to z.
    Lines with a key that is too short are left out.
    """
    starts, ends, text = block.lines()
    word_starts, word_ends = block.words()
    full = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, text = starts[full], ends[full], text[full]
    starts = word_starts[np.searchsorted(word_starts, starts)]
    ends = word_ends[np.searchsorted(word_ends, ends, "right") - 1]
    long = block.count(block.characters(), starts, ends) >= MIN_KEY_CHARS
    starts, ends, text = starts[long], ends[long], text[long]
    return starts, ends, text, block.hashes(starts, ends, fold_case=True)


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each hash, one row for each of ``HASHES``."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + step * np.uint64(k)) % np.uint64(bits) for k in range(HASHES)])


def lines_seen_again(documents: DataFrame, bits: int, text: str = "text") -> np.ndarray:
    """The Bloom filter of lines that two documents or more hold, as packed bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                _, _, inside, hashes = line_keys(block)
                # A document counts once for each of its lines.
                once = np.unique(np.stack([hashes, inside.astype(np.uint64)]), axis=1)[0] if len(hashes) else hashes
                slots, marks = np.unique(_slots(once, bits), return_counts=True)
                slots = slots.astype(np.int64) << 1 | (marks > 1)
                cuts = np.flatnonzero(np.diff(slots // (2 * SLICE_BITS), prepend=-1))
                if len(cuts):
                    yield pa.RecordBatch.from_pydict({
                        "slice": slots[cuts] // (2 * SLICE_BITS),
                        "slots": [part.astype("<i4").tobytes() for part in np.split(slots % (2 * SLICE_BITS), cuts[1:])],
                    })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, slots in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, again = seen.setdefault(number, np.zeros((2, SLICE_BITS), bool))
                marked = np.frombuffer(slots.as_buffer(), "<i4")
                at = marked >> 1
                again[at] |= once[at] | (marked & 1 == 1)
                once[at] = True
        for number, (_, again) in seen.items():
            yield pa.RecordBatch.from_pydict({"slice": [number], "bits": [np.packbits(again, bitorder="little").tobytes()]})

    slices = (
        documents.select(text).mapInArrow(mark, "slice BIGINT, slots BINARY")
        .repartition("slice").mapInArrow(merge, "slice BIGINT, bits BINARY")
    )
    again = np.zeros((bits // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for row in slices.toLocalIterator():
        again[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return again.ravel()


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with repeated lines dropped, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key two documents or more hold stays only in the smallest
    ``doc_id`` of them, there as often as it stood.  The other lines stay in
    their order, joined by line feeds.  A NULL text counts as one empty line.
    Rows with the same ``doc_id`` count as one document; rows without one keep
    all their lines.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped")
    bits = min(MAX_FILTER_BITS, -(-max(1, documents.count()) * BITS_PER_DOCUMENT // SLICE_BITS) * SLICE_BITS)
    again = spark.sparkContext.broadcast(lines_seen_again(documents.filter(F.col(doc_id).isNotNull()), bits, text))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1)):
                starts, ends, inside, hashes = line_keys(block)
                slots = _slots(hashes, bits).astype(np.int64)
                maybe = np.flatnonzero(((again.value[slots >> 3] >> (slots & 7)) & 1).all(0))
                data = block.data.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column(0).take(pa.array(row + inside[maybe])),
                    "hash": hashes[maybe].view(np.int64),
                    "line": pa.array([data[a:b].lower() for a, b in zip(starts[maybe].tolist(), ends[maybe].tolist())], pa.binary()),
                })

    folder = shared_work_dir(spark, "repeated-lines")
    (documents.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), text)
     .mapInArrow(suspects, "doc BIGINT, hash BIGINT, line BINARY").write.parquet(f"{folder}/suspects"))
    lines = spark.read.schema("doc BIGINT, hash BIGINT, line BINARY").parquet(f"{folder}/suspects")
    # Read from a table, the join meets all copies of a common line unsorted and
    # can split them between tasks.
    (lines.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
     .select("line", "first").write.parquet(f"{folder}/repeats"))
    repeats = spark.read.schema("line BINARY, first BIGINT").parquet(f"{folder}/repeats")
    dropped = (
        lines.join(repeats, "line").filter("doc > first")
        .groupBy("doc").agg(F.collect_set("hash").alias("_dropped")).withColumnRenamed("doc", "_doc")
    )

    @F.arrow_udf(KEPT)
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for row, block in text_blocks(texts):
            starts, ends, inside = block.lines()
            n_lines = np.bincount(inside, minlength=len(block))
            chosen = drops.slice(row, len(block))
            gone = np.zeros(len(starts), bool)
            if chosen.null_count < len(chosen):
                key_starts, _, key_text, hashes = line_keys(block)
                sizes = chosen.value_lengths().fill_null(0).to_numpy()
                # A hash counts for its own text only.
                pairs = np.stack([np.repeat(np.arange(len(block)), sizes).astype(np.uint64), chosen.flatten().to_numpy().view(np.uint64)], 1)
                mine = np.stack([key_text.astype(np.uint64), hashes], 1)
                kind = np.dtype([("text", np.uint64), ("hash", np.uint64)])
                hit = np.isin(np.ascontiguousarray(mine).view(kind).ravel(), np.ascontiguousarray(pairs).view(kind).ravel())
                gone[np.searchsorted(starts, key_starts[hit], "right") - 1] = True
            n_dropped = np.bincount(inside[gone], minlength=len(block))
            kept = texts.slice(row, len(block)).fill_null("").to_pylist() if n_dropped.any() else texts.slice(row, len(block)).fill_null("")
            first = np.concatenate([[0], np.cumsum(n_lines)])
            for i in np.flatnonzero(n_dropped):
                kept[i] = "\n".join(line for line, out_ in zip(kept[i].split("\n"), gone[first[i]:first[i + 1]]) if not out_)
            out.append(pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines), pa.array(n_dropped)], ["text", "n_lines", "n_dropped"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    cleaned = documents.join(dropped, F.col(doc_id) == F.col("_doc"), "left").withColumn("_kept", without(F.col(text), F.col("_dropped")))
    return cleaned.select(
        *(F.col("_kept.text").alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns), "_kept.n_lines", "_kept.n_dropped"
    )
