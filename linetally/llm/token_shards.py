"""Token ids of a corpus as binary shards with constant-time access by document key.

A store is a folder.  Each shard holds a range of documents in ascending key
order, in two files:

* ``<shard>.bin``: the ids of its documents, one after another, and nothing
  else.  They are little-endian unsigned integers, of 16 bits if the tokenizer
  has no id that needs more, else of 32;
* ``<shard>.npz``: the width of an id, where each document starts, the document keys in order, and
  a minimal perfect hash from key to document (``linetally.llm.perfect_hash``).

``manifest`` below the folder lists the shards that count.  Spark commits it
after all shards are written, so files of failed or repeated tasks are ignored.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm import perfect_hash
from linetally.llm.files import open_for_reading, open_for_writing
from linetally.llm.word_arrays import text_blocks
from linetally.llm.word_coder import WordCoder, load_tokenizer

MANIFEST = "shard BIGINT, name STRING, n_docs BIGINT, n_tokens BIGINT"
DOCUMENTS = "doc_id BIGINT, start BIGINT, payload BINARY"
# Ids read, and handed to Spark, at a time.
READ_IDS = 2 << 20


@lru_cache(maxsize=1)
def _coder(tokenizer_path: str) -> WordCoder:
    return WordCoder(load_tokenizer(tokenizer_path))


def write_token_shards(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write the store ``folder``.

    NULL texts count as empty and hold ``end_id`` alone.  Documents with the
    same key all stay, ordered by text.  Those without a key come first and
    can be read in order only.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, keys, sizes, out = uuid.uuid4().hex, [], [], None
        coder = _coder(tokenizer_path)
        width = 2 if max(end_id, *coder.tokenizer.get_vocab(with_added_tokens=True).values()) < 1 << 16 else 4
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or open_for_writing(f"{folder}/{name}.bin")
            keys.append(batch.column(0))
            for _, block in text_blocks(batch.column(1)):
                ids, offsets = coder.encode(block)
                # Each document's end id goes in before the next document's first id.
                out.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{width}").tobytes())
                sizes.append(np.diff(offsets) + 1)
        if out is None:
            return
        out.close()
        doc_ids = pa.chunked_array(keys)
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        _write_index(f"{folder}/{name}.npz", doc_ids.fill_null(0).to_numpy(), doc_ids.null_count, starts, width)
        yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "name": [name], "n_docs": [len(doc_ids)], "n_tokens": [int(starts[-1])]})

    ordered = documents.select(F.col(doc_id).cast("long"), F.col(text)).repartitionByRange(doc_id).sortWithinPartitions(doc_id, text)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _write_index(uri: str, keys: np.ndarray, n_without_key: int, starts: np.ndarray, width: int) -> None:
    distinct, first, copies = np.unique(keys[n_without_key:], return_index=True, return_counts=True)
    index = perfect_hash.build(distinct)
    place = perfect_hash.number(index, distinct)
    documents, counts = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    documents[place], counts[place] = first + n_without_key, copies
    content = io.BytesIO()
    np.savez(content, width=width, keys=keys, n_without_key=n_without_key, starts=starts, documents=documents, counts=counts, **index)
    with open_for_writing(uri) as out:
        out.write(content.getbuffer())


class TokenShard:
    """Reads one shard; ``shard[key]`` gives the ids of the first document with that key."""

    def __init__(self, folder: str, name: str):
        with open_for_reading(f"{folder}/{name}.npz") as source, np.load(io.BytesIO(source.read())) as arrays:
            self.index = dict(arrays)
        self.payload = open_for_reading(f"{folder}/{name}.bin")
        self.width = int(self.index["width"])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its first document in the shard and how many have it (-1 and 0: none)."""
        if not len(self.index["documents"]):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        number = perfect_hash.number(self.index, keys)
        return np.where(number < 0, -1, self.index["documents"][number]), np.where(number < 0, 0, self.index["counts"][number])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from the ``start``-th up to the ``end``-th, as 32-bit integers."""
        return np.frombuffer(self.payload.read_at(self.width * int(end - start), self.width * int(start)), f"<u{self.width}").astype("<u4")

    def __getitem__(self, key: int) -> np.ndarray:
        first = int(self.find(np.array([key], np.int64))[0][0])
        if first < 0:
            raise KeyError(key)
        return self.read(*self.index["starts"][first:first + 2])


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the store: its key, how many ids precede it, and its ids.

    ``payload`` holds the ids as little-endian unsigned 32-bit integers.

    Documents are looked up by key through each shard's index.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row for each shard, so this window stays small.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.select("name", before.alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(folder, row["name"])
                starts, keys, free = shard.index["starts"], shard.index["keys"], int(shard.index["n_without_key"])
                first, copies = shard.find(np.unique(keys[free:]))
                order = np.concatenate([np.arange(free), np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())])
                low = 0
                while low < len(order):
                    high = max(low + 1, int(np.searchsorted(starts, starts[low] + READ_IDS, "right")) - 1)
                    at = order[low:high]
                    origin = starts[at[0]]
                    data = shard.read(origin, starts[at[-1] + 1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[at], mask=at < free),
                        pa.array(starts[at] + row["before"]),
                        pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((4 * (starts[at[0]:at[-1] + 2] - origin)).astype(np.int32)), pa.py_buffer(data)]),
                    ], ["doc_id", "start", "payload"])
                    low = high

    return shards.repartition(max(1, manifest.count())).mapInArrow(documents, DOCUMENTS)
