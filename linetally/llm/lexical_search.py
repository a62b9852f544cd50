"""Ranked lexical search turned round: the documents stream through an index of the queries.

The items to search for are few, the documents many.  So each task gets an
inverted index of the items' terms and reads its documents once.  A document's
term counts give its score with every item at once, and each item keeps a heap of
its best documents.  Only these heaps are shuffled and merged.

Scores are those of BM25 in integers, so they are the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of items in one index.  More items are searched for in further passes.
INDEX_CHARS = 16 << 20
# Bytes of a text that are cut into terms at once.
PIECE_BYTES = 1 << 20
# An item's heaps are first merged in so many shares.
SHARES = 256

# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_NO_ID = 1 << 63


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.
    """
    counts: Counter[bytes] = Counter()
    folded, start = (text or b"").translate(_FOLDED), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end
    return counts


@dataclass
class ItemIndex:
    """The items that hold each term."""

    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    n_items: int

    @classmethod
    def build(cls, texts: list[list[bytes | None]]) -> "ItemIndex":
        """``texts`` lists the texts of each item; it counts each of their terms once."""
        terms: dict[bytes, int] = {}
        pairs = [(terms.setdefault(t, len(terms)), i) for i, own in enumerate(texts) for t in set().union(*map(term_counts, own))]
        ordered = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return cls(terms, np.searchsorted(ordered[:, 0], np.arange(len(terms) + 1)), ordered[:, 1], len(texts))

    def find(self, counts: Counter[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The known ones of a document's terms, and how often it has each."""
        known = self.terms
        found = [(i, n) for t, n in counts.items() if (i := known.get(t)) is not None]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    def scores(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each item, the sum of the values of its terms."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        before = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)
        total = np.zeros(self.n_items, np.int64)
        np.add.at(total, self.items[at], np.repeat(values, sizes))
        return total


@dataclass
class Corpus:
    """What the scores need to know of all documents."""

    n_docs: int  # with a term
    n_terms: int  # with repeats
    weights: np.ndarray  # of the index's terms

    def values(self, n: int, terms: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with ``n`` terms."""
        length = 100 - 90 + 90 * n * self.n_docs // self.n_terms
        return self.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length))


def corpus_counts(documents: DataFrame, index, text: str = "text") -> Corpus:
    """Count the documents, all their terms and the documents that hold each term of the broadcast ``index``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_known = len(index.value.terms)
        held = np.zeros(n_known + 2, np.int64)  # then the documents with a term, and all terms
        for batch in batches:
            for content in batch.column(0).cast(pa.binary()):
                if counts := term_counts(content.as_py()):
                    held[index.value.find(counts)[0]] += 1
                    held[n_known:] += 1, counts.total()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    totals = documents.select(text).mapInArrow(counted, "term BIGINT, n BIGINT").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(index.value.terms) + 2, np.int64)
    held[totals["term"].to_numpy()] = totals["n"].to_numpy()
    *df, n_docs, n_terms = held.tolist()
    return Corpus(n_docs, n_terms, np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], np.int64))


def _best(found: DataFrame, k: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest with each item.

    Only scores above 0 count; equal ones go by ascending ``doc_id``, NULL last.
    Rows of ``items`` with the same id are one item, which has the terms of all of
    them.  Every row of ``documents`` is a document of its own.  NULL and empty
    texts have no terms and are never found.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    items = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    n_parts = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n) // INDEX_CHARS
    results = []
    for part in range(n_parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part).groupBy("item_id").agg(F.collect_list(F.col("text").cast("binary")).alias("texts")).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.build(own["texts"].to_pylist()))
        results.append(_search_part(documents, own["item_id"].combine_chunks(), items.schema["item_id"].dataType, index, k))
    found = results[0]
    for other in results[1:]:
        found = found.unionAll(other)
    # First some heaps of an item with one another, then what they leave.
    merged = _best(found.withColumn("share", F.spark_partition_id() % SHARES), k, "item_id", "share")
    return _best(merged, k, "item_id").select("item_id", "rank", "doc_id", "score")


def _search_part(documents: DataFrame, item_ids: pa.Array, id_type, index, k: int) -> DataFrame:
    corpus = corpus_counts(documents, index)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in item_ids]
        least = np.ones(len(heaps), np.int64)  # the score that gets into each heap
        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counts = term_counts(content.as_py())
                terms, tf = index.value.find(counts)
                if not len(terms):
                    continue
                scores = index.value.scores(terms, corpus.values(counts.total(), terms, tf))
                for i in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[i]), -(_NO_ID if doc is None else doc))
                    if len(heaps[i]) < k:
                        heappush(heaps[i], entry)
                    else:
                        heappushpop(heaps[i], entry)
                    if len(heaps[i]) == k:
                        least[i] = heaps[i][0][0]
        rows = [(i, None if doc == -_NO_ID else -doc, score) for i, heap in enumerate(heaps) for score, doc in heap]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item, pa.int64())), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(searched, f"item_id {id_type.simpleString()}, doc_id BIGINT, score BIGINT")
