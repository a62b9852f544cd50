"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all terms of the examples.  Terms that tell
toxic examples from others weigh more, but every term counts, so that clean
texts have near examples too.  The nearest examples vote with their cosine,
against a fixed weight for the share of toxic examples overall.

They are found exactly, in two steps.  A matrix product gives the rough cosine of many
texts with every example: the weights of frequent terms stand in a table, those of the
others in postings by term.  Only examples that may be among the nearest by
it are then compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.files import load_array, save_arrays
from linetally.llm.lexical_search import term_counts
from linetally.sources.storage import shared_work_dir

# Most labelled examples that are learned from; beyond it, those with the
# smallest hash of their id are taken.
MAX_EXAMPLES = 5_000
# Examples asked for each text, and the weight of the overall share in the vote.
NEIGHBOURS = 15
PRIOR_WEIGHT = 1.0
# Terms with a row in the table of weights, and texts that are compared with it at once.
FREQUENT = 512
TEXTS_AT_ONCE = 64
# More than a rough cosine can be off, as a share of it.
ROUGHNESS = 1e-3

SCORED = "score DOUBLE, evidence ARRAY<STRUCT<example: BIGINT, similarity: DOUBLE>>"
_TERMS = "ARRAY<STRUCT<term: BINARY, n: INT>>"


def terms(text: str) -> Counter[bytes]:
    """How often each word of a text occurs, in lower case."""
    return term_counts(text.lower().encode())


def telling(evidence: np.ndarray) -> np.ndarray:
    """How much more a term weighs, by its chi-squared (one degree of freedom)."""
    return 1 + evidence / 4


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def index_arrays(examples: pa.Table) -> dict[str, np.ndarray]:
    """The index of ``examples (id, label, terms)``, with a list of ``(term, n)`` for each.

    Terms are numbered from the most frequent on.  The terms of example ``e`` and their
    ``weights`` start at ``starts[e]``.  ``table`` holds the weights of frequent terms by
    term and example; the ``postings`` of another term ``t`` start at ``term_starts[t]``.
    """
    examples = examples.take(np.argsort(examples["id"].to_numpy(), kind="stable"))
    ids, labels = examples["id"].to_numpy(), examples["label"].to_numpy().astype(np.int64)
    n, toxic = len(ids), int(labels.sum())
    lists = examples["terms"].combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    example = np.repeat(np.arange(n), sizes)
    found = lists.flatten()
    names = found.field("term").dictionary_encode()
    code, n_terms = names.indices.to_numpy(), len(names.dictionary)
    df = np.bincount(code, minlength=n_terms)
    order = np.argsort(-df, kind="stable")
    term, df = np.argsort(order)[code], df[order]

    # Chi-squared of "has the term" against "is toxic".
    both = np.bincount(term, labels[example], n_terms)
    evidence = n * (both * (n - toxic) - (df - both) * toxic) ** 2 / np.maximum(1.0, df * (n - df) * float(toxic * (n - toxic)))
    idf = (np.log((1 + n) / (1 + df)) + 1) * telling(evidence)
    weights = (1 + np.log(found.field("n").to_numpy())) * idf[term]
    weights /= np.sqrt(np.bincount(example, weights ** 2, n))[example]

    table = np.zeros((min(FREQUENT, n_terms), n), np.float32)
    frequent = term < FREQUENT
    table[term[frequent], example[frequent]] = weights[frequent]
    rare = np.flatnonzero(~frequent)
    rare = rare[np.argsort(term[rare], kind="stable")]
    text = names.dictionary.take(pa.array(order)).cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[:n_terms + 1] if n_terms else np.zeros(1, np.int64)
    return {
        "ids": ids, "labels": labels, "idf": idf, "starts": np.append(0, np.cumsum(sizes)), "terms": term, "weights": weights, "table": table,
        "term_starts": np.searchsorted(term[rare], np.arange(n_terms + 1)), "postings": example[rare], "posting_weights": weights[rare],
        "names": np.frombuffer(text.buffers()[2], np.uint8)[:offsets[-1]] if n_terms else np.zeros(0, np.uint8), "name_offsets": offsets,
    }


@dataclass
class ExampleIndex:
    """Labelled examples by term."""

    vocabulary: dict[bytes, int]
    arrays: dict[str, np.ndarray]

    @classmethod
    def open(cls, uri: str) -> "ExampleIndex":
        """The index that ``learn`` stored at ``uri``."""
        keys = ["ids", "labels", "idf", "starts", "terms", "weights", "table", "term_starts", "postings", "posting_weights", "names", "name_offsets"]
        # Plain views of the mapped files, which are quicker to index.
        arrays = {key: np.asarray(load_array(uri, key)) for key in keys}
        raw, at = arrays.pop("names").tobytes(), arrays.pop("name_offsets").tolist()
        return cls({raw[i:j]: t for t, (i, j) in enumerate(zip(at, at[1:]))}, arrays)

    def query(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text and their weights."""
        counts = terms(text)
        rows = np.fromiter(map(self.vocabulary.get, counts, repeat(-1)), np.int64, len(counts))
        known = rows >= 0
        rows, times = rows[known], np.fromiter(counts.values(), np.int64, len(counts))[known]
        weights = (1 + np.log(times)) * self.arrays["idf"][rows]
        return rows, weights / np.sqrt((weights ** 2).sum() or 1.0)

    def nearest(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """What ``nearest_of_each`` finds for one text."""
        return next(self.nearest_of_each([text]))

    def nearest_of_each(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each text, cosine and number of the ``NEIGHBOURS`` nearest examples, and how many weights were read outside the table.

        Ties go to the lower number.  Examples without a common term are never near.
        """
        a, queries = self.arrays, [self.query(text) for text in texts]
        asked = np.zeros((len(texts), len(a["table"])), np.float32)
        for own, (rows, weights) in zip(asked, queries):
            frequent = rows < len(own)
            own[rows[frequent]] = weights[frequent]
        by_term = np.zeros(len(a["idf"]))
        for rough, (rows, weights) in zip(asked @ a["table"], queries):
            sizes = a["term_starts"][rows + 1] - a["term_starts"][rows]
            rare = _ranges(a["term_starts"][rows], sizes)
            rough = rough + np.bincount(a["postings"][rare], a["posting_weights"][rare] * np.repeat(weights, sizes), len(rough))
            least = np.partition(rough, -NEIGHBOURS)[-NEIGHBOURS] if len(rough) > NEIGHBOURS else 0.0
            near = np.flatnonzero((rough >= least * (1 - ROUGHNESS)) & (rough > 0))

            sizes = a["starts"][near + 1] - a["starts"][near]
            at = _ranges(a["starts"][near], sizes)
            by_term[rows] = weights
            similarity = np.bincount(np.repeat(np.arange(len(near)), sizes), a["weights"][at] * by_term[a["terms"][at]], len(near))
            by_term[rows] = 0
            best = np.lexsort((near, -similarity))[:NEIGHBOURS]
            yield similarity[best], near[best], len(rare) + len(at)

    def scores(self, texts: list[str]) -> Iterator[dict]:
        """How likely each text is toxic, and the examples that say so."""
        labels, ids = self.arrays["labels"], self.arrays["ids"]
        prior = labels.mean() if len(labels) else 0.0
        for near, at, _ in self.nearest_of_each(texts):
            votes = (near @ labels[at] + PRIOR_WEIGHT * prior) / (near.sum() + PRIOR_WEIGHT)
            yield {"score": float(votes), "evidence": [{"example": int(ids[i]), "similarity": float(s)} for s, i in zip(near[:3], at[:3])]}


@lru_cache(maxsize=1)
def _index(uri: str) -> ExampleIndex:
    return ExampleIndex.open(uri)


def learn(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> str:
    """Build the index from ``documents (id, text)`` and ``labels (id, label)``, with label 1 for toxic; returns its new folder.

    Labels of NULL and texts of NULL are left out.  An id with several labels
    counts as toxic if any is 1; of several texts it has the first in byte order.
    The terms are counted in parallel.  As the examples are bounded, one task then
    puts the index together, in the cluster's shared folder.
    """
    spark = documents.sparkSession
    sample = labels.filter("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_examples)
    uri = shared_work_dir(spark, "toxicity")

    @F.arrow_udf(_TERMS)
    def counted(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("term", pa.binary()), ("n", pa.int32())]))
        return pa.array([[{"term": t, "n": n} for t, n in terms(x.as_py()).items()] for x in column], kind)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            save_arrays(uri, index_arrays(pa.Table.from_batches(batches)))
            yield pa.RecordBatch.from_pydict({"n": [1]})

    # The sample is small by its limit, so it goes to the texts.
    examples = documents.filter("text IS NOT NULL").join(F.broadcast(sample), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "label", counted("text").alias("terms"))
    if not examples.repartition(1).mapInArrow(built, "n BIGINT").collect():
        save_arrays(uri, index_arrays(examples.limit(0).toArrow()))
    return uri


def toxicity(text: str | Column, index_uri: str) -> Column:
    """A struct (``SCORED``): the score of each whole text, from 0 to 1, and its nearest examples.

    Texts without a term of the examples, NULL and empty ones included, score the share
    of toxic examples overall.
    """

    @F.arrow_udf(SCORED)
    def scored(column: pa.Array) -> pa.Array:
        index = _index(index_uri)
        kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64())])))])
        parts = (column.slice(start, TEXTS_AT_ONCE).to_pylist() for start in range(0, len(column), TEXTS_AT_ONCE))
        return pa.array([found for texts in parts for found in index.scores([t or "" for t in texts])], kind)

    return scored(text)
