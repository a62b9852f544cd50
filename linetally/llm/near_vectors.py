"""Near-duplicate vectors, found in a forest of random-projection trees.

Each tree splits the vectors again and again at the median of their projection
on a random direction.  Vectors close to a split go to both sides, so that close
pairs stay together.  Vectors are compared with those that share a leaf with
them, in any of the trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.sources.storage import shared_work_dir

MIN_COSINE = 0.93
TREES = 6
# Share of a node's vectors next to the split, on each side, that go to both sides.
SPILL = 0.08
SIDES = [0.5 - SPILL, 0.5 + SPILL]
# Vectors that a leaf should hold, and the most that are compared in one task;
# larger leaves are compared in blocks.
LEAF_VECTORS = 256
BLOCK_VECTORS = 2048
# Vectors from which the splits are learned, and the fewest that a split of its
# own is learned from.  All vectors are indexed.
SAMPLE_VECTORS = 20_000
SPLIT_SAMPLE = 64

ROUTED = "first BIGINT, copies BIGINT, label STRING, vector ARRAY<DOUBLE>, leaves ARRAY<BIGINT>"
FOUND = "first BIGINT, links BIGINT, smallest BIGINT"


class Tree:
    """One random-projection tree as flat arrays; children of node ``i`` are ``left[i]`` and ``left[i] + 1``.

    Where a node has too few sampled vectors to learn from, its vectors are
    split further along ``deeper``: directions that all such nodes share, with
    each node's own bounds.  So leaves stay small however many vectors there
    are, and the tree does not grow with them.
    """

    def __init__(self, sample: np.ndarray, leaf_share: float, seed: int):
        """``leaf_share`` is the share of all vectors that a leaf should hold."""
        random = np.random.Generator(np.random.PCG64(seed))
        leaf_size = leaf_share * len(sample)
        learnable = max(leaf_size, SPLIT_SAMPLE)
        levels = math.ceil(math.log(learnable / leaf_size) / -math.log(0.5 + SPILL)) if len(sample) > SPLIT_SAMPLE else 0
        self.deeper = random.standard_normal((levels, sample.shape[1]))
        self.directions, self.bounds, self.left = [], [], []
        waiting = [np.arange(len(sample))]
        while len(self.left) < len(waiting):
            inside = waiting[len(self.left)]
            direction = random.standard_normal(sample.shape[1])
            along = sample[inside] @ direction
            low, high = np.quantile(along, SIDES) if len(inside) > learnable else (0.0, 0.0)
            self.directions.append(direction)
            # A node whose vectors all project to one point cannot be split.
            self.left.append(len(waiting) if low < high else -1)
            if low < high:
                self.bounds.append((low, high))
                waiting += [inside[along <= high], inside[along >= low]]
            else:
                self.bounds.append(np.quantile(sample[inside] @ self.deeper.T, SIDES, axis=0).T)

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each vector; a vector near a split is in several."""
        found = [[] for _ in vectors]
        waiting = [(0, 0, 0, np.arange(len(vectors)))]
        while waiting:
            node, level, path, inside = waiting.pop()
            learned = self.left[node] >= 0
            if not learned and level == len(self.deeper):
                for i in inside:
                    found[i].append(node << level | path)
            elif len(inside):
                along = vectors[inside] @ (self.directions[node] if learned else self.deeper[level])
                low, high = self.bounds[node] if learned else self.bounds[node][level]
                sides = inside[along <= high], inside[along >= low if low < high else along > high]
                for side, chosen in enumerate(sides):
                    waiting.append((self.left[node] + side, 0, 0, chosen) if learned else (node, level + 1, path << 1 | side, chosen))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _met_before(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """Which pairs of vectors share a leaf that comes before ``leaf``."""
    flat = leaves.flatten().to_numpy()
    row = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())[flat < leaf]
    distinct, place = np.unique(flat[flat < leaf], return_inverse=True)
    met = np.zeros((len(leaves), len(leaves)), bool)
    for at in range(0, len(distinct), 1024):
        here = (place >= at) & (place < at + 1024)
        inside = np.zeros((len(leaves), 1024), np.float32)
        inside[row[here], place[here] - at] = 1
        met |= inside @ inside.T > 0
    return met


def _compare(table: pa.Table) -> pa.Table:
    """Count each vector's links in a leaf, and name the smallest vector its links lead to there.

    A pair that shares several leaves is counted in the first of them only.
    """
    table = table.combine_chunks().sort_by("first")
    leaf, one, other = (table[c][0].as_py() for c in ("leaf", "one", "other"))
    first, copies, block = (table[c].to_numpy() for c in ("first", "copies", "block"))
    vectors = _matrix(table["vector"].combine_chunks())
    near = np.zeros((len(first), len(first)), bool)
    for at in range(0, len(first), 512):
        rows = slice(at, at + 512)
        near[rows] = vectors[rows] @ vectors.T >= MIN_COSINE
        if one != other:
            near[rows] &= block[rows, None] != block
    np.fill_diagonal(near, False)

    linked = np.flatnonzero(near.any(1))
    near, first, copies = near[np.ix_(linked, linked)], first[linked], copies[linked]
    links = (near & ~_met_before(table["leaves"].combine_chunks().take(pa.array(linked)), leaf)) @ copies
    smallest = np.arange(len(first))
    while True:  # the smallest label spreads along the links
        spread = np.array([smallest[row].min(initial=own) for row, own in zip(near, smallest)], np.int64)
        spread = spread[spread]
        if (spread == smallest).all():
            break
        smallest = spread
    return pa.table({"first": first, "links": links, "smallest": first[smallest]})


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 sample_size: int = SAMPLE_VECTORS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal and not NULL and their
    cosine is 0.93 or more, in double precision.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` marks the vector that has it.  Vectors that are
    NULL, zero or not finite throughout are linked with nothing, and no link
    joins vectors of different lengths.  ``sample_size`` vectors teach the trees
    where to split.
    """
    spark = vectors.sparkSession
    folder = shared_work_dir(spark, "near-vectors")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    # Equal vectors go on as one.
    usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("label STRING, vector ARRAY<DOUBLE>, first BIGINT, copies BIGINT").parquet(f"{folder}/distinct")
    # The most common label sets how deep the trees must go.
    by_label = distinct.groupBy(F.size("vector").alias("length"), "label").agg(F.count("*").alias("n"))
    lengths = by_label.groupBy("length").agg(F.max("n").alias("most")).orderBy("length").collect()

    results = []
    for length, most in lengths:
        alike = distinct.filter(F.size("vector") == length)
        sample = np.array([row.vector for row in alike.select("vector", F.xxhash64("first").alias("h")).orderBy("h").limit(sample_size).collect()])
        sample /= np.abs(sample).max(1, keepdims=True)
        sample /= np.sqrt((sample ** 2).sum(1, keepdims=True))
        forest = [Tree(sample, LEAF_VECTORS / most, seed) for seed in range(TREES)]

        def route(batches: Iterator[pa.RecordBatch], forest: list[Tree] = forest) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = _matrix(batch.column(3))
                values /= np.abs(values).max(1, keepdims=True)
                values /= np.sqrt((values ** 2).sum(1, keepdims=True))
                offset, leaves = 0, [[] for _ in values]
                for tree in forest:
                    for own, more in zip(leaves, tree.leaves(values)):
                        own.extend(offset + node for node in more)
                    offset += len(tree.left) << len(tree.deeper)
                unit = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], unit, pa.array([sorted(x) for x in leaves], pa.list_(pa.int64()))], ["first", "copies", "label", "vector", "leaves"])

        results.append(_links_in_leaves(alike.select("first", "copies", "label", "vector").mapInArrow(route, ROUTED), f"{folder}/length-{length}"))
    found = results[0] if results else spark.createDataFrame([], FOUND)
    for more in results[1:]:
        found = found.unionByName(more)

    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("first").alias("a"), F.col("smallest").alias("b")))
    classes = (
        distinct.join(counts, "first", "left").join(parts.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def _links_in_leaves(routed: DataFrame, path: str) -> DataFrame:
    """Compare the vectors of each leaf and label; the leaves of a label that hold too many in pairs of blocks."""
    spark = routed.sparkSession
    routed.write.parquet(f"{path}-leaves")
    routed = spark.read.schema(ROUTED).parquet(f"{path}-leaves")
    inside = routed.withColumn("leaf", F.explode("leaves"))
    sizes = routed.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    block = F.pmod(F.xxhash64("first"), "blocks")
    pairs = (
        inside.join(sizes, ["label", "leaf"]).withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    )
    # Joined rows lie by label and leaf alone; all keys share out a large leaf.
    pairs.repartition("label", "leaf", "one", "other").groupBy("label", "leaf", "one", "other").applyInArrow(_compare, FOUND).write.parquet(f"{path}-links")
    return spark.read.schema(FOUND).parquet(f"{path}-links")
