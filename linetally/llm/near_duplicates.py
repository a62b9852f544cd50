"""Near-duplicate texts: MinHash candidates, odd sketches, and confirmation on full sets.

1. Every document gets a MinHash signature of its word shingles.  Documents
   with the same set of shingles form a class and go on as one.
2. Classes that share a band of their signature are candidates.  Odd sketches
   (the signature folded into a bitmap of parities) estimate their similarity
   from the bits in which they differ, and join all that may be related into
   groups.  Each class is tried on the smallest document of its band; those that
   are not clearly similar to it are tried on one another.
3. Within a group the full sets are compared until every two documents are
   either connected or known to have no link.

A large group is compared in chunks, each with the group's smallest document,
which connects most copies.  What is left unconnected is then tried on every
chunk, so copies cost a number of comparisons that grows with the group and not
with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from linetally.llm.components import LINKS, components
from linetally.llm.word_arrays import mixed, text_blocks, word_windows
from linetally.sources.storage import shared_work_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the threshold shares no band with a probability of 5e-6.
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
# Documents whose estimated similarity is at least this may belong to a group.
# The estimate of a pair at the threshold lies six standard errors above it.
GROUP_SIMILARITY = 0.5
# Documents of a band whose sketches are compared with one another in a task.
CHUNK_SKETCHES = 1000
# Documents compared with one another in a task.
CHUNK_DOCUMENTS = 500

SIGNATURES = "doc BIGINT, n_shingles BIGINT, low BIGINT, high BIGINT, bands ARRAY<BIGINT>, sketch BINARY"

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The ascending hashes of each text's distinct shingles of words, with A to Z read as a to z.

    A text of fewer words than a shingle has its whole sequence of words as one.
    """
    for _, block in text_blocks(column):
        starts, ends = block.words()
        words = block.hashes(starts, ends, fold_case=True)
        shingles = word_windows(words, SHINGLE_WORDS)
        first = np.searchsorted(starts, block.offsets)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            else:
                yield word_windows(words[a:b], b - a) if b > a else words[:0]


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 1024):
        least = np.minimum(least, (short[at:at + 1024] * _FACTORS ^ _SHIFTS).min(1))
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
    salts = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, sums, bands, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sums.append((shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)))
            samples = mixed(place | _min_hashes(shingles))
            band = samples.reshape(BANDS, ROWS)
            key = salts
            for k in range(ROWS):
                key = mixed(key * np.uint64(31) + band[:, k])
            bands.append(key.view(np.int64) if len(shingles) else key[:0].view(np.int64))
            odd = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
            sketches.append(np.packbits(odd.astype(bool)).tobytes())
        totals = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals[:, 0]), pa.array(totals[:, 1]),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(b) for b in bands])]), pa.int32()), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)]))),
            pa.array(sketches, pa.binary()),
        ], ["doc", "n_shingles", "low", "high", "bands", "sketch"])


def _estimates(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two odd sketches.

    Where the signatures differ in ``d`` samples, ``2 * d`` samples are odd in
    one sketch only, and they set a known number of differing bits on average.
    """
    differing = np.bitwise_count(one ^ other).sum(-1, dtype=np.int64)
    odd = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9))
    return 1 - odd / (2 * BANDS * ROWS)


def _bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), SKETCH_BITS // 64)


@F.arrow_udf(DoubleType())
def estimated_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Jaccard similarity of the texts that two sketches stand for."""
    return pa.array(_estimates(_bits(one), _bits(other)))


def _related_in_band(table: pa.Table) -> pa.Table:
    """Links that connect all documents of a band, or of two chunks of it, whose sketches may be related."""
    docs, bits = table["doc"].to_numpy(), _bits(table["sketch"])
    part, a, b = np.arange(len(docs)), [], []
    for i in range(1, len(docs)):
        for j in np.flatnonzero((_estimates(bits[:i], bits[i]) >= GROUP_SIMILARITY) & (part[:i] != part[i])):
            if part[j] != part[i]:
                a.append(docs[i])
                b.append(docs[j])
                part[part == part[j]] = part[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _linked(sets: list[np.ndarray], docs: np.ndarray, part: np.ndarray, asking: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what can be connected: each asking set is compared with all of other parts.

    ``part`` says which sets are connected already, and is updated.
    """
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    a, b = [], []
    mark = np.zeros(len(terms) + 1, np.int64)
    for i in np.flatnonzero(asking):
        small, large = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        others = np.flatnonzero((part != part[i]) & (100 * small >= SIMILARITY_PERCENT * large))
        if not len(others):
            continue
        mine = terms[ends[i] - sizes[i]:ends[i]]
        mark[mine] = 1
        shared = np.array([mark[terms[ends[j] - sizes[j]:ends[j]]].sum() for j in others]) if len(others) < 32 else np.add.reduceat(mark[terms], ends - sizes)[others]
        mark[mine] = 0
        for j in others[100 * shared >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - shared)]:
            if part[j] != part[i]:
                a.append(int(docs[i]))
                b.append(int(docs[j]))
                part[part == part[j]] = part[i]
    return a, b


def _link_group(table: pa.Table) -> pa.Table:
    """Compare the texts of one group, or of one chunk of it; see ``_linked``."""
    table = table.combine_chunks()
    sets = list(shingle_sets(table["text"]))
    docs = table["doc"].to_numpy()
    a, b = _linked(sets, docs, np.unique(table["part"].to_numpy(), return_inverse=True)[1], table["asking"].to_numpy(zero_copy_only=False))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of 0.75 or more.  ``component_id`` is the smallest ``doc_id``
    that links lead to, and ``kept`` marks the document that has it.  Texts
    without words, NULL included, are linked with nothing.  Rows that share a
    ``doc_id`` count as the same document; rows without one are kept, and their
    component is NULL.
    """
    spark = documents.sparkSession
    folder = shared_work_dir(spark, "near-duplicates")
    numbered = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    numbered.mapInArrow(_signatures, SIGNATURES).write.parquet(f"{folder}/signatures")
    signatures = spark.read.schema(SIGNATURES).parquet(f"{folder}/signatures")

    same = ["n_shingles", "low", "high"]
    full = signatures.filter("n_shingles > 0 AND doc IS NOT NULL")
    full.groupBy(*same).agg(F.min("doc").alias("first")).write.parquet(f"{folder}/classes")
    classes = spark.read.schema("n_shingles BIGINT, low BIGINT, high BIGINT, first BIGINT").parquet(f"{folder}/classes")
    # One row for each class: its smallest document.
    firsts = full.join(classes.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi").dropDuplicates(["doc"])

    banded = firsts.select("doc", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")).filter("pivot < last")
    pairs = banded.join(shared.select("band", "pivot"), "band").filter("doc > pivot").select("doc", "pivot").distinct()
    sketches = firsts.select("doc", "sketch")
    (pairs.join(sketches, "doc").join(sketches.select(F.col("doc").alias("pivot"), F.col("sketch").alias("other")), "pivot")
     .select("doc", "pivot", estimated_similarity("sketch", "other").alias("similarity")).write.parquet(f"{folder}/tried"))
    tried = spark.read.schema("doc BIGINT, pivot BIGINT, similarity DOUBLE").parquet(f"{folder}/tried")
    # What is near a document that is this similar to the smallest one is related
    # to the smallest one too, so only the others have to meet.
    apart = tried.filter(F.col("similarity") < SIMILARITY_PERCENT / 100).select("doc", "pivot")
    banded.join(shared.select("band", "pivot"), "band").join(apart, ["doc", "pivot"]).select("doc", "band").write.parquet(f"{folder}/apart")
    left = spark.read.schema("doc BIGINT, band BIGINT").parquet(f"{folder}/apart")
    chunks = left.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1").select("band", F.ceil(F.col("size") / CHUNK_SKETCHES).alias("chunks"))
    own = F.pmod(F.xxhash64("doc"), "chunks")
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda k: F.struct(F.least(k, own).alias("one"), F.greatest(k, own).alias("other")))
    among = left.join(chunks, "band").join(sketches, "doc").select("band", F.explode(meeting).alias("chunk"), "doc", "sketch")
    # Joined rows lie by band alone; all keys share out a large one.
    among.repartition("band", "chunk").groupBy("band", "chunk").applyInArrow(_related_in_band, LINKS).write.parquet(f"{folder}/related")
    related = tried.filter(F.col("similarity") >= GROUP_SIMILARITY).select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    groups = components(related.unionByName(spark.read.schema(LINKS).parquet(f"{folder}/related")))

    grouped = f"{folder}/grouped"
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = groups.join(sizes, "component").select(F.col("node").alias("doc"), F.col("component").alias("group"), F.ceil(F.col("size") / CHUNK_DOCUMENTS).alias("chunks"))
    # Always shuffled: the members of groups grow with the documents.
    numbered.join(members.hint("merge"), "doc").dropDuplicates(["doc"]).write.parquet(grouped)
    texts = spark.read.schema("doc BIGINT, text STRING, group BIGINT, chunks BIGINT").parquet(grouped)

    own = F.array(F.pmod(F.xxhash64("doc"), "chunks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    chunks = F.when(F.col("doc") == F.col("group"), everywhere).otherwise(own)
    ones = texts.select("group", F.explode(chunks).alias("chunk"), "doc", "text", F.col("doc").alias("part"), F.lit(True).alias("asking"))
    ones.groupBy("group", "chunk").applyInArrow(_link_group, LINKS).write.parquet(f"{folder}/links-within")
    links = spark.read.schema(LINKS).parquet(f"{folder}/links-within")

    split = texts.filter("chunks > 1")
    if not split.isEmpty():
        links = links.unionByName(_links_across(split, links, f"{folder}/links-across"))
    found = components(links)

    labelled = (
        signatures.join(classes, same, "left")
        .join(found.withColumnRenamed("node", "first"), "first", "left")
        .select("doc", "n_shingles", F.coalesce("component", "first", "doc").alias("component_id"))
    )
    return labelled.select(F.col("doc").alias(doc_id), "n_shingles", "component_id", F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"))


def _links_across(texts: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Links between the chunks of large groups.

    Whatever is not in a group's largest connected part is tried on all chunks,
    in blocks.
    """
    known = texts.join(components(links).withColumnRenamed("node", "doc"), "doc", "left").withColumn("part", F.coalesce("component", "doc"))
    known.write.parquet(f"{path}-known")
    known = texts.sparkSession.read.parquet(f"{path}-known")
    by_part = known.groupBy("group", "part").agg(F.count("*").alias("size"))
    largest = by_part.groupBy("group").agg(F.max(F.struct("size", "part")).alias("top"), F.sum("size").alias("all"))
    rest = largest.select("group", F.col("top.part").alias("most"), F.ceil((F.col("all") - F.col("top.size")) / CHUNK_DOCUMENTS).alias("blocks")).filter("blocks > 0")
    placed = known.join(rest, "group").withColumns({"chunk": F.pmod(F.xxhash64("doc"), "chunks"), "block": F.pmod(F.xxhash64("doc", F.lit(1)), "blocks")})

    def upto(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    answering = placed.select("group", "chunk", upto("blocks").alias("block"), "doc", "text", "part", F.lit(False).alias("asking"))
    asking = placed.filter("part != most").select("group", upto("chunks").alias("chunk"), "block", "doc", "text", "part", F.lit(True).alias("asking"))
    # Joined rows lie by group alone; all keys share out a large one.
    answering.unionByName(asking).repartition("group", "chunk", "block").groupBy("group", "chunk", "block").applyInArrow(_link_group, LINKS).write.parquet(path)
    return texts.sparkSession.read.schema(LINKS).parquet(path)


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` the one with the smallest text stays; rows without one all stay.
    """
    dropped = near_duplicates(documents, doc_id, text).filter(~F.col("kept")).select(doc_id)
    repeated = documents.groupBy(doc_id).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1).select(doc_id)
    single = documents.join(dropped.unionByName(repeated), doc_id, "left_anti").select(documents.columns)
    again = documents.join(repeated, doc_id, "left_semi").join(dropped, doc_id, "left_anti")
    chosen = again.groupBy(F.col(doc_id).alias("id")).agg(F.min_by(F.struct(*documents.columns), F.struct(text)).alias("row"))
    return single.unionByName(chosen.select("row.*"))
