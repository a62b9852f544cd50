"""Interleaving the sources of a corpus so that every prefix has the target mix.

Each source is cut into blocks of equal size, and time is counted in slots of one
block.  In an ideal mix all sources flow at once, each at the rate of its weight,
and those that last share the slots of those that have run out.  A block may be
placed from the slot in which it starts to flow up to the one in which it ends.
Filling each slot with the released block whose deadline is earliest meets all
windows, so no source is ever a whole block ahead of or behind its target.

Only the numbers of blocks are needed for this, not the documents.  A corpus has at
most ``MAX_BLOCKS`` blocks, whatever its size; beyond that the blocks grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.storage import shared_work_dir

# Sources without a weight get one slot in so many.
PERIOD = 1000
# Characters in a block, and the most blocks.
BLOCK_CHARS = 100_000
MAX_BLOCKS = 100_000
# Slots that are filled before their blocks are put with the earlier ones.
CHUNK = 300
# Times closer than this to a whole slot are meant to be whole.
ROUNDING = 1e-7

# Fills the slots of ``chunks`` in order.  ``pool`` holds the blocks that are released and
# not yet placed, as numbers that sort by deadline.  The empty slices give it its type.
_EARLIEST_DEADLINE_FIRST = """
aggregate(chunks, named_struct('pool', slice(array(0L), 1, 0), 'placed', slice(array(array(0L)), 1, 0)),
    (a, chunk) -> aggregate(chunk.slots, named_struct('pool', a.pool, 'out', slice(a.pool, 1, 0)),
        (b, slot) -> element_at(transform(array(concat(b.pool, slot.released)), p ->
            named_struct('pool', coalesce(array_remove(p, array_min(p)), p), 'out', concat(b.out, array(array_min(p))))), 1),
        b -> named_struct('pool', b.pool, 'placed', concat(a.placed, array(b.out)))),
    a -> array_compact(concat(flatten(a.placed), array_sort(a.pool))))
"""


def slot_table(sources: DataFrame, period: int = PERIOD) -> DataFrame:
    """``(source, block, slot)`` for every block, from ``(source, weight, blocks)``.

    Sources whose weight is NULL or not positive get one slot in ``period``, or
    the smallest share of the others if that is less.  All blocks are placed in one
    task, so callers bound their number.
    """
    everything = Window.partitionBy()
    given = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    least = F.coalesce(F.least(F.sum(given).over(everything) / period, F.min(given).over(everything)), F.lit(1.0))
    numbered = sources.filter("blocks > 0").select(
        "source", "blocks", F.coalesce(given, least).alias("rate"), (F.row_number().over(Window.orderBy("source")) - 1).cast("long").alias("number"), F.count("*").over(everything).alias("n"),
    )
    # When each block starts to flow, and the last one ends: first by a clock that
    # runs faster when few sources are left, then in slots.
    ends = F.col("i") == F.col("blocks")
    clock = numbered.withColumn("i", F.explode(F.sequence(F.lit(0), "blocks"))).withColumn("clock", F.col("i") / F.col("rate"))
    so_far = Window.orderBy("clock", "number", "i").rowsBetween(Window.unboundedPreceding, 0)
    still = Window.orderBy(F.desc("clock"), F.desc("number"), F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    timed = clock.withColumn(
        "time", F.coalesce(F.sum(F.when(ends, F.col("blocks"))).over(so_far), F.lit(0)) + F.col("clock") * F.coalesce(F.sum(F.when(ends, F.col("rate"))).over(still), F.lit(0.0))
    )
    until = F.lead("time").over(Window.partitionBy("number").orderBy("i"))
    blocks = timed.select("number", "n", F.floor(F.col("time") + ROUNDING).alias("release"), F.ceil(until - ROUNDING).alias("deadline")).filter("deadline IS NOT NULL")

    released = blocks.groupBy(F.col("release").alias("slot")).agg(F.collect_list(F.col("deadline") * F.col("n") + F.col("number")).alias("released"))
    slots = sources.agg(F.sum("blocks").alias("total")).filter("total > 0").select(F.explode(F.sequence(F.lit(0), F.col("total") - 1)).alias("slot")).join(released, "slot", "left")
    filled = slots.select("slot", F.coalesce("released", F.array().cast("array<bigint>")).alias("released"))
    chunks = filled.groupBy(F.expr(f"slot DIV {CHUNK}").alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("slot", "released"))).alias("slots"))
    placed = chunks.agg(F.array_sort(F.collect_list(F.struct("chunk", "slots"))).alias("chunks")).select(F.posexplode(F.expr(_EARLIEST_DEADLINE_FIRST)).alias("slot", "key"))
    names = numbered.select("source", "number", "n")
    found = placed.join(names, F.col("key") % F.col("n") == F.col("number"))
    block = F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    return found.select("source", block.cast("long").alias("block"), F.col("slot").cast("long").alias("slot"))


def mix_sources(documents: DataFrame, weights: DataFrame, size: str | Column, doc_id: str = "doc_id", source: str = "source",
                block_size: int = BLOCK_CHARS, period: int = PERIOD, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """All ``documents`` in an order that mixes their sources by weight, plus ``slot`` and ``place``.

    ``slot`` numbers the blocks of the mix; ``place`` is where in its source a
    document starts.  Rows come sorted by both.  ``size`` measures a document in
    the unit of ``block_size``; every document counts one more, so empty ones
    fill blocks too, and belongs to the block in which it starts.  Blocks are larger
    where there would be more than about ``max_blocks``.  When a source has run out,
    the others share its slots and keep their proportions.

    The documents of a source follow the hash of ``doc_id``.  NULL is a source
    like any other; sources without a weight get one slot in ``period``.  Columns
    named ``slot`` or ``place`` are replaced; all others come through unchanged.
    """
    spark = documents.sparkSession
    folder = shared_work_dir(spark, "mixing")
    kept = [c for c in documents.columns if c not in ("slot", "place")]
    # A source is cut by ranges of the hash, several for each shuffle partition,
    # so that the running sum of a large source is shared out between tasks.
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = F.xxhash64(F.col(f"`{doc_id}`").cast("string"))
    # The documents' own columns stay in one, so that no other name can clash.
    sized = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(f"`{source}`").alias("from"), F.col(f"`{doc_id}`").alias("id"), hashed.alias("hash"),
        (F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long") + 1).alias("size"),
        (F.shiftrightunsigned(hashed, 40) * ranges / F.lit(1 << 24)).cast("int").alias("range"),
    )
    earlier = Window.partitionBy("from").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    (sized.groupBy("from", "range").agg(F.sum("size").alias("size"))
     .select("from", "range", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{folder}/ranges"))
    laid = spark.read.parquet(f"{folder}/ranges")
    total = laid.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    block_size = max(int(block_size), -(-total // max_blocks))
    sources = laid.groupBy(F.col("from").alias("source")).agg(F.ceil(F.sum("size") / block_size).alias("blocks"))
    weighted = sources.join(weights.select(F.col("source").alias("known"), "weight"), F.col("source").eqNullSafe(F.col("known")), "left").select("source", "weight", "blocks")
    slot_table(weighted, period).write.parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots").select(F.col("source").alias("owner"), "block", "slot")

    inside = Window.partitionBy("from", "range").orderBy("hash", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.select(F.col("from").alias("owner"), F.col("range").alias("part"), "before")
    placed = (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("from").eqNullSafe(F.col("owner")) & (F.col("range") == F.col("part"))).drop("owner")
        .withColumn("place", F.col("before") + F.col("inside"))
        .withColumn("number", F.expr(f"place DIV {block_size}"))
        .join(slots, F.col("from").eqNullSafe(F.col("owner")) & (F.col("number") == F.col("block")))
    )
    return placed.select("row.*", "slot", "place").orderBy("slot", "place")


def smoothed_weights(documents: DataFrame, size: str | Column, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's total size to a power below one, which lifts small sources."""
    return documents.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(size), F.lit(exponent)).alias("weight"))
