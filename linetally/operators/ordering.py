"""Sorting by key and numbering rows in sorted order.

Keys sort by their UTF-8 bytes, which is Spark's default string order: the
empty string first, digits before upper case, upper case before lower case,
and characters beyond U+FFFF after all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.sources.storage import shared_root


def sort_by_key(df: DataFrame, key: str, single_file: bool = False) -> DataFrame:
    """Sort ``df`` by ``key`` for writing.

    By default the result is range-partitioned, so part files taken in name
    order are sorted as a whole and the sort runs on every executor.
    ``single_file`` sends everything through one task instead; only use it
    when one sorted file is required.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(key)
    return df.orderBy(key)


def with_sorted_position(df: DataFrame, key: str, pos: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based position of each row when sorted by ``key``.

    A global ``row_number()`` window would put every row into one task.  Here
    the rows are range-partitioned by ``key`` and sorted within each range.
    ``monotonically_increasing_id`` then holds the range in its upper bits and
    the row's index inside its range in its lower 33 bits, which in a sorted
    range is its local position, with no further shuffle.  A per-range offset
    (one row per range, so its size is bounded by the partition count) is
    broadcast and added.  ``key`` must be unique and non-NULL.

    The numbered ranges are checkpointed to the shared checkpoint folder first
    (an eager job), so the positions and the range sizes come from the very
    same rows even if a task is retried.
    """
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    numbered = ranged.select(
        *df.columns,
        F.shiftright(F.col("_id"), 33).alias("_range"),
        (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"),
    )
    sizes = numbered.groupBy("_range").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(pos))


def with_stored_position(stored: DataFrame, pos: str = "position") -> DataFrame:
    """Add ``pos``, the 1-based position of each row in a Parquet table that was written in sorted order.

    Spark reads files by size and in splits, so rows do not come back in the
    order in which they were written.  It is recovered from the numbers in the
    names of the part files and each row's place in its file.  Only the row
    counts of the files are brought together.
    """
    file = F.col("_metadata.file_name")
    numbers = [F.regexp_extract("_file", pattern, 1).cast("bigint") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    sizes = stored.groupBy(file.alias("_file")).agg(F.count("*").alias("_n"))
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = stored.select(*(F.col(f"`{c}`") for c in stored.columns if c != pos), file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(F.broadcast(offsets), "_file").withColumn(pos, F.col("_offset") + F.col("_row") + 1).drop("_file", "_offset", "_row")
