"""Approximate counting with mergeable sketches.

Each sketch is built per input partition, so one pass over the data and a
shuffle of a few kilobytes per partition replace the exact aggregation's
shuffle of every distinct value.  The partial sketches are then merged in two
levels: first within salt buckets (the partition id modulo
``SKETCH_BUCKETS``), then per group.  A single-level aggregate would merge
every partition's sketch of a group in one task, which for a global estimate
or a very large group means hundreds of thousands of sketches in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision: 2^16 registers give a relative standard error of
# about 0.4%, so an estimate lands within 5% with overwhelming probability.
HLL_LG_K = 16

# Precision for one sketch per group (per file, say): 2^14 registers, about
# 0.8% relative standard error, so that many groups stay small in memory.
HLL_LG_K_PER_GROUP = 14

# Salt buckets for the first level of sketch merging.
SKETCH_BUCKETS = 512

# Frequent-items sketch size.  Its counts are off by at most about
# 3.5 / (0.75 * ITEMS_TRACKED) of the total, well inside 0.1% of all tokens.
ITEMS_TRACKED = 16384

# Precision of sketches that are intersected and subtracted: 2^14 hashes, so each
# estimate is off by about 0.8% of the distinct values that both sides hold together.
SET_LG_K = 14

# Size of quantile sketches: ranks are off by less than 0.2% with 99% confidence.
LENGTH_K = 2048


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def _salt() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(SKETCH_BUCKETS))


def approx_distinct_by(df: DataFrame, by: Sequence[str], col: str, out: str,
                       lg_k: int = HLL_LG_K_PER_GROUP) -> DataFrame:
    """Estimated distinct values of ``col`` per ``by`` group (NULLs ignored), as DOUBLE.

    With no ``by`` columns the result is one row for the whole input.
    """
    # The sketch leaves out empty strings, so none may be empty.
    value = F.concat(F.lit("="), F.col(col).cast("string"))
    level1 = df.groupBy(*by, _salt().alias("_salt")).agg(F.hll_sketch_agg(value, lg_k).alias("_sketch"))
    return level1.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out)
    )


def set_sketches_by(df: DataFrame, by: Sequence[str], col: str, out: str) -> DataFrame:
    """One sketch of the distinct non-NULL strings of ``col`` per ``by`` group, to intersect and subtract later."""
    # The sketch leaves out empty strings, so none may be empty.
    value = F.concat(F.lit("="), F.col(col))
    level1 = df.groupBy(*by, _salt().alias("_salt")).agg(F.theta_sketch_agg(value, SET_LG_K).alias("_sketch"))
    return level1.groupBy(*by).agg(F.theta_union_agg("_sketch", SET_LG_K).alias(out))


def quantile_sketches_by(df: DataFrame, by: Sequence[str], col: str, out: str, count: str) -> DataFrame:
    """One quantile sketch of the BIGINT column ``col`` per ``by`` group, and the exact number of rows as ``count``."""
    level1 = df.groupBy(*by, _salt().alias("_salt")).agg(
        F.kll_sketch_agg_bigint(col, LENGTH_K).alias("_sketch"), F.count(F.lit(1)).alias("_n"))
    return level1.groupBy(*by).agg(F.kll_merge_agg_bigint("_sketch", LENGTH_K).alias(out), F.sum("_n").alias(count))


def heavy_hitters(
    df: DataFrame,
    col: str,
    share: float = 0.01,
    out: str = "est_cnt",
    items_tracked: int = ITEMS_TRACKED,
) -> DataFrame:
    """Values of ``col`` that make up at least ``share`` of all rows, with estimated counts.

    One pass builds a frequent-items sketch and the row total per salt
    bucket; the bucket sketches are combined into one.  A value is reported
    when its estimate reaches three quarters of the threshold, which keeps
    every value at or above ``share`` and leaves out every value below half
    of it, given the sketch's error bound.
    """
    k = int(2 / share) + 1
    level1 = df.groupBy(_salt().alias("_salt")).agg(
        F.expr(f"approx_top_k_accumulate({col}, {items_tracked})").alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    summary = level1.agg(
        F.expr(f"approx_top_k_combine(_sketch, {items_tracked})").alias("_sketch"),
        F.sum("_n").alias("_total"),
    )
    items = summary.select("_total", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {k})")).alias("_it"))
    return items.select(
        F.col("_it.item").alias(col),
        F.col("_it.count").cast("double").alias(out),
        "_total",
    ).filter(F.col(out) >= F.lit(0.75 * share) * F.col("_total")).drop("_total")
