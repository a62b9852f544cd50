"""Grouping operators: counting, summing, deduplicating and set union.

Each groups with ``groupBy``/``distinct``, so Spark plans a partial aggregate
before every shuffle: hot keys (a word that is a third of all tokens) are
collapsed inside each map task and never pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.tokens import tokenize


def once_per(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per ``key``, for tables whose repeated keys are whole-row copies.

    Because copies agree on every column, a ``distinct`` over the row (which
    must include ``key``) keeps exactly one row per key.  It plans as a hash
    aggregate with a map-side partial step, so a key repeated millions of times
    is collapsed before the shuffle.  (``dropDuplicates(key)`` would keep a
    ``first`` value per column, which for strings plans as a sort aggregate.)
    """
    missing = [k for k in ([key] if isinstance(key, str) else key) if k not in df.columns]
    if missing:
        raise ValueError(f"once_per needs its key columns in the row: {missing}")
    return df.distinct()


def word_count(df: DataFrame, col: str = "line", by: Sequence[str] = (), out: str = "cnt") -> DataFrame:
    """Occurrences of each token of ``col``, optionally per ``by`` columns."""
    words = tokenize(df, col, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum ``value`` per ``key`` as BIGINT; NULL values are ignored, a NULL key is its own group."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def distinct_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Each non-NULL value of ``col`` once, compared byte for byte."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def union_distinct(*dfs: DataFrame, col: str = "line") -> DataFrame:
    """SQL ``UNION`` of one string column from every input: duplicates go within and across inputs."""
    if not dfs:
        raise ValueError("union_distinct needs at least one input")
    parts = [d.select(F.col(col).alias(col)).filter(F.col(col).isNotNull()) for d in dfs]
    return reduce(DataFrame.unionByName, parts).distinct()
