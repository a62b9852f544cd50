"""Row-producing operators: lines to tokens, tokens to integers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions import int_or_fail, lines_of, strict_int, tokens


def explode_lines(df: DataFrame, text: str = "text", keep: Sequence[str] = (), out: str = "line") -> DataFrame:
    """One row per LF-separated line of a multi-line text column; NULL texts give no rows."""
    return df.select(*keep, F.explode(lines_of(F.col(text))).alias(out))


def tokenize(
    df: DataFrame,
    col: str = "line",
    keep: Sequence[str] = (),
    out: str = "word",
    pos: str | None = None,
) -> DataFrame:
    """One row per space-separated token of ``col`` (see ``functions.tokens``).

    ``keep`` columns are carried along.  When ``pos`` is given, the token's
    1-based position in its line is added under that name.  NULL lines give no
    rows, and so do lines made only of spaces.
    """
    if pos is None:
        return df.select(*keep, F.explode(tokens(F.col(col))).alias(out))
    exploded = df.select(*keep, F.posexplode(tokens(F.col(col))).alias("_pos", out))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos), out)


def parse_ints(df: DataFrame, col: str = "word", out: str = "n", keep: Sequence[str] = ()) -> DataFrame:
    """Strictly parse ``col`` into a 32-bit ``out``; any invalid token fails the query.

    NULL tokens are dropped.  Other columns of ``keep`` are carried along.
    """
    return df.filter(F.col(col).isNotNull()).select(*keep, int_or_fail(F.col(col)).alias(out))


def split_valid_ints(df: DataFrame, col: str = "word", out: str = "n") -> tuple[DataFrame, DataFrame]:
    """Split tokens into ``(valid, invalid)``.

    ``valid`` gains the parsed value ``out`` (INT) and drops ``col``; ``invalid``
    keeps every column unchanged, so its rows say where each rejected token was.
    Both are lazy views of the same input, so a caller that writes both reads it twice
    unless it persists the input first.
    """
    parsed = df.withColumn("_n", strict_int(F.col(col)))
    valid = parsed.filter(F.col("_n").isNotNull()).drop(col).withColumnRenamed("_n", out)
    invalid = parsed.filter(F.col("_n").isNull() & F.col(col).isNotNull()).drop("_n")
    return valid, invalid
