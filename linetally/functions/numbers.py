"""Strict integer parsing of text tokens.

A token is a valid integer when it is an optional ``+`` or ``-`` followed by
ASCII digits only, and its value fits the target width.  Leading zeros are
allowed and ``-0`` is 0.  Whitespace, TABs, decimals, exponents, thousands
separators, hex, full-width and other non-ASCII digits are all invalid, and so
is the empty token.

Spark's own cast is laxer (it trims whitespace), so the shape is checked with a
regular expression first and the cast only decides the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions._col import as_col

# Optional sign, then one or more ASCII digits, anchored at the very start and
# end of the string (``$`` would also match before a final line break).
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"


def strict_int(token: Column | str) -> Column:
    """The token's value as INT, or NULL when it is not a valid 32-bit integer."""
    c = as_col(token)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))


def strict_long(token: Column | str) -> Column:
    """The token's value as BIGINT, or NULL when it is not a valid 64-bit integer."""
    c = as_col(token)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def int_or_fail(token: Column | str, what: str = "integer token") -> Column:
    """The token's 32-bit value; evaluating it on an invalid token fails the query.

    NULL tokens stay NULL.  The error is raised when the value is computed, so
    a plan that never reads the column (``count()`` after a projection that
    prunes it) will not raise.
    """
    c = as_col(token)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            strict_int(c),
            F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))).cast("int"),
        )
    )
