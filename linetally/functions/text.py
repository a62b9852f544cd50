"""Column expressions for line-oriented text.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions._col import as_col

# The token separator: exactly one U+0020 SPACE. TAB, CR and every other
# character are ordinary token characters.
SPACE = " "


def tokens(line: Column | str) -> Column:
    """The tokens of a line, as ``array<string>``.

    The rule is the classic ``String.split(" ")`` one: trailing spaces are
    removed, then the line is split at every single space.  So an empty line
    holds one empty token, a non-empty line of only spaces holds none, and
    leading or doubled spaces give empty tokens.  A NULL line gives NULL.
    """
    c = as_col(line)
    trimmed = F.rtrim(c)
    return (
        F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE, -1))
    )


def lines_of(text: Column | str) -> Column:
    """Cut a multi-line text at every LF into ``array<string>``.

    Nothing else ends a line: a CR stays in the line.  A trailing LF yields a
    final empty line, as the text holds one.
    """
    return F.split(as_col(text), "\n", -1)


def cut_at_returns(line: Column | str) -> Column:
    """Cut a stored line at every CR into ``array<string>``, as a line scan does.

    A CR ends a line, so one at the end gives no further line.
    """
    return F.split(F.regexp_replace(as_col(line), r"\r\z", ""), "\r", -1)


def day_of(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def last_tab_split(line: Column | str) -> tuple[Column, Column, Column]:
    """Split a ``word<TAB>count`` line at its last TAB.

    Returns ``(has_tab, word, count_text)``.  The word may be empty or hold
    TABs itself; only the last TAB separates it from the count.
    """
    c = as_col(line)
    has_tab = F.instr(c, "\t") > 0
    count_text = F.substring_index(c, "\t", -1)
    word = F.left(c, F.length(c) - F.length(count_text) - F.lit(1))
    return has_tab, F.when(has_tab, word), F.when(has_tab, count_text)
