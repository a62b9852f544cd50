"""DataFrame-in, DataFrame-out operators; compose them with ``DataFrame.transform``."""

from linetally.operators.aggregate import (
    distinct_lines,
    once_per,
    sum_by_key,
    union_distinct,
    word_count,
)
from linetally.operators.ordering import sort_by_key, with_sorted_position
from linetally.operators.sketches import approx_distinct, approx_distinct_by, heavy_hitters
from linetally.operators.tokens import explode_lines, parse_ints, split_valid_ints, tokenize

__all__ = [
    "approx_distinct",
    "approx_distinct_by",
    "distinct_lines",
    "explode_lines",
    "heavy_hitters",
    "once_per",
    "parse_ints",
    "sort_by_key",
    "split_valid_ints",
    "tokenize",
    "union_distinct",
    "with_sorted_position",
    "word_count",
]
