"""Column expressions: tokenising, strict number parsing and file-path helpers."""

from linetally.functions.numbers import INTEGER_SHAPE, int_or_fail, strict_int, strict_long
from linetally.functions.paths import base_name, decode_file_uri, hidden_below, is_hidden, parent_directory
from linetally.functions.text import cut_at_returns, day_of, last_tab_split, lines_of, tokens

__all__ = [
    "INTEGER_SHAPE",
    "base_name",
    "cut_at_returns",
    "day_of",
    "decode_file_uri",
    "int_or_fail",
    "is_hidden",
    "last_tab_split",
    "lines_of",
    "parent_directory",
    "strict_int",
    "strict_long",
    "tokens",
]
