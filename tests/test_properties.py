"""Seeded property tests: Spark's tokens and strict integers against plain-Python models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.functions import strict_int, strict_long, tokens


def split_rule(line: str) -> list[str]:
    """Plain-Python model of the split rule: drop trailing spaces, split at each space."""
    trimmed = line.rstrip(" ")
    if line and not trimmed:
        return []
    return trimmed.split(" ")


def int_rule(token: str, bits: int):
    if not re.fullmatch(r"[+-]?[0-9]+", token, flags=re.ASCII):
        return None
    value = int(token)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


LINES = st.lists(st.text(alphabet=" \tab\r,Ｘé\U0001f600", max_size=12), min_size=1, max_size=60)
TOKENS = st.lists(
    st.one_of(
        st.integers(min_value=-(2**40), max_value=2**40).map(str),
        st.text(alphabet="+-0123456789 \t.e٣７", max_size=8),
        st.sampled_from(["2147483647", "2147483648", "-2147483648", "-2147483649", "007", "-0", "+", ""]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokens_match_the_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    assert got == {i: split_rule(s) for i, s in enumerate(lines)}


@settings(max_examples=15, deadline=None)
@given(TOKENS)
def test_strict_integers_match_the_model(spark, toks):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(toks)], "i int, w string")
    got = {r.i: (r.a, r.b) for r in df.select("i", strict_int("w").alias("a"), strict_long("w").alias("b")).collect()}
    assert got == {i: (int_rule(s, 32), int_rule(s, 64)) for i, s in enumerate(toks)}


COUNT_LINES = st.lists(st.text(alphabet="ab\t 0123456789+-x", max_size=10), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(COUNT_LINES)
def test_last_tab_split_matches_rpartition(spark, lines):
    from linetally.functions import last_tab_split

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    has_tab, word, count = last_tab_split("line")
    got = {r.i: (r.h, r.w, r.c) for r in df.select("i", has_tab.alias("h"), word.alias("w"), count.alias("c")).collect()}
    expected = {}
    for i, s in enumerate(lines):
        head, sep, tail = s.rpartition("\t")
        expected[i] = (True, head, tail) if sep else (False, None, None)
    assert got == expected


GROUPED = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-20, 20) | st.none()), max_size=80)


WORDS = st.lists(st.text(alphabet="aAz0 é～\U0001f600\t", max_size=4), unique=True, max_size=60)


@settings(max_examples=8, deadline=None)
@given(WORDS, st.integers(1, 5))
def test_sorted_positions_match_brute_force(spark, words, parts):
    from linetally.operators import with_sorted_position

    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(parts)
    got = {r.word: r.pos for r in with_sorted_position(df, "word").collect()}
    ordered = sorted(words, key=lambda w: w.encode("utf-8"))
    assert got == {w: i + 1 for i, w in enumerate(ordered)}
