"""Operators on small hand-built rows, including the edge cases the tables rarely hold."""

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.functions import last_tab_split, strict_int, strict_long, tokens
from linetally.operators import (
    distinct_lines,
    parse_ints,
    sort_by_key,
    sum_by_key,
    tokenize,
    union_distinct,
    with_sorted_position,
    word_count,
)

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    ("  a", ["", "", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x\r", ["x\r"]),
    ("　a", ["　a"]),
]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_tokens_follow_the_split_rule(spark):
    df = lines_df(spark, [c for c, _ in TOKEN_CASES] + [None])
    got = [r[0] for r in df.select(tokens("line")).collect()]
    assert got == [t for _, t in TOKEN_CASES] + [None]


def test_word_count_over_edge_lines(spark):
    df = lines_df(spark, ["a b", "a  b", "  a", "a  ", "", "   ", "a\tb", "A a,", None])
    got = {r["word"]: r["cnt"] for r in word_count(df).collect()}
    assert got == {"": 4, "A": 1, "a": 4, "a\tb": 1, "a,": 1, "b": 2}


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(1, "  a"), (2, "x y")], "id long, line string")
    got = sorted(tuple(r) for r in tokenize(df, keep=["id"], pos="pos").collect())
    assert got == [(1, 1, ""), (1, 2, ""), (1, 3, "a"), (2, 1, "x"), (2, 2, "y")]


@pytest.mark.parametrize(
    "token,value",
    [("7", 7), ("+7", 7), ("007", 7), ("-7", -7), ("-0", 0), ("2147483647", 2147483647),
     ("-2147483648", -2147483648), ("-0000000000000000000000000042", -42)],
)
def test_strict_int_accepts(spark, token, value):
    assert spark.createDataFrame([(token,)], "w string").select(strict_int("w")).first()[0] == value


@pytest.mark.parametrize(
    "token", ["", "abc", "1.0", "1e3", "7\t", "7\n", " 7", "2147483648", "７", "٧", "3,000", "0x1F", "+", "-"]
)
def test_strict_int_rejects(spark, token):
    df = spark.createDataFrame([(token,)], "w string")
    assert df.select(strict_int("w")).first()[0] is None
    with pytest.raises(PySparkException):
        parse_ints(df, "w").collect()


def test_parse_ints_drops_null_tokens(spark):
    df = spark.createDataFrame([("5",), (None,)], "w string")
    assert [r.n for r in parse_ints(df, "w").collect()] == [5]


def test_strict_long_range(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("-9223372036854775808",)], "w string")
    assert [r[0] for r in df.select(strict_long("w")).collect()] == [9223372036854775807, None, -9223372036854775808]


def test_union_and_distinct_lines(spark):
    left = lines_df(spark, ["b", "a", "a", "", None])
    right = lines_df(spark, ["a", "A", "a ", ""])
    assert sorted(r.line for r in union_distinct(left, right).collect()) == ["", "A", "a", "a ", "b"]
    assert sorted(r.line for r in union_distinct(right, left, left).collect()) == ["", "A", "a", "a ", "b"]
    assert sorted(r.line for r in distinct_lines(left).collect()) == ["", "a", "b"]


def test_sum_by_key_widens(spark):
    df = spark.createDataFrame([("x", 2147483647), ("x", 1), ("y", -2), (None, 3)], "key string, value int")
    got = {r.key: r.total for r in sum_by_key(df, "key", "value").collect()}
    assert got == {"x": 2147483648, "y": -2, None: 3}


BYTE_ORDER = ["", "10", "9", "B", "b", "é", "～", "\U0001f600"]


def test_keys_sort_by_utf8_bytes(spark):
    df = spark.createDataFrame([(k,) for k in reversed(BYTE_ORDER)], "key string")
    assert [r.key for r in sort_by_key(df, "key").collect()] == BYTE_ORDER
    assert [r.key for r in sort_by_key(df, "key", single_file=True).collect()] == BYTE_ORDER


def test_sorted_positions_any_partitioning(spark):
    words = [f"w{i:05d}" for i in range(2000)] + BYTE_ORDER
    expected = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = {r.word: r.pos for r in with_sorted_position(df, "word").collect()}
    assert got == expected


def test_last_tab_split(spark):
    rows = ["a\t3", "\t5", "a\tb\t7", "no tab", "", "x\t"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    has_tab, word, count = last_tab_split("line")
    got = [tuple(r) for r in df.select(has_tab, word, count).collect()]
    assert got == [(True, "a", "3"), (True, "", "5"), (True, "a\tb", "7"), (False, None, None),
                   (False, None, None), (True, "x", "")]


def test_counts_sum_to_token_total(spark, data_root):
    from linetally.plans import text_queries

    data_dir = os.path.join(data_root, "sf0.01")
    counts = text_queries.text_word_count(spark, data_dir)
    n_tokens = text_queries.tokenize_lines(spark, data_dir).count()
    assert counts.agg(F.sum("cnt")).first()[0] == n_tokens
    from linetally.sources import text_records

    first, second = text_records(spark, data_dir, "line").randomSplit([0.5, 0.5], seed=3)
    both = word_count(first).unionByName(word_count(second))
    merged = {r.word: r.total for r in sum_by_key(both, "word", "cnt").collect()}
    assert merged == {r.word: r.cnt for r in counts.collect()}


PATHS = [
    # (uri, hidden, directory, name)
    ("hdfs://nn:8020/a/b.txt", False, "hdfs://nn:8020/a", "b.txt"),
    ("hdfs://nn:8020/a/_SUCCESS", True, "hdfs://nn:8020/a", "_SUCCESS"),
    ("hdfs://nn:8020/_temporary/0/x", True, "hdfs://nn:8020/_temporary/0", "x"),
    ("file:/srv/.staging/x.txt", True, "file:/srv/.staging", "x.txt"),
    ("file:/srv/a_b/x_.txt", False, "file:/srv/a_b", "x_.txt"),
    ("s3a://bucket/k=v/.part.crc", True, "s3a://bucket/k=v", ".part.crc"),
    ("s3a://_bucket/a", False, "s3a://_bucket", "a"),
]


def test_path_helpers(spark):
    from linetally.functions import base_name, is_hidden, parent_directory

    df = spark.createDataFrame([(p,) for p, *_ in PATHS], "p string")
    got = [tuple(r) for r in df.select("p", is_hidden("p"), parent_directory("p"), base_name("p")).collect()]
    assert got == PATHS


def test_decode_file_uri_keeps_plus(spark):
    from linetally.functions import decode_file_uri

    df = spark.createDataFrame([("file:/a%20b/c+d%25e.txt",)], "p string")
    assert df.select(decode_file_uri("p")).first()[0] == "file:/a b/c+d%e.txt"


def test_distinct_estimates_count_the_empty_word(spark):
    from linetally.operators import approx_distinct_by

    rows = spark.createDataFrame([("e", ""), ("e", ""), ("f", ""), ("f", "a"), ("f", "b"), ("f", None)], "path string, word string")
    assert {r.path: round(r.n) for r in approx_distinct_by(rows, ["path"], "word", "n").collect()} == {"e": 1, "f": 3}
