"""Estimates within their stated error, and the physical plans the operators promise."""

import os

import pytest

from helpers import duckdb_rows
from linetally.plans import text_queries


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_words(spark, data_dir):
    est = text_queries.approx_distinct_words(spark, data_dir).first().n_words
    exact = duckdb_rows(data_dir, f"WITH {text_queries.TEXT_TOKENS_CTE} SELECT count(DISTINCT word) FROM toks")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_words_by_file(spark, data_dir):
    est = {r.path: r.n_words for r in text_queries.approx_distinct_words_by_file(spark, data_dir).collect()}
    exact = dict(duckdb_rows(data_dir, f"""WITH {text_queries.TEXT_TOKENS_CTE}
        SELECT r.path, count(DISTINCT t.word) FROM recs r LEFT JOIN toks t ON r.line_id = t.line_id
        WHERE r.line IS NOT NULL GROUP BY r.path"""))
    assert set(est) == set(exact)
    for path, n in exact.items():
        assert abs(est[path] - n) <= 0.05 * n, path


def test_approx_distinct_lines(spark, data_dir):
    est = text_queries.approx_distinct_line_count(spark, data_dir).first().n_lines
    exact = len(duckdb_rows(data_dir, text_queries.LINE_TABLES_UNION_SQL))
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words(spark, data_dir):
    got = {r.word: r.est_cnt for r in text_queries.approx_top_words(spark, data_dir).collect()}
    counts = dict(duckdb_rows(data_dir, text_queries.WORD_COUNT_SQL))
    total = sum(counts.values())
    for word, cnt in counts.items():
        if cnt >= 0.01 * total:
            assert word in got, word
        if cnt < 0.005 * total:
            assert word not in got, word
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total, word


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_jvm_only_with_partial_aggregation(spark, data_root):
    df = text_queries.text_word_count(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = text_queries.text_word_count(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_tokens_do_not_depend_on_partitioning(spark, data_root):
    base = text_queries.text_word_count(spark, os.path.join(data_root, "odd"))
    expected = sorted(tuple(r) for r in base.collect())
    for n in (1, 3):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            got = sorted(tuple(r) for r in text_queries.text_word_count(spark, os.path.join(data_root, "odd")).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == expected
    assert sum(c for _, c in expected) == text_queries.tokenize_lines(spark, os.path.join(data_root, "odd")).count()


def test_line_numbering_does_not_shuffle_lines(spark, tmp_path):
    from linetally.sources import read_numbered_lines

    (tmp_path / "a.txt").write_bytes(b"x\ny\n")
    plan = read_numbered_lines(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    # Lines meet the small per-split table in a broadcast join; no window numbers them.
    assert "BroadcastHashJoin" in plan and "Window [row_number()" not in plan


def test_sorted_positions_read_the_checkpoint_without_a_window(spark):
    from linetally.operators import with_sorted_position

    df = spark.createDataFrame([(w,) for w in "dbca"], "word string")
    plan = with_sorted_position(df, "word")._jdf.queryExecution().sparkPlan().toString()
    assert "row_number" not in plan and "BroadcastHashJoin" in plan
