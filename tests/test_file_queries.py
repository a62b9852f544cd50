"""Redundant files, the word index, shared lines of directories, line lengths by day and merging of new runs."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from helpers import duckdb_rows
from linetally.plans import file_queries

MOMENT = dt.datetime(2024, 3, 1, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def write_files(spark, folder, files, table="text_lines"):
    """Store ``{path: lines}`` as a line table."""
    rows = [(i, path, no + 1, 0, line, MOMENT, MOMENT)
            for i, (path, no, line) in enumerate((p, n, x) for p, lines in files.items() for n, x in enumerate(lines))]
    schema = "line_id BIGINT, path STRING, line_no BIGINT, byte_offset BIGINT, line STRING, modified_at TIMESTAMP, ingested_at TIMESTAMP"
    rows = spark.createDataFrame(rows, schema)
    (rows if table == "text_lines" else rows.drop("byte_offset", "modified_at")).write.parquet(f"{folder}/{table}.parquet")


def test_redundant_files(spark, scratch):
    write_files(spark, scratch, {
        "/b": ["x", "y", "x"], "/a": ["y", "x"], "/c": ["x", "y", "z"], "/d": ["\ufeffz\rx", None, "y\r"],
        "/e": ["own", "x"], "/f": [""], "/g": [None], "/both": ["p"],
    })
    write_files(spark, scratch, {"/both": ["\ufeffp"], "/n": ["\ufeffp"]}, "number_lines")
    got = {r.path: (r.n_lines, r.n_only_here, r.covered_by) for r in file_queries.redundant_files(spark, scratch).collect()}
    assert got == {
        "/a": (2, 0, "/c"), "/b": (2, 0, "/a"), "/c": (3, 0, None), "/d": (3, 0, "/c"), "/e": (2, 1, None), "/f": (1, 1, None),
        # The mark is dropped at the start of a file only, so the second table's stays.
        "/both": (2, 1, None), "/n": (1, 0, "/both"),
    }


def test_looking_up_a_word_reads_few_files(spark, scratch):
    lines = spark.range(20_000).selectExpr("'/f' AS path", "id AS line_no", "concat('w', id % 5000, ' the') AS line")
    file_queries.write_word_index(lines, f"{scratch}/index", files=8)
    found = file_queries.read_word_index(spark, f"{scratch}/index", "w77")
    assert sorted(tuple(r) for r in found.collect()) == [("w77", "/f", n, 1) for n in (77, 5077, 10077, 15077)]
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,w77)]" in found._jdf.queryExecution().executedPlan().toString()
    assert found.select("_metadata.file_name").distinct().count() == 1
    # A very frequent word lies in several files.
    assert file_queries.read_word_index(spark, f"{scratch}/index", "the").select("_metadata.file_name").distinct().count() > 2


def test_directory_overlap(spark, data_dir):
    held = defaultdict(set)
    for path, line in duckdb_rows(data_dir, "SELECT DISTINCT path, line FROM text_lines WHERE line IS NOT NULL"):
        held[path.rpartition("/")[0]].add(line)
    got = {(r.dir_a, r.dir_b): (r.n_shared, r.n_only_a, r.n_only_b) for r in file_queries.directory_overlap(spark, data_dir).collect()}
    names = sorted(held, key=str.encode)
    assert set(got) == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for (a, b), estimates in got.items():
        allowed = 0.05 * len(held[a] | held[b])
        exact = len(held[a] & held[b]), len(held[a] - held[b]), len(held[b] - held[a])
        assert all(abs(e - x) <= allowed for e, x in zip(estimates, exact)), (a, b)


def test_line_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for day, n in duckdb_rows(data_dir, """SELECT CAST(timezone('UTC', ingested_at) AS DATE), strlen(line)
            FROM (SELECT DISTINCT ON (line_id) * FROM text_lines) WHERE line IS NOT NULL"""):
        lengths[day].append(n)
    got = file_queries.line_length_quantiles(spark, data_dir).collect()
    assert {(r.day, r.n_days) for r in got} == {(day, n) for day in lengths for n in (1, 7, 30)}
    for r in got:
        landed = [x for back in range(r.n_days) for x in lengths.get(r.day - dt.timedelta(back), [])]
        assert r.n_lines == len(landed)
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= estimate for x in landed) >= (q - 0.005) * len(landed)
            assert sum(x < estimate for x in landed) <= (q + 0.005) * len(landed)


def test_redundant_files_compare_numbers_instead_of_text(spark, scratch):
    write_files(spark, scratch, {"/a": ["x", "y"], "/b": ["x", "x"]})
    write_files(spark, scratch, {"/c": [""]}, "number_lines")
    found = file_queries.redundant_files(spark, scratch, f"{scratch}/work")
    assert sorted(tuple(r) for r in found.collect()) == [("/a", 2, 1, None), ("/b", 1, 0, "/a"), ("/c", 1, 1, None)]
    work = spark.read.parquet(f"{scratch}/work")
    assert dict(work.dtypes) == {"path": "string", "line": "bigint", "n_files": "bigint"}
    assert sorted((r.path, r.n_files) for r in work.collect()) == [("/a", 1), ("/a", 2), ("/b", 2), ("/c", 1)]


def test_word_index_has_more_files_for_more_lines(spark, scratch, monkeypatch):
    write_files(spark, scratch, {"/a": [f"w{i} w{i} all" for i in range(400)]})
    monkeypatch.setattr(file_queries, "LINES_PER_INDEX_FILE", 20)
    index = file_queries.word_index(spark, scratch, f"{scratch}/index")
    assert len(index.inputFiles()) > 15
    assert index.count() == 800 and index.filter("cnt = 2").count() == 400
