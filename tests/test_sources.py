"""Line scans, raw text sinks, round trips and live file listings on small files the tests write."""

import gzip
import os
import time
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from linetally.sources import (
    ingest_text,
    read_lines,
    read_numbered_lines,
)


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def lines_of(spark, path):
    return [r.line for r in read_lines(spark, path).collect()]


@pytest.mark.parametrize(
    "data,expected",
    [
        (b"a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
        (b"\xef\xbb\xbfa\nb\n", ["a", "b"]),
        (b"", []),
    ],
)
def test_line_scan_rules(spark, scratch, data, expected):
    write(f"{scratch}/f.txt", data)
    assert lines_of(spark, f"{scratch}/f.txt") == expected


def test_line_scan_reads_gzip(spark, scratch):
    write(f"{scratch}/plain/a.txt", b"x y\nz\n")
    write(f"{scratch}/zipped/a.txt.gz", gzip.compress(b"x y\nz\n"))
    assert lines_of(spark, f"{scratch}/zipped") == lines_of(spark, f"{scratch}/plain") == ["x y", "z"]


def test_line_scan_missing_path_raises(spark, scratch):
    with pytest.raises(PySparkException):
        read_lines(spark, f"{scratch}/nothing-here").collect()


TREE = {"a.txt": b"a\nb\n", "b.txt": b"b\nc", "empty.txt": b"", "_h": b"h\n", ".d": b"d\n", "sub/c.txt": b"z\n"}


def make_tree(root):
    for name, data in TREE.items():
        write(os.path.join(root, name), data)


def test_file_tree_scan_skips_hidden(spark, scratch):
    make_tree(f"{scratch}/tree")
    assert sorted(lines_of(spark, f"{scratch}/tree")) == ["a", "b", "b", "c", "z"]
    flat = read_lines(spark, f"{scratch}/tree", recursive=False).collect()
    assert sorted(r.line for r in flat) == ["a", "b", "b", "c"]


def test_paths_keep_spaces_and_plus(spark, scratch):
    write(f"{scratch}/d k=v/x y+z.txt", b"q\n")
    (row,) = read_lines(spark, f"{scratch}/d k=v").collect()
    assert row.path.endswith("/d k=v/x y+z.txt") and row.line == "q"


def test_incremental_ingest_adds_new_files_once(spark, scratch):
    make_tree(f"{scratch}/tree")
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    assert sorted(r.line for r in ingest_text(spark, f"{scratch}/tree", table, checkpoint=ck).collect()) == [
        "a", "b", "b", "c", "z"]
    write(f"{scratch}/tree/later/d.txt.gz", gzip.compress(b"d\n\n"))
    ingest_text(spark, f"{scratch}/tree", table, checkpoint=ck, max_files_per_trigger=1)
    again = ingest_text(spark, f"{scratch}/tree", table, checkpoint=ck)
    assert sorted(r.line for r in again.collect()) == ["", "a", "b", "b", "c", "d", "z"]
    assert {r.path.rsplit("/", 1)[-1] for r in again.collect()} == {"a.txt", "b.txt", "c.txt", "d.txt.gz"}


def test_cli_as_a_process(scratch):
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    write(f"{scratch}/in/a.txt", b"x y x\n")
    env = {**os.environ, "PYTHONPATH": repo}
    base = [sys.executable, "-m", "linetally.cli", "-D", "spark.ui.enabled=false", "-D", "spark.master=local[2]"]
    ok = subprocess.run(base + ["wordcount", f"{scratch}/in", f"{scratch}/out"], env=env, capture_output=True,
                        timeout=300)
    assert ok.returncode == 0, ok.stderr[-2000:]
    again = subprocess.run(base + ["wordcount", f"{scratch}/in", f"{scratch}/out"], env=env, capture_output=True,
                           timeout=300)
    assert again.returncode == 1
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))
    assert b"".join(open(f"{scratch}/out/{p}", "rb").read() for p in parts) == b"x\t2\ny\t1\n"


def test_line_numbers_across_splits_and_packed_files(spark, scratch):
    write(f"{scratch}/m/big.txt", b"".join(b"%09d\n" % i for i in range(300)))
    for k in range(5):
        write(f"{scratch}/m/small{k}.txt", b"".join(b"s%d-%d\n" % (k, i) for i in range(k + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_numbered_lines(spark, f"{scratch}/m").collect()
        got = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in rows}
        expected = {("big.txt", i + 1): "%09d" % i for i in range(300)}
        for k in range(5):
            expected.update({(f"small{k}.txt", i + 1): f"s{k}-{i}" for i in range(k + 1)})
        assert got == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_incremental_ingest_reads_files_with_old_timestamps(spark, scratch):
    write(f"{scratch}/in/new.txt", b"new\n")
    ingest_text(spark, f"{scratch}/in", f"{scratch}/t", checkpoint=f"{scratch}/c")
    write(f"{scratch}/in/old.txt", b"old\n")
    month_ago = time.time() - 30 * 86_400
    os.utime(f"{scratch}/in/old.txt", (month_ago, month_ago))
    assert {r.line for r in ingest_text(spark, f"{scratch}/in", f"{scratch}/t", checkpoint=f"{scratch}/c").collect()} == {"new", "old"}


def test_exported_brands_keep_special_characters(spark, scratch):
    from linetally.plans.shared_queries import export_part_names

    rows = [("", "u"), ("a/b", "x"), ("50%", "y"), ("x%41", "z"), ("c d+e", "v"), (None, "w")]
    spark.createDataFrame(rows, "p_brand string, p_name string").write.parquet(f"{scratch}/part.parquet")
    assert Counter(tuple(r) for r in export_part_names(spark, scratch).collect()) == Counter(rows)
