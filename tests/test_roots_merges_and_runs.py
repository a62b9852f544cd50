"""Input roots written in every way, merged files, and checks of earlier runs, on small made-up rows and files."""

import datetime as dt
import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from linetally.plans.listing_queries import ingest_reconcile
from linetally.sources import read_lines
from linetally.sources.merging import read_merged_files, write_merged_files
from linetally.sources.tables import SCHEMAS

FILES = {"in/a.txt": "a1\na2\n", "in 2/b.txt": "b1\nb2\n", "n1/c.txt": "c1\n", "in/.x/h.txt": "h\n", "in/_y.txt": "y\n", ".own/d.txt": "d1\n"}
ROOTS = {
    "": {"a1", "a2", "b1", "b2", "c1"}, "/": {"a1", "a2", "b1", "b2", "c1"}, "/in": {"a1", "a2"}, "/in 2": {"b1", "b2"}, "//in//": {"a1", "a2"}, "/n1/../in": {"a1", "a2"},
    "/{in,n1}": {"a1", "a2", "c1"}, "/n[0-9]": {"c1"}, "/in*": {"a1", "a2", "b1", "b2"}, "/in?2/b.txt": {"b1", "b2"}, "/in/.x": {"h"}, "/.o*": {"d1"},
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    top = tmp_path_factory.mktemp("roots") / ".hid" / "_deep"
    for name, text in FILES.items():
        (top / name).parent.mkdir(parents=True, exist_ok=True)
        (top / name).write_text(text)
    return str(top)


def test_relative_and_nested_roots(spark, tree):
    relative = os.path.relpath(f"{tree}/in", os.getcwd())
    assert {r.line for r in read_lines(spark, relative).collect()} == {"a1", "a2"}
    assert {r.line for r in read_lines(spark, [f"{tree}/n1", f"{tree}/in/.x"]).collect()} == {"c1", "h"}


def test_merged_files_keep_every_byte(spark, scratch):
    rnd = random.Random(3)
    rows = []
    for path in ("hdfs://h:1/a/b c/2.txt", "hdfs://h:1/a/b c/10.txt", "hdfs://h:1/a/é%/x", "file:/a=1/_y", f"file:/{'long' * 80}/z", "hdfs://h:1/a/b c/sub/1"):
        for i in range(rnd.choice([1, 40, 300])):
            rows.append((path, i // 2 * 7, rnd.random(), rnd.choice(["", " ", "﻿x", "a\tb\r", "\r", "日本", "x" * 200, None])))
    rows = [(path, n, i, line) for i, (path, n, _, line) in enumerate(rows)]
    lines = spark.createDataFrame(rows, "path STRING, line_no BIGINT, line_id BIGINT, line STRING").repartition(5)
    write_merged_files(lines, f"{scratch}/m", file_bytes=1000, range_lines=50)

    wanted = defaultdict(list)
    for path, _, _, line in sorted((r for r in rows if r[3] is not None), key=lambda r: (r[0].encode(), *r[1:3])):
        wanted[path.rpartition("/")[0]].append(line)
    found = defaultdict(list)
    for r in read_merged_files(spark, f"{scratch}/m").orderBy("directory", "pos").collect():
        found[r.directory].append(r.line)
        assert r.pos == len(found[r.directory])
    assert found == wanted

    names = {r.folder: r.directory for r in spark.read.parquet(f"{scratch}/m/folders").collect()}
    for folder, directory in names.items():
        files = sorted(Path(f"{scratch}/m/text/folder={folder}").rglob("part-*"))
        content = b"".join(f.read_bytes() for f in files)
        assert content == "".join(f"{line}\n" for line in wanted[directory]).encode()
        assert len(files) <= -(-len(content) // 1000)
    with pytest.raises(FileExistsError):
        write_merged_files(lines, f"{scratch}/m")


def at(hour):
    return dt.datetime(2026, 10, 1, hour)


def write_table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_reconcile_knows_all_four_statuses(spark, scratch):
    def listed(i, path, length, modified, seen):
        return i, path, path.rpartition("/")[2], length, None, None, None, None, at(modified), at(seen)

    write_table(spark, scratch, "file_listing", [
        listed(1, "/d/new", 5, 1, 9), listed(2, "/d/same", 5, 1, 9), listed(3, "/d/same", 5, 3, 9), listed(4, "/d/changed", 5, 7, 9),
        listed(5, "/d/_hidden", 5, 1, 9), listed(6, "/d/empty", 0, 1, 9), listed(7, "/d/old", 5, 1, 8), listed(8, "/d/count", 5, 4, 9),
    ])
    write_table(spark, scratch, "text_lines", [(i, p, 1, 0, "x", at(1), at(h)) for i, (p, h) in enumerate([("/d/same", 2), ("/d/same", 3), ("/d/changed", 6), ("/d/empty", 2)])])
    write_table(spark, scratch, "number_lines", [(1, "/d/old", 1, "1", at(2))])
    write_table(spark, scratch, "count_lines", [(1, 1, "/d/count", 1, "a\t1", at(5))])
    assert {r.path: (r.status, r.loaded_at and r.loaded_at.hour) for r in ingest_reconcile(spark, scratch).collect()} == {
        "/d/new": ("missing", None), "/d/same": ("current", 3), "/d/changed": ("stale", 6), "/d/empty": ("gone", 2), "/d/old": ("gone", 2), "/d/count": ("current", 5),
    }
