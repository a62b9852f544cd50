"""Streaming jobs across stops and restarts, and re-runnable upserts, on small made-up rows."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from linetally.plans import listing_queries

TEXT_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("path", StringType()), StructField("line_no", LongType()),
    StructField("byte_offset", LongType()), StructField("line", StringType()),
    StructField("modified_at", TimestampType()), StructField("ingested_at", TimestampType()),
])

T0 = dt.datetime(2026, 10, 1)


def text_rows(ids_lines, minute0):
    return [(i, "file:/x.txt", i, 0, line, T0, T0 + dt.timedelta(minutes=minute0 + k))
            for k, (i, line) in enumerate(ids_lines)]


def land(spark, landing, name, rows):
    spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


NUM_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("path", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("ingested_at", TimestampType()),
])


COUNT_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("run_id", LongType()), StructField("part_file", StringType()),
    StructField("line_no", LongType()), StructField("line", StringType()), StructField("written_at", TimestampType()),
])


def count_rows(run, lines):
    return [(run * 100 + i, run, f"file:/run-{run}/part-r-00000", i + 1, line, T0 + dt.timedelta(days=run))
            for i, line in enumerate(lines)]


LISTING_SCHEMA = ("file_id long, path string, name string, length long, block_size long, replication int, "
                  "permission string, owner string, modified_at timestamp, listed_at timestamp")


def test_upsert_inventory_is_idempotent(spark, scratch):
    day = dt.timedelta(days=1)
    rows = [(1, "hdfs://h/a", "a", 5, None, None, None, None, T0, T0),
            (2, "hdfs://h/b", "b", 7, None, None, None, None, T0, T0),
            (3, "hdfs://h/a", "a", 9, None, None, None, None, T0 + day, T0 + day)]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    table = f"{scratch}/inv"
    listing_queries.upsert_inventory(spark, df.filter("file_id < 3"), table)
    listing_queries.upsert_inventory(spark, df, table)
    again = listing_queries.upsert_inventory(spark, df, table)
    got = sorted((r.path, r.length, r.first_listed_at, r.last_listed_at, r.deleted) for r in again.collect())
    assert got == [("hdfs://h/a", 9, T0, T0 + day, False), ("hdfs://h/b", 7, T0, T0, True)]
