"""Access to the Parquet line tables, with the cleaning every query needs first.

The line tables record files the way a distributed file system holds them:

* ``text_lines``  — one row per line of a text file (``line_id``, ``path``,
  ``line_no``, ``byte_offset``, ``line``, ``modified_at``, ``ingested_at``);
* ``number_lines`` — one row per line of a file of integers;
* ``count_lines`` — one row per line of an earlier word-count output;
* ``file_listing`` — one row per file per listing snapshot;
* ``run_inputs``, ``run_outputs`` — the input files of word-count runs, and the lines these runs wrote.

Late re-deliveries repeat a whole row, id included, so "each record once"
means one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.aggregate import once_per


# The line tables' schemas, in column order.  Reading with a fixed schema
# skips the job that would infer it from the Parquet footers, and makes a
# table of the wrong shape fail at once.
SCHEMAS = {
    "text_lines": "line_id BIGINT, path STRING, line_no BIGINT, byte_offset BIGINT, line STRING, "
                  "modified_at TIMESTAMP, ingested_at TIMESTAMP",
    "number_lines": "line_id BIGINT, path STRING, line_no BIGINT, line STRING, ingested_at TIMESTAMP",
    "count_lines": "record_id BIGINT, run_id BIGINT, part_file STRING, line_no BIGINT, line STRING, "
                   "written_at TIMESTAMP",
    "file_listing": "file_id BIGINT, path STRING, name STRING, length BIGINT, block_size BIGINT, replication INT, "
                    "permission STRING, owner STRING, modified_at TIMESTAMP, listed_at TIMESTAMP",
    "run_inputs": "input_id BIGINT, run_id BIGINT, path STRING",
    "run_outputs": "record_id BIGINT, run_id BIGINT, part_file STRING, line_no BIGINT, line STRING, written_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir`` (with its fixed schema when it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_records(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """``text_lines`` with each ``line_id`` once, projected to ``cols`` (plus ``line_id``).

    Projecting before deduplicating keeps the shuffle to the columns a query
    uses.
    """
    df = read_table(spark, data_dir, "text_lines")
    keep = ["line_id", *[c for c in cols if c != "line_id"]]
    return once_per(df.select(*keep), "line_id")


def number_records(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """``number_lines`` with each ``line_id`` once, projected to ``cols`` (plus ``line_id``)."""
    df = read_table(spark, data_dir, "number_lines")
    keep = ["line_id", *[c for c in cols if c != "line_id"]]
    return once_per(df.select(*keep), "line_id")


def count_records(spark: SparkSession, data_dir: str, *cols: str, table: str = "count_lines") -> DataFrame:
    """``count_lines``, or another table of its form, with each ``record_id`` once, projected to ``cols`` (plus ``record_id``)."""
    df = read_table(spark, data_dir, table)
    keep = ["record_id", *[c for c in cols if c != "record_id"]]
    return once_per(df.select(*keep), "record_id")
