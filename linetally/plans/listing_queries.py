"""Queries over ``file_listing``, the table of recursive listing snapshots."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import top_rows
from linetally.sources import (
    directory_usage,
    inventory_of_snapshot,
    latest_snapshot,
    merge_snapshots,
    read_table,
    small_files,
    visible_files,
)
from linetally.sources.storage import publish, published, shared_work_dir


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, name, length)``: visible non-empty files of the latest listing."""
    return inventory_of_snapshot(_listing(spark, data_dir))


def directory_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(directory, n_files, total_bytes)``: files directly inside each directory, latest listing."""
    return directory_usage(_listing(spark, data_dir))


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(directory, n_small, small_bytes)``: files shorter than their block, per directory."""
    return small_files(_listing(spark, data_dir))


def largest_files(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``(rank, path, length)``: the ``n`` largest visible files of the latest listing."""
    snap = visible_files(latest_snapshot(_listing(spark, data_dir))).select("path", "length")
    return top_rows(snap, [F.desc("length"), F.asc("path")], n).select("rank", "path", "length")


def inventory_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, length, modified_at, first_listed_at, last_listed_at, deleted)`` per path."""
    return merge_snapshots(_listing(spark, data_dir))


def inventory_upsert_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fold every listing snapshot into a persistent inventory table keyed by path, and return it.

    Returns ``(path, length, modified_at, first_listed_at, last_listed_at, deleted)``.
    """
    table = table or shared_work_dir(spark, "inventory")
    merged = upsert_inventory(spark, _listing(spark, data_dir), table)
    return merged.select("path", "length", "modified_at", "first_listed_at", "last_listed_at", "deleted")


def current_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest published version of a versioned table, or None if there is none."""
    versions = published(spark, f"{table}/published")
    return spark.read.parquet(f"{table}/versions/{versions[-1]}") if versions else None


def upsert_inventory(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Fold listing snapshots into the persistent inventory at ``table`` and return the new inventory.

    The table keeps, per path, its current observation with the ``file_id``
    and ``listed_at`` it came from, so an old inventory and new snapshots
    combine with the same max/min rules as raw snapshots: applying a snapshot
    twice changes nothing.  Each merge writes a new version to a folder of its
    own and publishes it when all of it is there.  Readers take the newest
    published version (``current_version``), so a merge stopped half-way leaves
    the previous one current.
    """
    rows = snapshots.select("file_id", "path", "length", "modified_at", "listed_at",
                            F.col("listed_at").alias("first_listed_at"))
    old = current_version(spark, table)
    version = f"{len(published(spark, f'{table}/published')) + 1:08d}-{uuid.uuid4().hex}"
    if old is not None:
        rows = rows.unionByName(old.select("file_id", "path", "length", "modified_at",
                                           F.col("last_listed_at").alias("listed_at"), "first_listed_at"))
    newest = rows.select(F.max("listed_at")).scalar()
    merged = rows.groupBy("path").agg(
        F.max_by(F.struct("length", "modified_at", "file_id"), F.struct("listed_at", "file_id")).alias("_cur"),
        F.min("first_listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    ).select(
        "path",
        F.col("_cur.file_id").alias("file_id"),
        F.col("_cur.length").alias("length"),
        F.col("_cur.modified_at").alias("modified_at"),
        "first_listed_at",
        "last_listed_at",
        (F.col("last_listed_at") < F.lit(newest)).alias("deleted"),
    )
    merged.write.parquet(f"{table}/versions/{version}")
    publish(spark, f"{table}/published", version)
    return current_version(spark, table)


def ingest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, status, loaded_at)``: how the latest listing and the loaded line tables agree, file by file.

    ``missing`` files are to be loaded, ``stale`` ones (changed after their last row
    landed) to be loaded again and ``gone`` ones to be dropped; the others are
    ``current``.  Hidden and empty files need no load.
    """
    listed = visible_files(latest_snapshot(read_table(spark, data_dir, "file_listing"))).filter("length > 0").select("path", "modified_at")
    tables = [("text_lines", "path", "ingested_at"), ("number_lines", "path", "ingested_at"), ("count_lines", "part_file", "written_at")]
    landed = [read_table(spark, data_dir, name).select(F.col(path).alias("path"), F.col(at).alias("at")) for name, path, at in tables]
    loaded = reduce(DataFrame.unionAll, landed).groupBy("path").agg(F.max("at").alias("loaded_at"))
    status = (
        F.when(F.col("loaded_at").isNull(), "missing").when(F.col("modified_at").isNull(), "gone")
        .when(F.col("modified_at") > F.col("loaded_at"), "stale").otherwise("current")
    )
    return listed.join(loaded, "path", "full").select("path", status.alias("status"), "loaded_at")


# Expected-result SQL (DuckDB dialect) for the queries above.

# The newest snapshot, one row per path (largest file_id), with a hidden flag.
LATEST_SNAPSHOT_CTE = r"""
snap AS (
    SELECT path, arg_max(name, file_id) AS name, arg_max(length, file_id) AS length,
           arg_max(block_size, file_id) AS block_size, arg_max(modified_at, file_id) AS modified_at
    FROM file_listing WHERE listed_at = (SELECT max(listed_at) FROM file_listing) GROUP BY path
),
snapv AS (
    SELECT *, regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', ''), '(^|/)[_.]') AS hidden,
           regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory
    FROM snap
)"""

CURRENT_INVENTORY_SQL = f"WITH {LATEST_SNAPSHOT_CTE} SELECT path, name, length FROM snapv WHERE NOT hidden AND length > 0"

DIRECTORY_USAGE_SQL = f"""WITH {LATEST_SNAPSHOT_CTE}
SELECT directory, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes FROM snapv GROUP BY directory"""

SMALL_FILES_SQL = f"""WITH {LATEST_SNAPSHOT_CTE}
SELECT directory, count(*) AS n_small, CAST(sum(length) AS BIGINT) AS small_bytes
FROM snapv WHERE length > 0 AND length < block_size GROUP BY directory"""

LARGEST_FILES_SQL = f"""WITH {LATEST_SNAPSHOT_CTE}
SELECT CAST(row_number() OVER (ORDER BY length DESC, path) AS INTEGER) AS rank, path, length
FROM snapv WHERE NOT hidden ORDER BY length DESC, path LIMIT 5"""

SNAPSHOT_MERGE_SQL = """SELECT path,
       arg_max(length, (listed_at, file_id)) AS length,
       arg_max(modified_at, (listed_at, file_id)) AS modified_at,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
       max(listed_at) < (SELECT max(listed_at) FROM file_listing) AS deleted
FROM file_listing GROUP BY path"""

INGEST_RECONCILE_SQL = f"""WITH {LATEST_SNAPSHOT_CTE},
loaded AS (SELECT path, max(landed_at) AS loaded_at FROM (
               SELECT path, ingested_at AS landed_at FROM text_lines UNION ALL SELECT path, ingested_at FROM number_lines
               UNION ALL SELECT part_file, written_at FROM count_lines) GROUP BY path),
listed AS (SELECT path, modified_at FROM snapv WHERE NOT hidden AND length > 0)
SELECT path, CASE WHEN loaded_at IS NULL THEN 'missing' WHEN modified_at IS NULL THEN 'gone'
                  WHEN modified_at > loaded_at THEN 'stale' ELSE 'current' END AS status, loaded_at
FROM listed FULL JOIN loaded USING (path)"""
