"""Packing the many small text files of each directory into few large ones.

The merged files lie in a new folder:

* ``text/folder=<key>/file=<number>/``: one text file each, in order of their numbers;
* ``folders``: a Parquet table ``(folder, directory)`` with the directory behind each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import parent_directory
from linetally.sources.inventory import SPLIT_BYTES
from linetally.sources.lines import number_output_lines, read_written_lines
from linetally.sources.storage import refuse_existing

# Line numbers whose sizes are summed up in one window.  A file is cut into such
# ranges, so that a very large one is shared out between tasks.
RANGE_LINES = 100_000


def write_merged_files(lines: DataFrame, out: str, file_bytes: int = SPLIT_BYTES, range_lines: int = RANGE_LINES) -> None:
    """Write ``lines (path, line_no, line_id, line)`` to new files below ``out``, at most one per started ``file_bytes`` of a directory.

    Files follow each other by the bytes of their path, their lines by ``line_no``,
    then ``line_id``.  Every line is stored byte for byte and ends with LF.  NULL
    lines are left out.  A line belongs to the new file in whose share of the
    directory's bytes it starts, so a file is larger than that only by its last line.
    """
    refuse_existing(lines.sparkSession, out)
    sized = lines.filter("line IS NOT NULL").select(
        parent_directory("path").alias("directory"), "path", F.expr(f"line_no DIV {int(range_lines)}").alias("range"),
        "line_no", "line_id", "line", (F.octet_length("line") + F.lit(1)).cast("bigint").alias("size"),
    )
    # Only the sums of whole ranges are ordered for each directory.
    earlier = Window.partitionBy("directory").orderBy("path", "range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("directory", "path", "range").agg(F.sum("size").alias("size"))
    starts = sums.select("path", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("path", "range").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts, ["path", "range"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    number = F.lpad(F.expr(f"start DIV {int(file_bytes)}").cast("string"), 10, "0")
    (placed.select(_key("directory"), F.coalesce(number, F.lit("")).alias("file"), "path", "line_no", "line_id", "line")
     .repartition("folder", "file").sortWithinPartitions("folder", "file", "path", "line_no", "line_id")
     .select("folder", "file", "line").write.partitionBy("folder", "file").text(f"{out}/text"))
    sums.select(_key("directory"), "directory").distinct().write.parquet(f"{out}/folders")


def _key(directory: str):
    # Directory names may be too long for one name, or hold any character.
    return F.coalesce(F.md5(directory), F.lit("")).alias("folder")


def read_merged_files(spark: SparkSession, out: str) -> DataFrame:
    """``(directory, pos, line)``: the merged lines with their 1-based position in their directory's new files, taken in order."""
    lines = read_written_lines(spark, f"{out}/text").withColumn("folder", F.regexp_extract("path", "/folder=([^/]*)/", 1))
    numbered = number_output_lines(lines, "folder")
    return numbered.join(spark.read.schema("folder STRING, directory STRING").parquet(f"{out}/folders"), "folder").select("directory", "pos", "line")
