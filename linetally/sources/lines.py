"""Line scans of text files, and ingest of text files into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import decode_file_uri, hidden_below
from linetally.sources.storage import root_paths

# A file source forgets files that are older than this, next to the newest one,
# and never reads those that it has not seen.  Files may keep old timestamps
# when they are copied, so none is ever too old.  The price is that the source
# remembers the name of every file it has read.
MAX_FILE_AGE = "36500d"


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """One row ``(path, line)`` per line of every file under ``paths``.

    ``paths`` may name files or directories on any Hadoop file system
    (``file:``, ``hdfs:``, object stores); several are passed as a list, never
    as one comma-joined string.  The schema is fixed (no inference).  LF, CRLF
    and a lone CR each end a line, a leading byte-order mark is dropped,
    ``.gz`` files are decompressed, and files or directories whose names start
    with ``_`` or ``.`` are skipped.  With ``recursive`` every sub-directory is
    read and ``k=v`` directory names are not turned into columns.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(_as_list(paths))
    rows = df.select(decode_file_uri(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))
    return rows.filter(~hidden_below("path", root_paths(spark, paths)))


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(path, line_no, line)``: ``read_lines`` plus each line's 1-based number within its file.

    A large file is read as several splits in parallel.  Inside a scan task
    the lines of one split are read in file order and take consecutive
    ``monotonically_increasing_id`` values, so a line's number is its id
    minus the first id of its split, plus the number of lines in the file's
    earlier splits.  Those come from a table with one row per split, joined
    back.  Spark broadcasts that table
    if it is small.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(_as_list(paths))
    raw = df.select(
        decode_file_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).filter(~hidden_below("path", root_paths(spark, paths)))
    splits = raw.groupBy("path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["path", "_split"])
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    return numbered.select("path", line_no.cast("bigint").alias("line_no"), "line")


def read_written_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(path, _split, _id, line)`` of text that a sink wrote; ``_id`` ascends within a split.

    Lines end at LF only, so CR and TAB stay.  The reader still drops a
    byte-order mark at the start of a file.  A file that lost one is three bytes
    longer than its lines, and gets it back.
    """
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(_as_list(paths))
    rows = df.select(
        decode_file_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    files = rows.groupBy("path").agg(
        F.min(F.when(F.col("_split") == 0, F.col("_id"))).alias("_at"), (F.max("_size") - F.sum(F.octet_length("line") + 1)).alias("_lost")
    )
    marked = files.filter(F.col("_lost") == 3).select(F.col("path").alias("_marked"), "_at")
    joined = rows.join(marked, (F.col("path") == F.col("_marked")) & (F.col("_id") == F.col("_at")), "left")
    line = F.when(F.col("_at").isNotNull(), F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line"))
    return joined.select("path", "_split", "_id", line.alias("line"))


def read_lf_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read written text back byte for byte, split at LF only, as ``(path, line)``.

    The line scan would also end lines at CR and drop a byte-order mark at the
    start of a file.  Large files are read in splits, like any text.
    """
    return read_written_lines(spark, paths).select("path", "line")


def read_output_numbered(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)``: a job's output lines numbered through its part files taken in name order.

    Lines are split at LF only, as ``read_lf_lines`` does.
    """
    return number_output_lines(read_written_lines(spark, path)).select("pos", "line")


def number_output_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Add ``pos``, each line's 1-based position through the files taken in name order, to what ``read_written_lines`` gives.

    Files are numbered separately for each value of the columns ``by``, which must
    be the same for all lines of a file.  Each split's first position comes from a
    table with one row per split.
    """
    splits = lines.groupBy(*by, "path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    pos = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    return lines.join(offsets, ["path", "_split"]).withColumn("pos", pos.cast("bigint"))


def ingest_text(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    mode: str = "errorifexists",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the text files under ``src`` into a Parquet table at ``dst`` as ``(path, line)``.

    Each row keeps the line and the full URI of the file it came from.

    With ``checkpoint`` the load is incremental: a Structured Streaming file
    source run with the ``availableNow`` trigger reads only files it has not
    read before, and the file sink commits each batch in the table's
    ``_spark_metadata`` log.  A run that stops half-way is finished by the
    next one without losing or repeating a file's lines, and files landing
    later are added by later runs.  ``src`` must then be a single root (a
    glob is allowed); ``max_files_per_trigger`` cuts a large backlog into
    several committed batches.

    Without ``checkpoint`` the whole of ``src`` is loaded in one batch job
    through Spark's commit protocol into a new table; an existing ``dst`` is
    refused by default, so a run never adds to or removes an earlier one.

    Returns the table as written.
    """
    if checkpoint is None:
        read_lines(spark, src).write.mode(mode).parquet(dst)
        return spark.read.parquet(dst)
    if not isinstance(src, str):
        raise ValueError("an incremental ingest reads one root path")
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(src)
    rows = stream.select(decode_file_uri(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))
    rows = rows.filter(~hidden_below("path", root_paths(spark, src)))
    query = (
        rows.writeStream.format("parquet")
        .option("path", dst)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(dst)
