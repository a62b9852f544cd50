"""Queries that compare or index whole files: shared lines, redundant files, a word index, line lengths by day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import cut_at_returns, day_of, parent_directory
from linetally.operators import once_per, word_count
from linetally.operators.sketches import LENGTH_K, quantile_sketches_by, set_sketches_by
from linetally.sources import read_table, text_records
from linetally.sources.storage import shared_work_dir

BYTE_ORDER_MARK = "\ufeff"

# Directories are dealt to this many blocks, and each pair of blocks is compared in its own group.
DIRECTORY_BLOCKS = 16

# Lines whose words make up one file of a word index, on average.
LINES_PER_INDEX_FILE = 100_000


def file_lines(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("text_lines",), copies: bool = False) -> DataFrame:
    """``(path, line_no, line)``: the lines of each stored file as a line scan reads them.

    A CR ends a line too, and a byte-order mark at the start of a file is dropped.
    A path that several tables hold is one file, in the order of ``tables``.  NULL
    lines are left out.  With ``copies``, re-delivered lines stay, for callers that
    drop equal lines themselves.
    """
    stored = reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, table).filter("line IS NOT NULL").select(
            F.lit(number).alias("part"), "path", "line_no", "line_id", "line")
        for number, table in enumerate(tables)
    ])
    recs = stored if copies else once_per(stored, ["part", "line_id"])
    place, has_mark = ["part", "line_no", "line_id"], F.startswith("line", F.lit(BYTE_ORDER_MARK))
    start = F.min(F.struct(*place, has_mark.alias("marked"))).alias("start")
    marked = stored.groupBy("path").agg(start).filter("start.marked").select("path", "start.*")
    # Few lines begin with a mark, and only these must know whether their file starts with them.
    text = F.when(F.col("marked"), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    unmarked = recs.filter(has_mark).join(marked, ["path", *place], "left").select("path", "line_no", text.alias("line"))
    placed = recs.filter(~has_mark).select("path", "line_no", "line").unionByName(unmarked)
    return placed.select("path", "line_no", F.explode(cut_at_returns("line")).alias("line"))


def directory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(dir_a, dir_b, n_shared, n_only_a, n_only_b)``: estimated distinct lines that two directories share, or only one holds.

    Each directory's lines are read once, into a sketch of bounded size.  The
    sketches of every two directories are then intersected and subtracted.
    """
    lines = read_table(spark, data_dir, "text_lines").filter("line IS NOT NULL")
    sketches = set_sketches_by(lines.select(parent_directory("path").alias("directory"), "line"), ["directory"], "line", "lines")
    own = F.pmod(F.xxhash64("directory"), F.lit(DIRECTORY_BLOCKS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BLOCKS - 1)))
    a = sketches.select(F.col("directory").alias("dir_a"), F.col("lines").alias("a"), own.alias("row"), every.alias("column"))
    b = sketches.select(F.col("directory").alias("dir_b"), F.col("lines").alias("b"), every.alias("row"), own.alias("column"))
    return a.join(b, ["row", "column"]).filter("dir_a < dir_b").select(
        "dir_a", "dir_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("n_shared"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).cast("double").alias("n_only_a"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).cast("double").alias("n_only_b"),
    )


def redundant_files(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``(path, n_lines, n_only_here, covered_by)``: files whose distinct lines another file holds as well.

    ``n_only_here`` counts the lines that no other file holds.  ``covered_by`` is
    the smallest path of a file that holds all lines of this one and has more, or
    equally many and a smaller path.  Leaving out every covered file loses no line.

    Files with equal sets of lines (compared by 128 bits of hashes) are first taken
    together, so copies are never compared with each other.  A larger set can only
    hold a file's lines if it holds the rarest of them; these sets alone are compared
    line by line.  Each distinct line gets a number, and ``(path, line, n_files)``
    with these numbers is written to ``work`` once, so the text itself is compared only there.
    """
    work = work or shared_work_dir(spark, "lines_by_file")
    write_numbered_lines(file_lines(spark, data_dir, ("text_lines", "number_lines"), copies=True), work)
    held = spark.read.schema("path STRING, line BIGINT, n_files BIGINT").parquet(work)

    content = ["n_lines", "hash_a", "hash_b"]
    files = held.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line")).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "line")).alias("hash_b"),
        F.count_if(F.col("n_files") == 1).alias("n_only_here"),
    )
    sets = files.groupBy(*content).agg(F.min("path").alias("first"), F.max("n_only_here").alias("n_own"))

    # A line that one file alone holds says nothing about other files.
    members = held.filter("n_files > 1").join(sets.select(F.col("first").alias("path"), "n_lines", "n_own"), "path")
    common = members.groupBy("line").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    # A set with a line of its own has no larger set around it.
    inner = members.filter("n_own = 0")
    rarest = inner.join(common, "line", "left").groupBy("path", "n_lines").agg(
        F.min(F.struct(F.coalesce("n_sets", F.lit(1)).alias("n_sets"), "line")).alias("rarest")
    ).filter("rarest.n_sets > 1").select("path", "n_lines", F.col("rarest.line").alias("line"))
    larger = members.select("line", F.col("path").alias("other"), F.col("n_lines").alias("n_other"))
    tried = rarest.join(larger, "line").filter("n_other > n_lines").select("path", "n_lines", "other")
    shared = tried.join(inner.select("path", "line"), "path").join(larger.select("other", "line"), ["other", "line"])
    around = shared.groupBy("path", "n_lines", "other").agg(F.count("*").alias("n")).filter("n = n_lines")
    around = around.groupBy(F.col("path").alias("first")).agg(F.min("other").alias("around"))

    return files.join(sets.drop("n_own"), content).join(around, "first", "left").select(
        "path", "n_lines", "n_only_here",
        F.least(F.when(F.col("first") != F.col("path"), F.col("first")), F.col("around")).alias("covered_by"),
    )


def write_numbered_lines(lines: DataFrame, out: str) -> None:
    """Write ``(path, line, n_files)`` to ``out``: which files hold a line, by a number for each distinct line, and how many they are."""
    # All rows of a line lie in one partition, where the first one's place becomes its number.
    by_line = lines.select("path", "line").distinct().repartition("line").withColumn("_row", F.monotonically_increasing_id())
    same = Window.partitionBy("line")
    numbered = by_line.select("path", F.min("_row").over(same).alias("number"), F.count("*").over(same).alias("n_files"))
    numbered.withColumnRenamed("number", "line").write.parquet(out)


def write_word_index(lines: DataFrame, out: str, files: int | None = None) -> None:
    """Write ``(word, path, line_no, cnt)`` of ``lines (path, line_no, line)`` to ``out``, sorted by word over all its files.

    A word's rows lie side by side, so a reader that looks for one word skips all
    other files and pages by their smallest and largest word.  A very frequent word
    is shared out between files by path and line number.  Lines are dealt to as many
    tasks as files before their words are counted, so a task's memory depends on the lines for each file.
    """
    key, tasks = ["word", "path", "line_no"], [files] if files else []
    counts = word_count(lines.repartition(*tasks, "path", "line_no"), by=["path", "line_no"]).select(*key, "cnt")
    counts.repartitionByRange(*tasks, *key).sortWithinPartitions(*key).write.parquet(out)


def read_word_index(spark: SparkSession, index: str, word: str | None = None) -> DataFrame:
    """``(word, path, line_no, cnt)`` from a written index: all of it, or the lines that hold ``word``."""
    rows = spark.read.schema("word STRING, path STRING, line_no BIGINT, cnt BIGINT").parquet(index)
    return rows if word is None else rows.filter(F.col("word") == F.lit(word))


def word_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write an index of the words of all text files to ``out`` and return it read back as ``(word, path, line_no, cnt)``."""
    out = out or shared_work_dir(spark, "word_index")
    n_lines = read_table(spark, data_dir, "text_lines").count()
    write_word_index(file_lines(spark, data_dir), out, max(spark.sparkContext.defaultParallelism, n_lines // LINES_PER_INDEX_FILE))
    return read_word_index(spark, out)


def write_length_summaries(lines: DataFrame, out: str) -> None:
    """Write one row per UTC day of ``ingested_at`` to ``out``: ``(day, n_lines, lengths)``, a sketch of its lines' lengths in bytes."""
    lengths = lines.filter("line IS NOT NULL").select(
        day_of("ingested_at").alias("day"), F.octet_length("line").cast("bigint").alias("length"))
    quantile_sketches_by(lengths, ["day"], "length", "lengths", "n_lines").write.parquet(out)


def length_quantiles(summaries: DataFrame, n_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """``(day, n_days, n_lines, p50, p90, p99)`` from daily summaries alone, for the ``n_days`` days that end with each day they hold."""
    spans = summaries.withColumn("n_days", F.explode(F.array(*map(F.lit, n_days))))
    reach = F.explode(F.sequence("day", F.expr("date_add(day, n_days - 1)")))
    merged = (
        spans.select("n_days", "n_lines", "lengths", reach.alias("day"))
        .join(summaries.select("day"), "day", "left_semi")
        .groupBy("day", "n_days")
        .agg(F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_bigint("lengths", LENGTH_K).alias("lengths"))
    )
    return merged.select("day", "n_days", "n_lines", *(
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(q / 100)).cast("double").alias(f"p{q}") for q in (50, 90, 99)
    ))


def line_length_quantiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily summaries of line length to ``out`` and return quantiles for the 1, 7 and 30 days up to each day."""
    out = out or shared_work_dir(spark, "line_lengths")
    write_length_summaries(text_records(spark, data_dir, "ingested_at", "line"), out)
    return length_quantiles(spark.read.schema("day DATE, lengths BINARY, n_lines BIGINT").parquet(out))


# Expected-result SQL (DuckDB dialect) for the exact queries above.

# The stored lines of text files, and of number files.
TEXT_STORED = "SELECT 0 AS part, * FROM (SELECT DISTINCT ON (line_id) path, line_no, line_id, line FROM text_lines WHERE line IS NOT NULL)"
NUMBERS_STORED = "SELECT 1 AS part, * FROM (SELECT DISTINCT ON (line_id) path, line_no, line_id, line FROM number_lines WHERE line IS NOT NULL)"

# The lines that a line scan makes of the stored ones.
FILE_LINES_CTE = """
placed AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY part, line_no, line_id) AS pos FROM stored),
unmarked AS (SELECT path, line_no, CASE WHEN pos = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line FROM placed),
flines AS (SELECT path, line_no, unnest(string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, -1) ELSE line END, chr(13))) AS line
           FROM unmarked)"""

# Compares every two files that share a line.
REDUNDANT_FILES_SQL = f"""WITH stored AS ({TEXT_STORED} UNION ALL {NUMBERS_STORED}), {FILE_LINES_CTE},
l AS (SELECT DISTINCT path, line FROM flines),
n AS (SELECT path, count(*) AS n_lines FROM l GROUP BY path),
own AS (SELECT path, count(*) AS n FROM (SELECT min(path) AS path FROM l GROUP BY line HAVING count(*) = 1) GROUP BY path),
both_hold AS (SELECT a.path, b.path AS other, count(*) AS n FROM l a JOIN l b ON a.line = b.line AND a.path <> b.path GROUP BY ALL),
covers AS (SELECT s.path, min(s.other) AS covered_by FROM both_hold s JOIN n a ON a.path = s.path JOIN n b ON b.path = s.other
           WHERE s.n = a.n_lines AND (b.n_lines > a.n_lines OR (b.n_lines = a.n_lines AND b.path < a.path)) GROUP BY s.path)
SELECT n.path, n.n_lines, coalesce(own.n, 0) AS n_only_here, covered_by
FROM n LEFT JOIN own ON own.path = n.path LEFT JOIN covers ON covers.path = n.path"""

WORD_INDEX_SQL = f"""WITH stored AS ({TEXT_STORED}), {FILE_LINES_CTE}
SELECT word, path, line_no, count(*) AS cnt FROM (
    SELECT path, line_no, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM flines WHERE line = '' OR rtrim(line, ' ') <> '')
GROUP BY ALL"""
