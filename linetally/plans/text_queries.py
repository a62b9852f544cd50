"""Queries over the ``text_lines`` table: word counts and their variants, line sets, profiles.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  Queries that count occurrences
read each ``line_id`` once, since re-delivered rows are copies; queries whose
answer is a set (distinct lines, distinct-word estimates) skip that
deduplication because copies cannot change a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import day_of, tokens
from linetally.operators import (
    approx_distinct_by,
    distinct_lines,
    heavy_hitters,
    once_per,
    tokenize,
    top_rows,
    union_distinct,
    with_sorted_position,
    word_count,
)
from linetally.operators.sketches import HLL_LG_K
from linetally.sources import (
    export_text,
    read_back,
    read_table,
    split_profile_of_lines,
    text_records,
    write_key_values,
    write_lines,
)
from linetally.sources.merging import read_merged_files, write_merged_files
from linetally.sources.storage import shared_work_dir

LINE_TABLES = ("text_lines", "number_lines", "count_lines")

# Most lines in a part file of the write-and-read-back jobs.
ROUND_TRIP_LINES_PER_FILE = 1_000_000


def text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)``: occurrences of every space-separated token, case and punctuation kept."""
    return word_count(text_records(spark, data_dir, "line"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: one row per token, with its 1-based position in the line."""
    recs = text_records(spark, data_dir, "line")
    return tokenize(recs, keep=["line_id"], pos="pos").select("line_id", "pos", "word")


def words_in_byte_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt, pos)``: word counts numbered in ascending UTF-8 byte order of the word."""
    return with_sorted_position(text_word_count(spark, data_dir), "word", "pos").select("word", "cnt", "pos")


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, word, cnt)``: word counts kept separately for each file."""
    return word_count(text_records(spark, data_dir, "path", "line"), by=["path"]).select("path", "word", "cnt")


def word_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, word, cnt)``: word counts per UTC day of ``modified_at`` (event time, late lines included)."""
    recs = text_records(spark, data_dir, "modified_at", "line").select(
        day_of(F.col("modified_at")).alias("day"), "line"
    )
    return word_count(recs, by=["day"]).select("day", "word", "cnt")


def top_k_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``(rank, word, cnt)``: the ``k`` most frequent words; ties by the word's bytes."""
    counts = text_word_count(spark, data_dir)
    return top_rows(counts, [F.desc("cnt"), F.asc("word")], k).select("rank", "word", "cnt")


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n_files, cnt)``: how many files hold each word, and its total count.

    Counting first per (word, file) and then per word avoids a distinct
    aggregate; a very common word spreads over its files at the first step.
    """
    per_file = word_count(text_records(spark, data_dir, "path", "line"), by=["path"])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def file_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, NULL lines, tokens, empty tokens, distinct words and longest line (code points).

    One pass over the deduplicated lines: each line becomes its tokens (at
    least one row, with a NULL word for a NULL or all-space line), and the
    line's own figures ride on its first row.  Counting per (file, word) and
    then per file gives every figure, the distinct words included, without a
    second read of the lines.
    """
    recs = text_records(spark, data_dir, "path", "line")
    rows = recs.select(
        "path",
        F.col("line").isNull().cast("int").alias("_null"),
        F.length("line").alias("_chars"),
        F.posexplode_outer(tokens(F.col("line"))).alias("_pos", "word"),
    )
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    per_word = rows.groupBy("path", "word").agg(
        F.count_if(first).alias("lines"),
        F.sum(F.when(first, F.col("_null")).otherwise(0)).alias("nulls"),
        F.max(F.when(first, F.col("_chars"))).alias("chars"),
        F.count("word").alias("toks"),
    )
    return per_word.groupBy("path").agg(
        F.sum("lines").cast("bigint").alias("n_lines"),
        F.sum("nulls").cast("bigint").alias("n_null"),
        F.sum("toks").cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("toks"))), F.lit(0)).cast("bigint").alias("n_empty_tokens"),
        F.count("word").alias("n_words"),
        F.coalesce(F.max("chars"), F.lit(0)).cast("bigint").alias("max_line_chars"),
    )


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line, n_lines, n_files)`` for every line value held by two or more line records."""
    recs = text_records(spark, data_dir, "path", "line").filter(F.col("line").isNotNull())
    per_file = recs.groupBy("line", "path").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_file.groupBy("line").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )
    return per_line.filter(F.col("n_lines") >= 2)


def text_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line)``: each distinct non-NULL line once, compared byte for byte."""
    return distinct_lines(read_table(spark, data_dir, "text_lines"), "line")


def line_tables_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line)``: set union of the lines of the text, number and count tables."""
    return union_distinct(*[read_table(spark, data_dir, t) for t in LINE_TABLES], col="line")


def approx_distinct_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_lines)``: estimated distinct lines across the three line tables, to size a union."""
    lines = [read_table(spark, data_dir, t).select("line") for t in LINE_TABLES]
    union = lines[0].unionByName(lines[1]).unionByName(lines[2])
    return approx_distinct_by(union, [], "line", "n_lines", HLL_LG_K)


def _words_all_rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Tokens of every stored row, re-deliveries included: fine for set-valued answers."""
    lines = read_table(spark, data_dir, "text_lines").select(*keep, "line").filter(F.col("line").isNotNull())
    return lines.select(*keep, F.explode_outer(tokens(F.col("line"))).alias("word"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_words)``: estimated number of distinct words."""
    return approx_distinct_by(_words_all_rows(spark, data_dir), [], "word", "n_words", HLL_LG_K)


def approx_distinct_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, n_words)``: estimated distinct words of each file with a non-NULL line."""
    return approx_distinct_by(_words_all_rows(spark, data_dir, "path"), ["path"], "word", "n_words")


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """``(word, est_cnt)``: words making up at least ``share`` of all tokens, with estimated counts."""
    words = tokenize(text_records(spark, data_dir, "line"))
    return heavy_hitters(words, "word", share=share)


# Lines that land more than this long after their modification time are late.
LATE_AFTER_SECONDS = 86_400


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, n_lines, n_late, max_lag_seconds)``: how late each file's lines landed.

    A line's lag is ``ingested_at`` minus ``modified_at``.  ``n_late`` counts
    lines that landed more than a day late, and ``max_lag_seconds`` is the
    largest lag (0 when no line landed after its modification time).  This
    tells how much lateness an event-time window on ``modified_at`` must
    allow before it closes.
    """
    recs = text_records(spark, data_dir, "path", "modified_at", "ingested_at")
    lag = F.greatest((F.unix_micros("ingested_at") - F.unix_micros("modified_at")) / F.lit(1_000_000), F.lit(0))
    return recs.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("n_late"),
        F.floor(F.max(lag)).cast("bigint").alias("max_lag_seconds"),
    )


def split_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, split_start, n_lines)``: lines starting in each 128 MiB split of each file."""
    return split_profile_of_lines(text_records(spark, data_dir, "path", "byte_offset"))


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ``text_lines`` with each ``line_id`` once to ``out`` and return the written table.

    Every column is kept as it is, NULL lines included.  Running it on its own
    output gives the same rows.
    """
    out = out or shared_work_dir(spark, "text_lines_clean")
    table = read_table(spark, data_dir, "text_lines")
    once_per(table, "line_id").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def word_counts_as_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write word counts as raw ``word<TAB>count`` lines and return the lines read back."""
    out = out or shared_work_dir(spark, "word_counts_text")
    write_key_values(text_word_count(spark, data_dir), out, "word", "cnt",
                     max_records_per_file=ROUND_TRIP_LINES_PER_FILE)
    return read_back(spark, out).select("line")


def distinct_lines_as_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each distinct line as one bare text line and return the lines read back."""
    out = out or shared_work_dir(spark, "distinct_lines_text")
    write_lines(text_distinct_lines(spark, data_dir), out, "line", max_records_per_file=ROUND_TRIP_LINES_PER_FILE)
    return read_back(spark, out).select("line")


def export_lines_by_ingest_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Unload stored lines to text, one ``day=YYYY-MM-DD`` directory per UTC ingest day.

    Returns the written files read back as ``(day, line)``.
    """
    out = out or shared_work_dir(spark, "lines_by_day")
    recs = text_records(spark, data_dir, "ingested_at", "line").select(
        F.date_format(day_of(F.col("ingested_at")), "yyyy-MM-dd").alias("day"), "line"
    )
    export_text(recs, out, "line", partition_by=["day"], max_records_per_file=ROUND_TRIP_LINES_PER_FILE)
    back = read_back(spark, out)
    return back.select(F.regexp_extract("path", r"/day=([^/]*)/[^/]*$", 1).alias("day"), "line")


def merge_small_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the text files of each directory into few large ones below ``out``.

    Returns them read back as ``(directory, pos, line)``.
    """
    out = out or shared_work_dir(spark, "merged_files")
    write_merged_files(text_records(spark, data_dir, "path", "line_no", "line"), out)
    return read_merged_files(spark, out)


# Expected-result SQL (DuckDB dialect, tables as views under their own names) stating
# what each query above returns.  The tests compare the Spark results with them.

# Each text record once, then one row per token with its 1-based position.
TEXT_TOKENS_CTE = """
recs AS (SELECT DISTINCT ON (line_id) line_id, path, line, modified_at, ingested_at FROM text_lines),
toks AS (
    SELECT line_id, path, modified_at,
           unnest(string_split(rtrim(line, ' '), ' ')) AS word,
           generate_subscripts(string_split(rtrim(line, ' '), ' '), 1) AS pos
    FROM recs
    WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
),
wc AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word)"""

WORD_COUNT_SQL = f"WITH {TEXT_TOKENS_CTE} SELECT word, cnt FROM wc"

TOKENS_SQL = f"WITH {TEXT_TOKENS_CTE} SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks"

WORDS_IN_BYTE_ORDER_SQL = f"WITH {TEXT_TOKENS_CTE} SELECT word, cnt, row_number() OVER (ORDER BY word) AS pos FROM wc"

WORD_COUNT_BY_FILE_SQL = f"WITH {TEXT_TOKENS_CTE} SELECT path, word, count(*) AS cnt FROM toks GROUP BY path, word"

WORD_COUNT_BY_DAY_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, word, count(*) AS cnt FROM toks GROUP BY 1, 2"""

TOP_WORDS_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM wc ORDER BY cnt DESC, word LIMIT 5"""

WORD_FILE_FREQUENCY_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT word, count(DISTINCT path) AS n_files, count(*) AS cnt FROM toks GROUP BY word"""

FILE_LINE_PROFILE_SQL = f"""WITH {TEXT_TOKENS_CTE},
l AS (SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS n_null,
             CAST(coalesce(max(length(line)), 0) AS BIGINT) AS max_line_chars
      FROM recs GROUP BY path),
t AS (SELECT path, count(*) AS n_tokens, count(*) FILTER (WHERE word = '') AS n_empty_tokens,
             count(DISTINCT word) AS n_words
      FROM toks GROUP BY path)
SELECT l.path, n_lines, n_null, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_empty_tokens, 0) AS n_empty_tokens,
       coalesce(n_words, 0) AS n_words, max_line_chars
FROM l LEFT JOIN t ON l.path = t.path"""

DUPLICATE_LINES_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT line, count(*) AS n_lines, count(DISTINCT path) AS n_files
FROM recs WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM text_lines WHERE line IS NOT NULL"

LINE_TABLES_UNION_SQL = """SELECT line FROM text_lines WHERE line IS NOT NULL
UNION SELECT line FROM number_lines WHERE line IS NOT NULL
UNION SELECT line FROM count_lines WHERE line IS NOT NULL"""

SPLIT_PROFILE_SQL = """SELECT path, CAST(floor(byte_offset / 134217728) * 134217728 AS BIGINT) AS split_start,
       count(DISTINCT line_id) AS n_lines
FROM text_lines GROUP BY 1, 2"""

DEDUPED_TEXT_LINES_SQL = "SELECT DISTINCT line_id, path, line_no, byte_offset, line, modified_at, ingested_at FROM text_lines"

WORD_COUNT_LINES_SQL = f"WITH {TEXT_TOKENS_CTE} SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM wc"

LINES_BY_INGEST_DAY_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS day, line FROM recs WHERE line IS NOT NULL"""

ARRIVAL_LAG_SQL = """WITH recs AS (SELECT DISTINCT ON (line_id) path, modified_at, ingested_at FROM text_lines),
lags AS (SELECT path, greatest((epoch_us(ingested_at) - epoch_us(modified_at)) / 1000000.0, 0) AS lag FROM recs)
SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE lag > 86400) AS n_late,
       CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY path"""

MERGED_FILES_SQL = r"""WITH recs AS (SELECT DISTINCT ON (line_id) * FROM text_lines),
dirs AS (SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory FROM recs WHERE line IS NOT NULL)
SELECT directory, row_number() OVER (PARTITION BY directory ORDER BY path, line_no, line_id) AS pos, line FROM dirs"""
