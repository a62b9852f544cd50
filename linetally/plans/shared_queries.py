"""The core operators applied to other tables: ``documents``, ``benchmark`` and ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import explode_lines, sum_by_key, union_distinct, word_count
from linetally.sources import export_text, read_back, read_table
from linetally.sources.sinks import partition_value
from linetally.sources.storage import shared_work_dir


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` over every line of every document text."""
    docs = read_table(spark, data_dir, "documents")
    return word_count(explode_lines(docs, "text"))


def documents_benchmark_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line)``: distinct lines across the document and benchmark texts."""
    docs = explode_lines(read_table(spark, data_dir, "documents"), "text")
    bench = explode_lines(read_table(spark, data_dir, "benchmark"), "text")
    return union_distinct(docs, bench)


def documents_chars_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, total)``: characters per document source."""
    return sum_by_key(read_table(spark, data_dir, "documents"), "source", "n_chars")


def export_part_names(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export part names as text, one ``p_brand=...`` directory per brand, and read them back.

    Returns ``(p_brand, line)``.
    """
    out = out or shared_work_dir(spark, "part_names")
    parts = read_table(spark, data_dir, "part").select("p_brand", "p_name")
    export_text(parts, out, "p_name", partition_by=["p_brand"], max_records_per_file=1_000_000)
    back = read_back(spark, out)
    return back.select(partition_value("path", "p_brand").alias("p_brand"), "line")


# Expected-result SQL (DuckDB dialect) for the queries above.

DOCUMENT_LINES_CTE = """
doc_lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
bench_lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM benchmark WHERE text IS NOT NULL),
dtoks AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM doc_lines
          WHERE line = '' OR rtrim(line, ' ') <> '')"""

DOCUMENTS_WORD_COUNT_SQL = f"WITH {DOCUMENT_LINES_CTE} SELECT word, count(*) AS cnt FROM dtoks GROUP BY word"

DOCUMENTS_BENCHMARK_UNION_SQL = f"WITH {DOCUMENT_LINES_CTE} SELECT line FROM doc_lines UNION SELECT line FROM bench_lines"

CHARS_BY_SOURCE_SQL = "SELECT source, CAST(sum(n_chars) AS BIGINT) AS total FROM documents GROUP BY source"

PART_NAMES_SQL = """SELECT p_brand, unnest(string_split(p_name, chr(10))) AS line FROM part WHERE p_name IS NOT NULL"""
