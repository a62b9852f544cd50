"""The operators applied to the stored tables, whole.

Each function takes ``(spark, data_dir)`` and returns one row for each document,
page or vector, with what the operator found and digests of longer results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import byte_pairs, token_alignment, token_shards, toxicity
from linetally.llm.lexical_search import search
from linetally.llm.main_text import main_text
from linetally.llm.near_duplicates import near_duplicates
from linetally.llm.near_vectors import near_vectors
from linetally.llm.personal_data import PATTERN_KINDS, personal_data
from linetally.llm.repeated_lines import drop_repeated_lines
from linetally.llm.repetition import COUNTS, repetition
from linetally.llm.source_mixing import mix_sources, smoothed_weights
from linetally.llm.url_filter import judge_urls, rules_from
from linetally.sources.storage import shared_work_dir
from linetally.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]

# The verdict on each page, with the rules tried from the longest to the shortest.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN ('.' || host) LIKE '%.www.example.com' AND starts_with(path, '/en/') THEN 'www.example.com/en/'
        WHEN ('.' || host) LIKE '%.example.com' AND starts_with(path, '/en/') THEN 'example.com/en/'
        WHEN ('.' || host) LIKE '%.net' AND starts_with(path, '/es/') THEN 'net/es/'
        WHEN ('.' || host) LIKE '%.net' AND starts_with(path, '/fr/') THEN 'net/fr/'
        WHEN ('.' || host) LIKE '%.com' AND starts_with(path, '/') THEN 'com/' END AS rule
    FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, source, n_chars, slot, place)``: the documents in mixed order.

    Sources are weighted by the square root of their characters, so that one
    large source does not drown the others.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return mix_sources(documents, smoothed_weights(documents, "n_chars"), "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules_from(spark, URL_RULES)).drop("url")


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the documents as read back from binary token shards."""
    folder = shared_work_dir(spark, "tokens")
    token_shards.write_token_shards(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), END_ID)
    stored = token_shards.read_token_shards(spark, folder)
    return stored.select("doc_id", "start", F.expr("octet_length(payload) DIV 4").cast("long").alias("n_tokens"), F.crc32("payload").alias("ids_crc32"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_words, ..., base_failed, kept)``: how much each document repeats itself, and the verdict."""
    found = read_table(spark, data_dir, "documents").select("doc_id", repetition("text").alias("r"))
    return found.select("doc_id", *(f"r.{name}" for name in COUNTS), "r.base_failed", "r.kept")


def held_out(doc_id: str) -> Column:
    """Documents whose labels are never learned from: a fifth, chosen by the id's checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)`` for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    index_uri = toxicity.learn(documents.withColumnRenamed("doc_id", "id"), labels)
    scored = documents.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), toxicity.toxicity("text", index_uri).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands (``kind:start:end``).

    ``base_sha256`` digests the spans of the kinds with a fixed pattern.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data("text").alias("s"))

    def of(*kinds: str) -> Column:
        return F.filter("s", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"),
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)``: what is left of each document without repeated lines."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def coded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: each document encoded and decoded again."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon_uri = byte_pairs.build_lexicon(documents, tokenizer_path())
    return byte_pairs.encode_and_decode(documents, tokenizer_path(), lexicon_uri, keep_text=False).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in each document.

    ``n_groups`` stretches of text end with a token of both, which are linked.
    ``n_best`` and ``count_sum`` tell how common these links are in the corpus.
    """
    tokenizers = tokenizer_path(BYTE_LEVEL_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), *tokenizers)
    folder = shared_work_dir(spark, "alignment")
    aligned.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).write.parquet(folder)
    counted = token_alignment.with_link_counts(spark.read.schema(aligned.schema).parquet(folder), *tokenizers)
    n_links = F.size("links").cast("long")
    return counted.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
