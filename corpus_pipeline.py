"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, data_dir)``, with ``docs`` in the columns of
the ``documents`` table, and returns what goes on.  ``run`` writes each stage's
result to the cluster's shared folder and reads it again for the next one.

    python -m corpus_pipeline DATA_DIR      # prints how many documents end up encoded
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.byte_pairs import build_lexicon, encode_and_decode
from linetally.llm.near_duplicates import without_near_duplicates
from linetally.llm.queries import tokenizer_path
from linetally.llm.repeated_lines import drop_repeated_lines
from linetally.llm.repetition import repetition
from linetally.llm.source_mixing import mix_sources, smoothed_weights
from linetally.operators.ordering import with_stored_position
from linetally.sources.storage import shared_work_dir
from linetally.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough, hold little markup and do not repeat themselves."""
    return docs.filter(repetition("text")["kept"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document already has."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch has the target mix of sources."""
    size = F.length("text")
    return mix_sources(docs, smoothed_weights(docs, size), size).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``token_ids``, the text that these decode to, and their ``position`` in the mix.

    ``docs`` is a stored table; the mixed order is the order of its rows.
    """
    return encode_and_decode(with_stored_position(docs), tokenizer_path(), build_lexicon(docs, tokenizer_path()))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``data_dir``."""
    folder = shared_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count())
