"""Byte-pair encoding and decoding of whole texts.

The corpus's frequent words are compiled, with their ids, into a minimal
acyclic transducer that every worker maps into memory.  Words it does not hold
are merged by the tokenizer itself, so the ids are exactly the tokenizer's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from linetally.llm import lexicon
from linetally.llm.files import save_arrays
from linetally.llm.word_arrays import text_blocks
from linetally.llm.word_coder import WordCoder, load_tokenizer
from linetally.sources.storage import shared_work_dir

# A word is frequent if it is at least one in so many words of the corpus, so
# the transducer never holds more words than this; in practice a tenth.
ONE_IN = 500_000


def build_lexicon(documents: DataFrame, tokenizer_path: str, text: str = "text", one_in: int = ONE_IN) -> str:
    """Compile the frequent words of all texts; returns the folder that holds the result.

    The folder is new and lies in the cluster's shared folder.
    """
    spark = documents.sparkSession
    uri = shared_work_dir(spark, "lexicon")
    (documents.select(F.explode(F.split(F.col(text), "[ \\t\\n\\x0B\\f\\r]+")).alias("word"))
     .groupBy("word").count().write.parquet(f"{uri}/counts"))
    counts = spark.read.schema("word STRING, count BIGINT").parquet(f"{uri}/counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first().n
    frequent = sorted(row.word.encode() for row in counts.filter((F.col("count") * one_in >= total) & (F.col("word") != "")).select("word").collect())
    coded = load_tokenizer(tokenizer_path).encode_batch([w.decode() for w in frequent], add_special_tokens=False)
    save_arrays(uri, lexicon.build(frequent, [c.ids for c in coded]))
    return uri


@lru_cache(maxsize=1)
def _coder(tokenizer_path: str, lexicon_uri: str | None) -> WordCoder:
    return WordCoder(load_tokenizer(tokenizer_path), lexicon_uri and lexicon.Lexicon.open(lexicon_uri))


class Decoder:
    """Turns ids back into text as the tokenizer's ``decode(ids, skip_special_tokens=False)``."""

    def __init__(self, tokenizer):
        self.tokenizer, self.pieces = tokenizer, None
        if tokenizer.decoder is None:
            # Such a tokenizer joins its tokens with spaces: a second copy of
            # each token, with the space before it, serves all but a text's first.
            by_id = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
            self.size = max(by_id) + 1
            tokens = [by_id.get(i, "") for i in range(self.size)]
            self.pieces = pa.array(tokens + [f" {t}" for t in tokens], pa.large_string())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """One text for each ``ids[offsets[i]:offsets[i + 1]]``."""
        if self.pieces is None:
            return pa.array(self.tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])], skip_special_tokens=False), pa.string())
        later = np.ones(len(ids), np.int64)
        later[offsets[:-1][offsets[:-1] < offsets[1:]]] = 0
        joined = self.pieces.take(pa.array(ids + later * self.size))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(ids) + 1]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends[offsets]), joined.buffers()[2]).cast(pa.string())


@lru_cache(maxsize=1)
def _decoder(tokenizer_path: str) -> Decoder:
    return Decoder(load_tokenizer(tokenizer_path))


def encode_and_decode(documents: DataFrame, tokenizer_path: str, lexicon_uri: str | None = None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``documents`` with the ``token_ids`` of each whole text and the text that they are ``decoded`` to.

    Special tokens are not added.  NULL and empty texts have no ids and decode
    to an empty text.  Columns of these two names are replaced; the text itself
    goes unless ``keep_text``.
    """
    documents = documents.drop(*(c for c in ("token_ids", "decoded") if c != text))
    others = [c for c in documents.columns if c != text or keep_text]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, decoder = _coder(tokenizer_path, lexicon_uri), _decoder(tokenizer_path)
        for batch in batches:
            # Each block goes back at once, so that long texts do not pile up.
            for row, block in text_blocks(batch.column(batch.schema.get_field_index(text))):
                values, offsets = coder.encode(block)
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))
                rows = batch.slice(row, len(block))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), ids, decoder.decode(values, offsets)], [*others, "token_ids", "decoded"])

    schema = StructType([*(documents.schema[c] for c in others), StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return documents.mapInArrow(coded, schema)
