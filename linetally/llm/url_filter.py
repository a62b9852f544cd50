"""Allow and block lists for URLs, held in cascades of Bloom filters.

The first filter of a cascade holds the listed keys.  The keys that the corpus
really has are then tried on it, and those that pass without being listed go
into a second filter; listed keys that pass the second go into a third, and so
on until nothing passes by mistake.  For every key of the corpus the cascade
therefore answers exactly, from a few bits for each listed key, and URLs are
judged without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.storage import shared_work_dir

# Most keys in a list.  A filter then has some 40 MB at most.
MAX_LISTED = 10_000_000


@dataclass(frozen=True)
class Filter:
    """One Bloom filter: a table with one row, which holds its bits as an array of 64-bit words."""

    bits: DataFrame
    words: int
    hashes: int
    seed: int

    def bit(self, key: Column, k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed * 100 + k), key), F.lit(self.words * 64))

    def holds(self, words: Column, key: Column) -> Column:
        """Whether the filter, whose bits are the column ``words``, may hold the key."""
        answer = F.lit(True)
        for k in range(self.hashes):
            bit = self.bit(key, k)
            answer = answer & (F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return answer


def build_filter(keys: DataFrame, n_keys: int, false_positives: float, seed: int, path: str) -> Filter:
    """A Bloom filter of the column ``key``, written below ``path``."""
    hashes = max(1, round(-math.log2(false_positives)))
    words = math.ceil(max(1, n_keys) * hashes / math.log(2) / 64)
    shape = Filter(keys, words, hashes, seed)
    marked = keys.select(F.explode(F.array(*(shape.bit(F.col("key"), k) for k in range(hashes)))).alias("bit"))
    by_word = marked.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    everywhere = by_word.unionByName(keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
    (everywhere.groupBy("word").agg(F.bit_or("bits").alias("bits"))
     .agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("bits")).write.parquet(path))
    return Filter(keys.sparkSession.read.schema("bits ARRAY<BIGINT>").parquet(path), words, hashes, seed)


class FilterCascade:
    """Exact membership in a list, for all keys of a stated universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame, n_universe: int):
        """``listed`` and ``universe`` have one column, ``key``; NULL keys are in neither."""
        spark = listed.sparkSession
        folder = shared_work_dir(spark, "url-filter")
        self.filters: list[Filter] = []
        listed.filter("key IS NOT NULL").distinct().write.parquet(f"{folder}/keys-0")
        holding = spark.read.schema("key STRING").parquet(f"{folder}/keys-0")
        n = holding.count()
        if n > MAX_LISTED:
            raise ValueError(f"{n} keys are listed; split lists of more than {MAX_LISTED}")
        # As many false positives as listed keys, or fewer, make the whole cascade smallest.
        rate = min(0.5, max(1, n) * math.sqrt(0.5) / max(1, n_universe))
        others = universe.filter("key IS NOT NULL")
        while n:
            level = len(self.filters)
            self.filters.append(build_filter(holding, n, rate if level == 0 else 0.5, level, f"{folder}/filter-{level}"))
            passing = self._passing(others, level)
            if level == 0:
                # Few keys pass; those that are listed are no mistake.
                passing = (
                    passing.distinct().withColumn("listed", F.lit(0)).unionByName(holding.withColumn("listed", F.lit(1)))
                    .groupBy("key").agg(F.max("listed").alias("listed")).filter("listed = 0").select("key")
                )
            passing.write.parquet(f"{folder}/keys-{level + 1}")
            others, holding = holding, spark.read.schema("key STRING").parquet(f"{folder}/keys-{level + 1}")
            n = holding.count()

    def _passing(self, keys: DataFrame, level: int) -> DataFrame:
        chosen = self.filters[level]
        return keys.withColumn("_bits", chosen.bits.scalar()).filter(chosen.holds(F.col("_bits"), F.col("key"))).select("key")

    def columns(self, prefix: str) -> dict[str, Column]:
        """The filters' bits as columns, to add to a table before ``contains`` is used on it."""
        return {f"{prefix}{i}": level.bits.scalar() for i, level in enumerate(self.filters)}

    def contains(self, prefix: str, key: Column) -> Column:
        """Whether ``key`` is listed.  A key that stops at the first, third, ... filter is not."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for i, level in reversed(list(enumerate(self.filters))):
            answer = F.when(level.holds(F.col(f"{prefix}{i}"), key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the ``host``, ``path``, deciding ``rule`` and ``verdict`` of each URL.

    ``rules`` has one row ``(host, path, verdict)`` for each rule; the verdict
    is ``allow`` or ``block``.  A rule fits its host and all subdomains of it if
    the URL's path starts with the rule's.  The longest rule decides, and a rule
    that is listed both ways blocks.  URLs that no rule fits get ``otherwise``
    and a NULL rule.  Columns of these four names are replaced.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    # The list says which parts of a URL can match it at all.
    shape = rules.agg(F.max(F.size(F.split("host", "\\."))).alias("labels"), F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    labels, lengths = shape.labels or 1, shape.lengths or [0]

    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    parts = F.split("host", "\\.")
    last = F.slice(parts, F.greatest(F.lit(1), F.size(parts) - labels + 1), labels)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(last)), lambda i: F.array_join(F.slice(last, i, labels), "."))
    beginnings = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda p: p.isNotNull())
    judged = judged.withColumn("_keys", F.flatten(F.transform(suffixes, lambda host: F.transform(beginnings, lambda path: F.concat(host, path)))))

    universe = judged.select(F.explode("_keys").alias("key"))
    n_universe = pages.count() * labels * len(lengths)
    cascades = {f"_{v}": FilterCascade(listed.filter(F.col("verdict") == v).select("key"), universe, n_universe) for v in ("allow", "block")}
    for prefix, cascade in cascades.items():
        judged = judged.withColumns(cascade.columns(prefix)) if cascade.filters else judged

    def longest(prefix: str) -> Column:
        fitting = F.filter("_keys", lambda key: cascades[prefix].contains(prefix, key))
        return F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key), key.alias("rule"))))["rule"]

    judged = judged.withColumns({f"{prefix}_rule": longest(prefix) for prefix in cascades})
    blocks = F.coalesce(F.length("_block_rule"), F.lit(-1)) >= F.coalesce(F.length("_allow_rule"), F.lit(-1))
    return judged.withColumn("rule", F.when(blocks, F.col("_block_rule")).otherwise(F.col("_allow_rule"))).withColumn(
        "verdict", F.when(F.col("rule").isNull(), F.lit(otherwise)).when(blocks, F.lit("block")).otherwise(F.lit("allow"))
    ).select(*(f"`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict")), "host", "path", "rule", "verdict")


def rules_from(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of rules ``(verdict, host, path)``, written as SQL values."""
    values = ", ".join("('{}', '{}', '{}')".format(*(part.replace("\\", "\\\\").replace("'", "\\'") for part in rule)) for rule in rules)
    return spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
