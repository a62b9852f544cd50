"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.sources.storage import shared_work_dir

LINKS = "a BIGINT, b BIGINT"


def _round(links: DataFrame) -> DataFrame:
    """Hang each node, and its other smaller neighbours, on the smallest of them; then skip one step up.

    ``moved`` tells whether a link changed, so that no round is needed once no
    link has it.
    """
    smaller = links.groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("s"))
    pairs = F.transform(F.array_union(F.array("a"), F.slice("s", 2, F.size("s"))), lambda node: F.struct(node.alias("a"), F.get("s", F.lit(0)).alias("b")))
    hung = smaller.select(F.explode(pairs).alias("l"), (F.size("s") > 1).alias("merged")).select("l.a", "l.b", "merged")
    above = hung.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
    return hung.join(above, F.col("b") == F.col("node"), "left").select("a", F.coalesce("up", "b").alias("b"), (F.col("merged") | F.col("up").isNotNull()).alias("moved"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link to another; a component is named by its smallest node.

    Links ``(a, b)`` have no direction and may repeat.  Each round halves the
    way from a node to the smallest one, so even long chains need few rounds.
    Every round is written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = shared_work_dir(spark, "components")
    links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).write.parquet(f"{folder}/links")
    current, turn, moved = spark.read.schema(LINKS).parquet(f"{folder}/links"), 0, True
    while moved:
        _round(current).write.parquet(f"{folder}/{turn}")
        current = spark.read.schema(f"{LINKS}, moved BOOLEAN").parquet(f"{folder}/{turn}")
        moved = not current.filter("moved").isEmpty()
        turn += 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
