"""Source mixing, URL filters, near-duplicate vectors and components on small made-up tables."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linetally.llm.components import components
from linetally.llm.near_vectors import Tree, near_vectors
from linetally.llm.queries import URL_VERDICTS_SQL, url_verdicts
from linetally.llm.source_mixing import mix_sources, slot_table, smoothed_weights
from linetally.llm.url_filter import judge_urls, rules_from

from brute_force import components as plain_components, near_vectors as plain_near_vectors
from helpers import assert_same_bag, duckdb_rows


def flowing(weights, blocks, slot):
    """How many blocks of each source an ideal mix has placed after ``slot`` slots."""
    left, done = {i for i, n in enumerate(blocks) if n}, [0.0] * len(blocks)
    while left and slot > 1e-12:
        rate = sum(weights[i] for i in left)
        time = min([slot / rate, *((blocks[i] - done[i]) / weights[i] for i in left)])
        for i in left:
            done[i] += time * weights[i]
        slot -= time * rate
        left = {i for i in left if blocks[i] - done[i] > 1e-9}
    return done


def test_mix_stays_within_one_block(spark):
    rnd = random.Random(2)
    weights = [("a", 5.0), ("b", 3.0), ("c", 1.3), ("d", 0.7), (None, 0.1), ("e", 0.0)] + [(f"s{i}", rnd.choice([0.01, 0.2, 1 / 3, 1.0])) for i in range(20)]
    blocks = [rnd.choice([1, 7, 60, 400]) for _ in weights]
    sources = spark.createDataFrame([(*w, n) for w, n in zip(weights, blocks)], "source STRING, weight DOUBLE, blocks BIGINT")
    rows = slot_table(sources, 1000).collect()
    assert sorted(r.slot for r in rows) == list(range(sum(blocks)))
    rates = [w or min(sum(w for _, w in weights) / 1000, 0.01) for _, w in weights]
    place = {(r.source, r.slot): r.block for r in rows}
    names, placed = [s for s, _ in weights], [0] * len(weights)
    for slot, (source, _) in enumerate(sorted(place, key=lambda p: p[1])):
        i = names.index(source)
        assert place[source, slot] == placed[i]  # the blocks of a source stay in order
        placed[i] += 1
        assert max(abs(a - b) for a, b in zip(placed, flowing(rates, blocks, slot + 1))) < 1 + 1e-6


def test_small_sources_keep_their_weights(spark):
    weights = [1 + i % 4 for i in range(1500)]
    sources = spark.createDataFrame([(f"{i}", float(w), 10 * w) for i, w in enumerate(weights)], "source STRING, weight DOUBLE, blocks BIGINT")
    placed = Counter(r.source for r in slot_table(sources).filter("slot < 9000").collect())
    assert all(abs(placed[f"{i}"] - 9000 * w / sum(weights)) < 1 + 1e-6 for i, w in enumerate(weights))


def test_the_mix_needs_no_python(spark):
    documents = spark.createDataFrame([(1, "a", "x", 3, 4)], "doc_id BIGINT, source STRING, text STRING, _size INT, `range` INT")
    mixed = mix_sources(documents, smoothed_weights(documents, F.length("text")), F.length("text"), block_size=1, max_blocks=1)
    assert [tuple(r) for r in mixed.collect()] == [(1, "a", "x", 3, 4, 0, 0)]
    assert slot_table(spark.range(1).select(F.lit("a").alias("source"), F.lit(1.0).alias("weight"), F.lit(1).alias("blocks")))._jdf.queryExecution().executedPlan().toString().find("Python") < 0


def test_mixed_documents(spark):
    rnd = random.Random(4)
    rows = [(i, "big" if i % 3 else rnd.choice(["s", "t", None]), rnd.choice([0, 5, 90, 4000]), "x") for i in range(900)] + [(5, "big", None, "x")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, size BIGINT, slot STRING").repartition(6)
    weights = spark.createDataFrame([("big", 1.0), ("s", 1.0)], "source STRING, weight DOUBLE")
    mixed = mix_sources(documents, weights, "size", block_size=3000, period=20).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in mixed) == Counter(r[:3] for r in rows)
    assert [(r.slot, r.place) for r in mixed] == sorted((r.slot, r.place) for r in mixed)
    places = {}
    for r in sorted(mixed, key=lambda r: r.place):  # each source is laid end to end
        assert r.place == places.get(r.source, 0)
        places[r.source] = r.place + (r["size"] or 0) + 1
    ends = {s: max(r.slot for r in mixed if r.source == s) for s in ("big", "s")}
    early = Counter()
    for r in mixed:
        if r.slot < min(ends.values()):
            early[r.source] += (r["size"] or 0) + 1
    assert abs(early["big"] - early["s"]) < 3000 + 2 * 4001
    assert mix_sources(documents.limit(0), weights, "size").count() == 0


def test_pipeline_keeps_the_mixed_order(spark, scratch):
    # Made-up texts of very unequal length, so that the part files differ in size.
    rnd = random.Random(9)
    rows = [(i, "ab"[i % 2], " ".join(f"w{rnd.randrange(999)}" for _ in range(1 + i % 7 * (400 if i < 200 else 3)))) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING").repartition(6)
    mixed = corpus_pipeline.mix_by_source(spark, documents, "")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed.write.parquet(f"{scratch}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(scratch, "mixed").glob("part-*"))) > 3
    coded = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    coded.write.parquet(f"{scratch}/coded")
    found = spark.read.parquet(f"{scratch}/coded").select("doc_id", "position").collect()
    assert sorted(r.position for r in found) == list(range(1, 601))
    assert [r.doc_id for r in sorted(found, key=lambda r: r.position)] == [r.doc_id for r in mixed.collect()]


def test_url_rules(spark):
    rules = rules_from(spark, [("block", "a.org", "/x"), ("allow", "b.a.org", "/x/y"), ("block", "org", "/"), ("allow", "org", "/"), ("allow", "it's.net", "/")])
    urls = ["http://A.org/xyz", "ftp://c.b.a.org/x/y?q", "https://b.a.org/x/", "http://xa.org/x", "http://org", "//a.org/x", None, "", "http://it's.net/#f", "http://" + "w." * 9000 + "a.org/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id INT, url STRING, verdict STRING")
    found = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("a.org/x", "block"), ("b.a.org/x/y", "allow"), ("a.org/x", "block"), ("org/", "block"), (None, "allow"), (None, "allow"),
                     (None, "allow"), (None, "allow"), ("it's.net/", "allow"), ("a.org/x", "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_url_verdicts_match_sql(spark, data_root, scale):
    found = url_verdicts(spark, f"{data_root}/{scale}").collect()
    assert_same_bag([tuple(r) for r in found], duckdb_rows(f"{data_root}/{scale}", URL_VERDICTS_SQL))


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr("linetally.llm.near_vectors.LEAF_VECTORS", 40)
    monkeypatch.setattr("linetally.llm.near_vectors.BLOCK_VECTORS", 16)
    random_ = np.random.default_rng(6)
    rows = []
    for i in range(500):
        near = rows[int(random_.integers(len(rows)))][1] if i % 3 == 0 and rows else random_.standard_normal(24)
        scale = random_.choice([0.0, 0.05, 0.08]) if i % 3 == 0 else 0.0
        rows.append((i, [float(x) for x in np.array(near) + scale * random_.standard_normal(24)], int(i % 2)))
    rows += [(500, None, 1), (501, [0.0] * 24, 1), (502, [1.0, None] * 12, 1), (503, [float("nan")] * 24, 0), (504, rows[0][1], None), (505, [1.0, 2.0], 0), (506, [2.0, 4.0], 0), (507, [], 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, kept STRING")
    found = near_vectors(frame)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == plain_near_vectors(rows)
    assert near_vectors(frame.limit(0)).count() == 0


def test_trees_go_deeper_than_their_sample(spark, monkeypatch):
    monkeypatch.setattr("linetally.llm.near_vectors.LEAF_VECTORS", 32)
    random_ = np.random.default_rng(8)
    base = random_.standard_normal((2000, 32))
    copies = base + random_.uniform(0, 0.35, (2000, 1)) * random_.standard_normal((2000, 32))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(np.concatenate([base, copies]))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"), sample_size=150).collect()
    links, expected = {r.vec_id: r.n_links for r in found}, {i: n for i, n, _ in plain_near_vectors(rows)}
    assert all(links[i] <= n for i, n in expected.items())
    assert sum(links.values()) >= 0.98 * sum(expected.values())
    vectors = np.array([v for _, v, _ in rows])
    sizes = Counter(leaf for leaves in Tree(vectors[:150], 32 / len(vectors), 0).leaves(vectors) for leaf in leaves)
    assert max(sizes.values()) < 400


def test_components(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(0, 150)] + [(rnd.randrange(200, 600), rnd.randrange(200, 600)) for _ in range(220)] + [(700, i) for i in range(701, 760)] + [(5, 5)]
    rnd.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_components(nodes, [x for x in links if x[0] != x[1]]).items())
