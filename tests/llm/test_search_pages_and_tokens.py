"""Lexical search, main text of pages and token alignment on small made-up tables."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from linetally.llm import lexical_search
from linetally.llm.lexical_search import search, term_counts
from linetally.llm.main_text import main_text, page_text
from linetally.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER, aligned_tokens, benchmark_matches, page_texts, tokenizer_path
from linetally.llm.token_alignment import Aligner, align_tokens, with_link_counts

from brute_force import ranked, token_groups


def made_up_texts(seed, n):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "ÉTÉ", "x1", "日本", "it's", "--", "\t", "q_r"] + [f"w{i}" for i in range(40)]
    return [" ".join(rnd.choices(words, k=rnd.choice([1, 3, 9, 40]))) for _ in range(n)]


@pytest.mark.parametrize("index_chars", [1 << 20, 300])
def test_search_equals_brute_force(spark, monkeypatch, index_chars):
    monkeypatch.setattr(lexical_search, "INDEX_CHARS", index_chars)
    texts = made_up_texts(1, 300)
    # Repeated texts tie; ids may repeat or be missing.
    documents = list(enumerate(texts)) + [(900 + i, texts[i]) for i in range(60)] + [(7, texts[9]), (None, texts[3]), (950, None), (951, ""), (952, "-- \n"), (953, "the " * 3000)]
    items = list(enumerate(made_up_texts(2, 25))) + [(3, "w1 w2"), (30, None), (31, "..."), (32, "unheard"), (None, "w5 w6")]
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id BIGINT, text STRING, score INT").repartition(7)
    found = search(rows, spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert Counter(map(tuple, found.collect())) == Counter(ranked(documents, items))


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    items = documents.withColumnRenamed("doc_id", "item_id")
    assert search(documents.limit(0), items).count() == search(documents, items.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 5)
    assert term_counts("One two, one thréééééé e".encode()) == {b"one": 2, b"two": 1, "thréééééé e".encode(): 1}


# A page invented for the test, with all that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1><form><input value="x"><label>Search the whole site</label></form></header>
<nav><ul><li><a href="/">Home page</a><li><a href="/b">Other page</a></ul></nav>
<div class="cookie-notice">We use cookies on this site. Please agree to all of them now.</div>
%s
<aside><p>A long text in the sidebar, which says nothing about the matter of the article.</p></aside>
<section id="comments"><article><p>First! This is what a reader has to say about the article.</p></article></section>
<div class="ad">Buy this thing today, it is the best thing that money can buy.</div>
<footer>&copy; Somebody, all rights reserved</footer></body></html>"""
TEXT = """<h1>A title</h1><p>The first   paragraph &amp; its
<b>bold</b> part, long enough to matter.<p>Short.</p><!-- <p>hidden</p> --><ul><li>One thing<li>Two&nbsp;things</ul>
<p>The last paragraph of the text has <a href="/c">a link</a> and more words.</p>"""
WANTED = "A title\nThe first paragraph & its bold part, long enough to matter.\nShort.\nOne thing\nTwo things\nThe last paragraph of the text has a link and more words."


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div class='text'>%s</div>", "<main><div><article><div>%s</div></article></div></main>"])
def test_main_text(around):
    assert page_text(PAGE % (around % TEXT)) == WANTED


def test_odd_pages(spark):
    pages = [(None, ""), ("", ""), ("plain < text &lt;b&gt;", "plain < text <b>"), ("<p>a</b></p></div>b", "a\nb"), ("<div>" * 3000 + "deep", "deep"), ("<p>x" + "<a " * 50_000, "x"),
             ("<!--" * 50_000 + "<p>y", "y"), ("<![CDATA[z]]><p>one<br>two</p><script>never closed", "one two"), ("<nav>only a menu</nav>", ""), ("<article></article><p>beside", "beside"), ("<p>" + "word " * 200_000, ("word " * 200_000).strip())]
    rows = spark.createDataFrame([(i, p, "old") for i, (p, _) in enumerate(pages)], "page_id INT, html STRING, text STRING")
    assert [r.found for r in rows.select("page_id", main_text("html").alias("found")).orderBy("page_id").collect()] == [t for _, t in pages]


@pytest.fixture(scope="module")
def tokenizers():
    return tokenizer_path(BYTE_LEVEL_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def aligner(tokenizers):
    return Aligner(*tokenizers)


@pytest.fixture(scope="module")
def vocabularies(aligner):
    return aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()


def plain_alignment(aligner, vocabularies, text):
    """The token groups of a text that is encoded as a whole."""
    a_bytes, b_bytes = vocabularies
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    kept = text and b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == f" {text}".encode()
    return token_groups(a, b, a_bytes, b_bytes) if kept else []


def test_alignment_equals_that_of_whole_texts(spark, tokenizers, aligner, vocabularies):
    rnd = random.Random(5)
    texts = [None, "", " ", "\n", "a▁b", "<|endoftext|><s></s>", "it's ok.\r\n  Two,  three", "x\xa0 \xa0\n\ny", "🤖é", "a" * 3000, "\x00"]
    texts += ["".join(rnd.choices(["the", " ", "  ", "\n", "\r", "\t", ",", ".", "é", "日", "🤖", "\xa0", "　", "B", "1", "'s", "'", "%"], k=rnd.randrange(1, 30))) for _ in range(1500)]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id INT, text STRING, links STRING").repartition(3)
    aligned = align_tokens(rows, *tokenizers)
    found = {r.doc_id: r for r in with_link_counts(aligned, *tokenizers).collect()}

    groups = [plain_alignment(aligner, vocabularies, t or "") for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, own in enumerate(groups):
        row, links = found[i], [(a[-1], b[-1]) for a, b in own]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own), repr(texts[i])
        assert (row.n_a, row.n_b, len(row.links)) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    assert align_tokens(rows.limit(0), *tokenizers).count() == 0


def test_few_links_are_possible(aligner, vocabularies):
    assert len(aligner.possible) <= sum(map(len, vocabularies[0])) + sum(map(len, vocabularies[1]))


def test_queries_over_stored_tables(spark, aligner, vocabularies, data_root):
    """What the queries return, against plain versions over the smallest tables."""
    folder = os.path.join(data_root, "sf0.001")
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, benchmark_matches(spark, folder).collect())) == sorted(ranked(documents, items))

    found = {r.doc_id: r for r in aligned_tokens(spark, folder).collect()}
    assert len(found) == len(documents)
    for doc_id, text in documents[:60]:
        own = plain_alignment(aligner, vocabularies, text or "")
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert found[doc_id].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else "")
        assert found[doc_id].n_groups == found[doc_id].n_links == len(own)

    pages = page_texts(spark, folder).collect()
    assert len(pages) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(p.n_chars == len(p.text) for p in pages)
