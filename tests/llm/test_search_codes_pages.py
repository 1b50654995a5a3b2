"""Ranked search, vector codes and page texts against brute force. All texts and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from termspace.llm import main_text, ranked_search, vector_codes

PROSE = "This paragraph has quite a lot of words, so that it reads like the prose of an article. " * 3
LINE = PROSE.strip()


def ranked_by_brute_force(docs: list, queries: list, k: int) -> Counter:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in docs if split(t)]
    n_docs, length, rows = len(counts), sum(sum(c.values()) for _, c in counts), Counter()
    for item, text in queries:
        scored = []
        for doc, c in counts:
            m, score = 10 + 90 * sum(c.values()) * n_docs // length, 0
            for term in set(split(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in o for _, o in counts) + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            scored.append((-score, doc is not None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1):
            rows[(item, rank, doc, -score)] += 1
    return rows


@pytest.mark.parametrize("cells, query_terms", [(ranked_search.CELLS, ranked_search.QUERY_TERMS), (900, 40)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, cells, query_terms):
    monkeypatch.setattr(ranked_search, "CELLS", cells)  # small blocks carry their best documents on
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ÉA", "x_y"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(30)] + [(5, docs[5][1]), (None, docs[9][1]), (900, None), (901, ""), (902, " .,! "), (903, text(20_000))]
    queries = [(i, text(rng.randint(1, 12)).upper()) for i in range(12)] + [(50, docs[7][1]), (51, None), (52, "unknown"), (0, "w1 w1"), (None, "w2")]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    found = ranked_search.best_documents(rows, spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == ranked_by_brute_force(docs, queries, 10)


def test_ranked_search_without_documents_or_queries(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a b")]))
    assert ranked_search.best_documents(none, some).count() == ranked_search.best_documents(some, none).count() == 0


def test_orchard_search_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for spread in (3, 1000):  # small numbers give many ties and equal entries
        entries, points = rng.integers(-spread, spread, (16, 4)), rng.integers(-spread, spread, (500, 4))
        exact = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, near = vector_codes.orchard(points, entries)
        assert (best == exact.argmin(axis=1)).all() and (near == exact.min(axis=1)).all()


def test_vector_codes_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 16)).astype(np.float32)
    x[50:90] = x[3]
    labels = [None if i % 7 == 0 else i % 3 for i in range(200)]
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, None)]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")

    steps = np.floor(x.astype(float) * 4096).astype(np.int64).reshape(200, 8, 2)
    books = [steps[:16, p].copy() for p in range(8)]
    nearest = lambda p: ((steps[:, p, None] - books[p][None]) ** 2).sum(axis=2)
    for _ in range(6):
        for p in range(8):
            code = nearest(p).argmin(axis=1)
            for entry in set(code.tolist()):
                books[p][entry] = steps[code == entry, p].sum(axis=0) // (code == entry).sum()
    error = sum(nearest(p).min(axis=1) for p in range(8))
    codes = np.stack([nearest(p).argmin(axis=1) for p in range(8)], axis=1)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    of_label = {own: int(sum(e for e, other in zip(error, labels, strict=True) if other == own)) for own in set(labels)}
    want = {(i, "".join(f"{c:02x}" for c in codes[i]), int(error[i]), of_label[labels[i]], digest) for i in range(200)}
    assert set(map(tuple, vector_codes.embedding_codes(spark, scratch).collect())) == want


def test_vector_codes_of_few_and_unequal_vectors(spark):
    made = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert vector_codes.coded(made([]))[0].count() == 0
    few = vector_codes.coded(made([(2, [1.0] * 8, 1), (2, [1.0] * 8, 1), (None, [3.0] * 8, 1)]))[0].collect()
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in few) == [(0, "02" * 8, 0), (2, "00" * 8, 0), (2, "00" * 8, 0)]
    with pytest.raises(ValueError):
        vector_codes.coded(made([(1, [1.0] * 8, 1), (2, [1.0] * 16, 1)]))


PAGES = {
    "all kinds of asides": (
        f"""<html><head><title>x</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav><aside>Side</aside>
        <div id="cookie-notice">We use cookies. {PROSE}</div><article><header><h1>Title</h1><span>by A</span></header><p>{PROSE}<p class="ad">Buy
        <p>Be.<ul><li>one<li class="ad">two<li>three</ul><aside>More</aside><form>Mail <input></form><script>"<p>x</p>"</script>
        <table><tr><td>a<td>b</table><footer>tags</footer></article><section id="comments"><article><p>{PROSE}</p></article></section>""",
        f"Title\n{LINE}\nBe.\none\nthree\na\nb"),
    "no article element": (
        f"""<body><div id="menu"><a href=x>a</a></div><div id=wrap><div class=left><a href=x>Home page</a><a href=y>All of it</a></div><div class="content">
        <h1>Title</h1><div class=intro>Short.</div><div class=body><p>{PROSE}</p><p>A&amp;B&nbsp;c<br>d <b>e</b>f</p></div></div></div>""",
        f"Title\nShort.\n{LINE}\nA&B c d ef"),
    "short article": ("<body><nav>Menu of many long words</nav><article><h1>A b.</h1><p>Be.</p></article>", "A b.\nBe."),
    "cut off": ("<article><p>Some words <b", "Some words"),
    "misplaced ends": ("</div></p><p>One</b> two</p></div>\n three", "One two\nthree"),
    "only a menu": ("<nav>Menu</nav>", ""), "plain text": ("just  text", "just text"), "empty": ("", ""), "null": (None, ""),
    "very long": ("<article>" + "<p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
    "unfinished comments": ("<p>a</p>" + "<!-- " * 50_000, "a"),
}


def test_page_texts(spark):
    rows = [(i, name, html, None) for i, (name, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    found = Counter((r["url"], r["text"], r["n_chars"]) for r in main_text.with_main_text(pages).collect())
    want = Counter((name, text, len(text)) for name, (_, text) in PAGES.items())
    want[("all kinds of asides", PAGES["all kinds of asides"][1], len(PAGES["all kinds of asides"][1]))] += 1
    assert found == want
    assert main_text.with_main_text(pages.where("page_id < 0")).count() == 0
