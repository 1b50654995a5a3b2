"""Bold-link extraction and legacy export parsing, on rows built here."""

from __future__ import annotations

import math

import duckdb
from conftest import data_dir
from termspace.plans import legacy_jobs


def test_legacy_lines(spark):
    # Made-up export lines, well-formed and broken, for the test.
    rows = [
        ("/legacy/run-007/doc_freq/part-00000", 0, "(u'caf\\xe9', 3)"),
        ("/legacy/run-007/doc_freq/part-00000", 1, '(u"o\'neil",0)'),
        ("/legacy/run-007/doc_freq/part-00000", 2, "(u'broken', )"),
        ("/legacy/run-007/doc_freq/part-00000", 3, "   "),
        ("/legacy/run-007/histograms/a.txt/part-00000", 0, "(u'word', 2)"),
        ("/legacy/run-007/id_paths/part-00000", 0, "(4, u'corpus/x\\xe9.txt')"),
        ("/legacy/run-007/id_paths/part-00000", 1, "(4 u'corpus/bad.txt')"),
        ("/legacy/run-007/tfidf/part-00000", 0, "[3, 0.0, 0.5, 0, 1e-3]"),
        ("/legacy/run-007/tfidf/part-00000", 1, "[4, 0.0, 0.5, 0.25"),
        ("/legacy/run-007/term_ids/part-00000", 0, "12"),
        ("/legacy/run-007/term_ids/part-00000", 1, "twelve"),
    ]
    exports = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    counts = sorted(tuple(r) for r in legacy_jobs.term_count_rows(exports).collect())
    assert counts == [("007", "doc_freq", None, "café", 3), ("007", "doc_freq", None, "o'neil", 0),
                      ("007", "histograms", "a.txt", "word", 2)]
    assert [tuple(r) for r in legacy_jobs.id_path_rows(exports).collect()] == [("007", 4, "corpus/xé.txt")]
    cells = sorted(tuple(r) for r in legacy_jobs.vector_cells(exports).collect())
    assert cells == [("007", "tfidf", 3, 1, 0.5), ("007", "tfidf", 3, 3, 0.001)]


def test_legacy_import_counts(spark, odd, scratch):
    got = {r.file_path: r for r in legacy_jobs.legacy_index_import(spark, odd, scratch).collect()}
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_path, line FROM '{odd}/legacy_exports.parquet'").fetchall()
    for path in {p for p, _ in lines}:
        non_blank = [ln for p, ln in lines if p == path and ln.strip()]
        assert got[path].n_lines == len(non_blank)
        assert got[path].n_parsed + got[path].n_rejected == got[path].n_lines
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == sum(r.n_rejected for r in got.values())


def test_legacy_search_brute_force(spark):
    tables = data_dir("sf0.01")
    con = duckdb.connect()
    run = con.execute(f"SELECT max(regexp_extract(file_path, '/legacy/run-([^/]+)/', 1)) FROM '{tables}/legacy_exports.parquet'").fetchone()[0]
    vocab = [r[0] for r in con.execute(
        f"SELECT line FROM '{tables}/legacy_exports.parquet' WHERE file_path LIKE '%/run-{run}/vocabulary/%' ORDER BY file_path, line_no").fetchall()]
    query = " ".join(vocab[:3] + vocab[:1])
    got = [tuple(r) for r in legacy_jobs.search_legacy_index(spark, tables, query=query, run=run).orderBy("rank").collect()]
    paths = [r[0] for r in con.execute(
        f"SELECT line FROM '{tables}/legacy_exports.parquet' WHERE file_path LIKE '%/run-{run}/doc_paths/%' ORDER BY file_path, line_no").fetchall()]
    dfs = {}
    for (line,) in con.execute(f"SELECT line FROM '{tables}/legacy_exports.parquet' WHERE file_path LIKE '%/run-{run}/doc_freq/%'").fetchall():
        term, n = line[3:-1].rsplit(",", 1)
        dfs[term[:-1]] = int(n)
    n_docs = len(paths)
    qtf = {}
    for t in query.split():
        qtf[t] = qtf.get(t, 0) + 1
    qw = {t: c * math.log10((n_docs + math.log10(n_docs)) / dfs[t]) for t, c in qtf.items() if dfs.get(t)}
    scores = []
    for (line,) in con.execute(f"SELECT line FROM '{tables}/legacy_exports.parquet' WHERE file_path LIKE '%/run-{run}/tfidf/%'").fetchall():
        if not line.endswith("]"):
            continue
        values = line[1:-1].split(",")
        i, ws = int(values[0]), [float(v) for v in values[1:]]
        s = sum(w * qw.get(vocab[j], 0.0) for j, w in enumerate(ws) if j < len(vocab))
        if s > 0:
            scores.append((i, s))
    scores.sort(key=lambda x: (-round(x[1], 9), x[0]))
    expected = [(k + 1, i, paths[i], s) for k, (i, s) in enumerate(scores[:10])]
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in expected]
    for (_, _, _, s1), (_, _, _, s2) in zip(got, expected):
        assert math.isclose(s1, s2, rel_tol=1e-9)
