"""Comparisons of many texts with many documents, block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from termspace.operators import blocks as bl


def _vectors(rows: list[dict[int, int]], idf: np.ndarray) -> pa.Table:
    terms = [sorted(r) for r in rows]
    return pa.table({
        "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array([[r[t] for t in ts] for r, ts in zip(rows, terms)], pa.list_(pa.int32())),
        "idfs": pa.array([[idf[t] for t in ts] for ts in terms], pa.list_(pa.float64()))})


def test_scores_do_not_depend_on_blocks(monkeypatch):
    rng = np.random.default_rng(3)  # made-up texts of 60 terms, common and rare ones
    idf = np.concatenate([[1e-6, 1e-3], rng.uniform(0.01, 4, 58)])
    rows = [{int(t): int(rng.integers(1, 9)) for t in rng.choice(60, rng.integers(0, 30), replace=False)} for _ in range(80)]
    rows += [{0: 1}, {0: 2, 1: 1}, {}]
    table = _vectors(rows, idf)
    whole = np.concatenate([s for _, s in bl.scored(table, table)])
    dense = np.array([[r.get(t, 0) * idf[t] for t in range(60)] for r in rows])
    assert np.allclose(whole, dense @ dense.T, rtol=1e-12, atol=0)
    monkeypatch.setattr(bl, "SCORES_AT_ONCE", 100)
    monkeypatch.setattr(bl, "PRODUCTS_AT_ONCE", 50)
    monkeypatch.setattr(bl, "COLUMNS_AT_ONCE", 7)
    parts = [np.concatenate([s for _, s in bl.scored(table, table.slice(low, 20))]) for low in range(0, len(rows), 20)]
    assert np.array_equal(np.concatenate(parts, axis=1), whole)
    assert np.array_equal(whole, whole.T)


def test_best_breaks_ties_by_order():
    scores = np.array([[1.0, 2.0, 2.0 * (1 + 1e-15), 0.0, 2.0], [0.0, 0.0, 0.0, 3.0, 0.0]])
    row, column = bl.best(scores, np.array([2, 4]), np.array([5, 9, 7, 1, 8]))
    assert list(zip(row.tolist(), column.tolist())) == [(0, 2), (0, 4), (1, 3)]
