"""Exported text files read back as the counts they were written from."""

from __future__ import annotations

import glob
import os
import re

import pytest

from termspace.plans import index_jobs
from termspace.plans.index_build import corpus_index

PAIR = re.compile(r"\(u'([a-z]+)', (\d+)\)")


def _without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(index_jobs, "broadcast_if_small", lambda df: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_each_name_has_one_ordered_histogram_file(spark, small, scratch, monkeypatch):
    index = corpus_index(spark, small)
    terms = sorted(r["term"] for r in index.term_stats.collect())
    last = {r["name"]: r["path"] for r in index.accepted.select("name", "path").orderBy("path").collect()}
    counts = {(r["path"], r["term"]): r["tf"] for r in index.postings.collect()}
    _without_broadcasts(spark, monkeypatch)
    try:
        rows = index_jobs.export_term_counts_text(spark, small, out_dir=f"{scratch}/text").where("kind = 'histograms'")
        names = [r["name"] for r in rows.select("name").distinct().collect()]
        assert sorted(names) == sorted(last)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    folders = glob.glob(f"{scratch}/text/histograms/name=*")
    assert len(folders) == len(last)
    found = []
    for folder in folders:
        (file,) = glob.glob(f"{glob.escape(folder)}/part-*")
        with open(file) as lines:
            pairs = [PAIR.fullmatch(line.rstrip("\n")).groups() for line in lines]
        assert [t for t, _ in pairs] == terms
        found.append(sorted((t, int(n)) for t, n in pairs if n != "0"))
    kept = set(last.values())
    stated = {path: [] for path in kept}
    for (path, term), tf in counts.items():
        if path in kept:
            stated[path].append((term, tf))
    assert sorted(found) == sorted(sorted(v) for v in stated.values())


@pytest.mark.parametrize("job", [index_jobs.term_histograms, index_jobs.export_term_counts_text])
def test_only_sparse_counts_are_stored(spark, small, scratch, job):
    """Zero counts are unfolded when rows are read; stored tables hold one row for each document or term."""
    index = corpus_index(spark, small)
    most = max(index.accepted.count(), index.term_stats.count())
    job(spark, small, out_dir=f"{scratch}/out")
    tables = {os.path.dirname(f).split("/name=")[0] for f in glob.glob(f"{scratch}/**/*.parquet", recursive=True)}
    assert tables and all(spark.read.parquet(t).count() <= most for t in tables)


def test_large_vocabularies_give_the_same_files(spark, small, scratch, monkeypatch):
    def files(out: str) -> dict[str, str]:
        index_jobs.export_term_counts_text(spark, small, out_dir=out)
        return {os.path.basename(os.path.dirname(f)): open(f).read() for f in glob.glob(f"{out}/histograms/name=*/part-*")}

    joined = files(f"{scratch}/joined")
    monkeypatch.setattr(index_jobs, "BROADCAST_ROW_LIMIT", 0)
    assert joined and files(f"{scratch}/rows") == joined
