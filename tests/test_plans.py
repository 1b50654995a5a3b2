"""Plan shape: filters reach the scans, and no job pairs rows without an equi-join."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from termspace.functions import text as tx
from termspace.operators import search as sx
from termspace.plans import search_jobs
from termspace.plans.index_build import bag_postings, corpus_index, counted_documents


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_keyword_search_pushes_terms_and_paths_into_scans(spark, small):
    index = corpus_index(spark, small)
    query = spark.createDataFrame([("tiveda hekiwig wesakihe",)], "text string")
    _, scores = search_jobs.score_query(index, sx.query_tokens(query.selectExpr("0L AS query_id", "text")))
    scoring = _plan(scores)
    assert "PushedFilters: [In(term," in scoring
    lookup = _plan(search_jobs.keyword_search(spark, small))
    assert "PushedFilters: [In(path," in lookup
    for plan in (scoring, lookup):
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    search_jobs.batch_search_requests, search_jobs.score_all_documents,
])
def test_no_pairing_without_keys(spark, small, job):
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_batch_search_cuts_matches_before_the_shuffle(spark, small):
    index = corpus_index(spark, small)
    results = search_jobs._batch_results(index, search_jobs._keyed(search_jobs.logged_queries(spark, small)))
    assert "WindowGroupLimit" in _plan(results)


def test_postings_are_counted_without_a_shuffle(spark):
    texts = [("/d/a", b"la le la LA b b"), ("/d/b", b""), ("/d/c", None), ("/d/d", b"the le")]
    versions = spark.createDataFrame(texts, "path string, content binary").selectExpr(
        "path", "path AS name", "'s' AS source", "timestamp'2026-01-05' AS first_listed_at", "octet_length(content) AS length", "1L AS n_listings", "content")
    postings = bag_postings(counted_documents(versions), spark.createDataFrame([("the",)], "term string"))
    assert "Exchange hashpartitioning" not in _plan(postings).replace("\n", " ") and "HashAggregate" not in _plan(postings)
    assert sorted(map(tuple, postings.collect())) == [("/d/a", "la", 3), ("/d/a", "le", 1), ("/d/d", "le", 1)]


def test_long_stretches_without_terms_are_split(spark):
    text = F.concat(F.lit("a"), F.repeat(F.lit("www"), 300_000), F.repeat(F.lit("http:7 "), 300_000), F.lit("bhttpsc"))
    assert spark.range(1).select(tx.clean_terms(text)).first()[0] == ["a", "b", "c"]
