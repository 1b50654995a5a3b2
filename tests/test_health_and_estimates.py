"""Index health checks and the vocabulary-size estimate, against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termspace.operators import corpus as ops
from termspace.plans import index_jobs
from termspace.plans.index_build import Index, build_index
from termspace.sources import tables as src


def test_health_checks_pass_on_a_built_index(spark, small):
    rows = index_jobs.index_health_checks(spark, small).collect()
    assert {r.check for r in rows} == {
        "tf_sums_match_bags", "df_in_range", "df_matches_postings", "ordinals_gap_free",
        "vocabulary_matches_postings", "idf_formula",
    }
    assert all(r.passed and r.n_violations == 0 for r in rows)


def test_health_checks_catch_a_wrong_df(spark, small, scratch):
    stop = ops.load_stop_list(src.read_stop_terms(spark, small))
    good = build_index(spark, src.read_doc_files(spark, small), stop, f"{scratch}/good")
    broken_root = f"{scratch}/broken"
    for name in ("manifest", "postings", "stopwords"):
        good.table(name).write.parquet(f"{broken_root}/{name}/batch=1")
    good.term_ordinals.write.parquet(f"{broken_root}/term_ordinals/batch=1")
    good.doc_ordinals.write.parquet(f"{broken_root}/doc_ordinals/batch=1")
    first = good.term_stats.agg(F.min("term")).first()[0]
    good.term_stats.withColumn("df", F.when(F.col("term") == first, F.col("df") + 1).otherwise(F.col("df"))).write.parquet(
        f"{broken_root}/term_stats/batch=1"
    )
    broken = Index(spark, broken_root, good.n_docs, 1, (1,))
    docs = ops.with_clean_terms(ops.decode_documents(ops.corpus_versions(src.read_doc_files(spark, small))))
    bag = ops.remove_stop_words(ops.drop_short_tokens(ops.explode_terms(docs)), stop)
    result = {r.check: r for r in index_jobs.health_checks(broken, bag).collect()}
    assert not result["df_matches_postings"].passed
    assert result["df_matches_postings"].n_violations == 1
    assert result["tf_sums_match_bags"].passed


def test_index_check_error_is_raised(spark, small, monkeypatch):
    def failing(index, bag):
        return spark.createDataFrame([("idf_formula", False, 3)], "check string, passed boolean, n_violations bigint")

    monkeypatch.setattr(index_jobs, "health_checks", failing)
    with pytest.raises(index_jobs.IndexCheckError):
        index_jobs.index_health_checks(spark, small)


def test_incidence_text_rows_match_vectors(spark, small, scratch):
    out = f"{scratch}/incidence"
    vectors = {r.doc_index: r for r in index_jobs.incidence_matrix_export(spark, small, out_dir=out).collect()}
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == len(vectors)
    for line in lines:
        assert line.startswith("[") and line.endswith("]")
        fields = line[1:-1].split(", ")
        row = vectors[int(fields[0])]
        present = set(row.indices)
        assert fields[1:] == ["1" if j in present else "0" for j in range(row.size)]
