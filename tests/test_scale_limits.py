"""Results that must hold far beyond the size of the test tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from termspace.functions import legacy as lx
from termspace.operators import search as sx
from termspace.operators.ordinals import dense_ordinals
from termspace.sources import tables as src


def test_ordinals_have_no_gap_or_repeat(spark, scratch):
    n = 120_000
    rows = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("path"), F.col("id").alias("other"))
    rows.repartition(7).write.parquet(f"{scratch}/paths")
    numbered = dense_ordinals(spark.read.parquet(f"{scratch}/paths"), "path", "doc_index", n_parts=16).orderBy("path").collect()
    assert [r["doc_index"] for r in numbered] == list(range(n))


def test_scores_far_apart_keep_their_order_and_size(spark):
    scores = spark.createDataFrame([("a", 1e-20), ("b", 3e-20), ("c", 1e13), ("d", 1e-10), ("e", 4.7e-10)], "path string, c double")
    summed = scores.union(scores).groupBy("path").agg(sx.exact_sum(F.col("c")).alias("score"))
    ranked = [(r["path"], r["score"]) for r in sx.rank_single(summed, 10).orderBy("rank").collect()]
    assert [p for p, _ in ranked] == ["c", "e", "d", "b", "a"]
    assert all(abs(s / (2 * x) - 1) < 1e-12 for (_, s), x in zip(ranked, [1e13, 4.7e-10, 1e-10, 3e-20, 1e-20], strict=True))


def test_vector_lines_of_any_width(spark):
    wide = "[3" + ", 0.5" * 500_000 + "]"
    lines = spark.createDataFrame([(wide,), (wide[:-1],), ("[1, 2.0, x]",), ("[1, 2,]",), ("[7]",)], "line string")
    assert [r[0] for r in lines.select(lx.is_vector(F.col("line"))).collect()] == [True, False, False, False, True]


def test_streams_read_files_with_old_timestamps(spark, scratch):
    def read() -> int:
        rows = spark.readStream.schema("id long").option("maxFileAge", src.ANY_AGE).parquet(f"{scratch}/in/*")
        rows.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(f"{scratch}/out", format="parquet").awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()

    spark.range(5).coalesce(1).write.parquet(f"{scratch}/in/new")
    assert read() == 5
    spark.range(4).coalesce(1).write.parquet(f"{scratch}/in/old")
    for name in os.listdir(f"{scratch}/in/old"):
        os.utime(f"{scratch}/in/old/{name}", (1_000_000_000, 1_000_000_000))
    assert read() == 9


def test_request_texts_are_joined_without_one_crowded_task(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    log = spark.range(4000).selectExpr(
        "id AS request_id", "elt(1 + id % 4, 'keywords', 'keywords', 'document', 'page') AS mode",
        "if(id % 4 < 2, concat('word ', id), NULL) AS query_text", "if(id % 4 = 2, concat('/d/', id), NULL) AS doc_path",
        "if(id % 4 = 3, concat('http://p/', id), NULL) AS page_url", "NULL :: int AS top_k")
    documents = log.where("request_id % 8 = 2").selectExpr("doc_path AS path", "concat('text of ', doc_path) AS text")
    pages = log.where("request_id % 8 = 3").selectExpr("page_url AS url", "concat('body of ', page_url) AS body")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = sx.make_queries(log, documents, pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r["query_id"]: r["text"] for r in rows} == {
        i: [f"word {i}", f"word {i}", f"text of /d/{i}" if i % 8 == 2 else None, f"body of http://p/{i}" if i % 8 == 3 else None][i % 4]
        for i in range(4000)}
    assert max(Counter(r["task"] for r in rows).values()) < 1000
