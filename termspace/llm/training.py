"""Bounded samples of documents on which the text classifiers are fitted."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termspace.llm.tables import whole_text

SAMPLE_BYTES = 1 << 28  # most text that one sample brings to the driver


def sampled_texts(docs: DataFrame, ids: DataFrame, limit: int, most_bytes: int = SAMPLE_BYTES) -> list[tuple[str, int]]:
    """Texts and labels of at most `limit` documents, in a fixed pseudo-random order.

    `ids` has `doc_id` and `label`. Texts of any length are taken whole; where
    they are long, the sample ends earlier, before it exceeds `most_bytes`, but
    holds one text at least. Empty texts are left out.
    """
    chosen = ids.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).withColumn("place", F.xxhash64("doc_id"))
    texts = docs.select("doc_id", whole_text().alias("text")).where(F.octet_length("text") > 0).join(F.broadcast(chosen), "doc_id")
    sizes = sorted(texts.groupBy("place", "doc_id").agg(F.sum(F.octet_length("text").cast("long")).alias("size")).collect())
    within = sum(total <= most_bytes for total in accumulate(r["size"] for r in sizes))
    taken = [r["doc_id"] for r in sizes[: max(1, within)]]
    rows = texts.where(F.col("doc_id").isin(taken)).select("doc_id", "text", "label").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))][:limit]
