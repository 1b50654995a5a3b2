"""Packing of documents into padded training batches with optimal length buckets.

The lengths of all documents form one histogram of bounded size. Dynamic
programming over it chooses the bucket boundaries that need the least padding,
and inside each bucket documents fill batches up to a budget of tokens.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termspace.llm import token_counts
from termspace.llm.tables import read, stage

EXACT_LENGTHS = 1024  # longer ones are rounded up to the next of 64 steps an octave
STEPS = 64
SHARD_ROWS = 20_000  # documents numbered in one task, on average


def binned(length: Column) -> Column:
    """The length rounded up to a step of the histogram, under 1.1 % above it."""
    step = F.ceil(F.pow(F.lit(2.0), F.ceil(F.log2(length.cast("double")) * STEPS) / STEPS))
    return F.when(length <= EXACT_LENGTHS, F.greatest(length, F.lit(1))).otherwise(F.greatest(step, length)).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` buckets with the least total padding.

    `lengths` ascend; each document is padded to the bound of its bucket.
    """
    size = np.asarray(lengths, dtype=float)
    upto = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=float))])
    n = len(size)
    # padded[j, i]: tokens if lengths i .. j share the bucket that ends at length j.
    padded = np.where(np.arange(n)[None, :] <= np.arange(n)[:, None], size[:, None] * (upto[1:, None] - upto[None, :n]), np.inf)
    best, cuts = padded[:, 0], []
    for _ in range(min(buckets, n) - 1):
        total = padded + np.concatenate([[0.0], best[:-1]])[None, :]
        cuts.append(total.argmin(axis=1))
        best = total.min(axis=1)
    bounds, end = [], n - 1
    for cut in reversed(cuts):
        bounds.append(lengths[end])
        end = int(cut[end]) - 1
        if end < 0:
            return bounds[::-1]
    return [lengths[end], *bounds[::-1]]


def pack(lengths: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Bucket and batch of each row of `lengths` (`doc_id`, `n_tokens`).

    Returns `doc_id`, `n_tokens`, `padded_tokens` (the bound of its bucket),
    `batch_id` and `slot` (place in the batch, from 0). A batch holds documents
    of one bucket, at most `batch_tokens` tokens with padding; a document
    longer than that makes a batch of its own. Null or zero lengths are padded
    to the smallest bucket. Repeated rows each get a place; an empty table
    gives an empty result.
    """
    rows = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).withColumn("step", binned(F.col("n_tokens")))
    histogram = sorted((r["step"], r["count"]) for r in rows.groupBy("step").count().collect())
    if not histogram:
        return rows.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("padded_tokens"), F.lit("").alias("batch_id"), F.lit(0).alias("slot"))
    bounds = best_boundaries([s for s, _ in histogram], [n for _, n in histogram], buckets)
    held = [sum(n for s, n in histogram if low < s <= high) for low, high in zip([0, *bounds], bounds)]
    shards = [math.ceil(n / SHARD_ROWS) for n in held]
    bucket = sum((F.col("step") > b).cast("int") for b in bounds)
    place = rows.withColumn("bucket", bucket).select(
        "doc_id", "n_tokens", "bucket", F.array(*map(F.lit, bounds))[F.col("bucket")].cast("long").alias("padded_tokens"),
        F.xxhash64("doc_id", "n_tokens").alias("mixed"), F.array(*map(F.lit, shards))[F.col("bucket")].alias("shards"))
    place = place.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "mixed"), F.col("shards")))
    number = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("mixed", "doc_id")) - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    return place.withColumn("number", number).select(
        "doc_id", "n_tokens", "padded_tokens",
        F.concat_ws("-", "bucket", "shard", F.floor(F.col("number") / fits)).alias("batch_id"), (F.col("number") % fits).cast("int").alias("slot"))


def document_lengths(docs: DataFrame) -> DataFrame:
    """`doc_id` and its length in tokens, stored so that the texts are read once."""
    return stage(token_counts.token_counts(docs, token_counts.default_tokenizer()).select("doc_id", "n_tokens"), "lengths")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the padded training batches."""
    return pack(document_lengths(read(spark, tables_dir, "documents")))
