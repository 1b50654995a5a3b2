"""Index operators: postings, document frequencies, IDF and TF-IDF weights.

The index is stored sparse and long-form: one row per (document, term) with
a non-zero count. Nothing here builds a dense N x V matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termspace.functions import text as tx


def with_term_counts(documents: DataFrame) -> DataFrame:
    """Replace the array `terms` by `counts`: each distinct term of the row, ascending, with tf, its number of occurrences.

    Counted inside the row, so no token is shuffled: in the sorted array equal
    terms stand side by side, and a count is the distance between two places
    where one of them ends.
    """
    others = [c for c in documents.columns if c != "terms"]
    ordered = documents.select(*others, F.sort_array("terms").alias("_terms"))
    places = F.transform("_terms", lambda _, i: i + 1)
    last = lambda end: (end == F.size("_terms")) | (F.get("_terms", end) != F.get("_terms", end - 1))
    ended = ordered.withColumn("_ends", F.filter(places, last))
    count = lambda end, k: F.struct(
        F.get("_terms", end - 1).alias("term"), (end - F.coalesce(F.get("_ends", k - 1), F.lit(0))).cast("long").alias("tf"))
    return ended.select(*others, F.transform("_ends", count).alias("counts"))


def term_frequencies(counted: DataFrame, key: str = "path") -> DataFrame:
    """Postings: key, term and tf of every entry of `counts`."""
    return counted.select(key, F.inline("counts"))


def document_frequencies(postings: DataFrame) -> DataFrame:
    """term and df, the number of documents holding it (postings are unique)."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_statistics(postings: DataFrame, n_docs: int | Column) -> DataFrame:
    """term, df and idf = log10((N + log10 N) / df) over N accepted documents."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return document_frequencies(postings).select("term", "df", tx.idf(n, F.col("df")).alias("idf"))


def tfidf_weights(postings: DataFrame, term_stats: DataFrame, key: str = "path") -> DataFrame:
    """key, term, tf and weight = tf x idf; no length normalization."""
    return postings.join(term_stats.select("term", "idf"), "term").select(
        key, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def document_norms(postings: DataFrame, term_stats: DataFrame, key: str = "path") -> DataFrame:
    """key and norm, the Euclidean length of the document's tf x idf vector."""
    weights = tfidf_weights(postings, term_stats, key)
    return weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
