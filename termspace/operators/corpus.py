"""Corpus operators: the manifest of files, decoding, tokenizing, screening and bags.

All operators are DataFrame-to-DataFrame functions. Per-document work is a
narrow projection (no shuffle); the only shuffle here is the one that picks a
single version of every listed path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termspace.functions import text as tx
from termspace.session import broadcast_if_small


def corpus_versions(doc_files: DataFrame, latest: bool = False) -> DataFrame:
    """One row per distinct path: the version first listed, with its content.

    The earliest `listed_at` wins (with `latest`, the last one, which
    `first_listed_at` then holds); among rows tied on it the content least in
    byte order wins, null content first. Other listings of a path are ignored. The per-path minimum is computed without the content
    column (partial aggregation, so a path listed very often never lands in
    one task with all its bytes); the content is then fetched with an
    equi-join on (path, listed_at), which spreads the listings of a hot path
    over many partitions.

    Columns: path, name, source, first_listed_at, length, n_listings, content.
    """
    pick = F.max if latest else F.min
    firsts = doc_files.groupBy("path").agg(
        pick("listed_at").alias("first_listed_at"),
        F.count(F.lit(1)).alias("n_listings"),
    )
    listed = doc_files.select(
        "path", F.col("listed_at").alias("first_listed_at"), "source", "content"
    )
    candidates = listed.join(firsts, ["path", "first_listed_at"])
    tie = Window.partitionBy("path", "first_listed_at").orderBy(F.col("content").asc_nulls_first())
    chosen = candidates.withColumn("_rn", F.row_number().over(tie)).where(F.col("_rn") == 1)
    return chosen.select(
        "path",
        tx.document_name("path").alias("name"),
        "source",
        "first_listed_at",
        F.octet_length("content").cast("long").alias("length"),
        "n_listings",
        "content",
    )


def listed_paths(doc_files: DataFrame) -> DataFrame:
    """path and first_listed_at of every corpus path, without reading file contents."""
    return doc_files.groupBy("path").agg(F.min("listed_at").alias("first_listed_at"))


def list_corpus_files(doc_files: DataFrame) -> DataFrame:
    """The manifest: one row per distinct path in its first-listed version."""
    return corpus_versions(doc_files).drop("content")


def decode_documents(versions: DataFrame) -> DataFrame:
    """path and text: the chosen version's bytes decoded as UTF-8 (never fails)."""
    return versions.select("path", tx.decode_utf8("content").alias("text"))


def with_clean_terms(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `terms`, the document tokenizer's array of clean terms."""
    return documents.withColumn("terms", tx.clean_terms(text_col))


def explode_terms(documents: DataFrame, key: str = "path", terms_col: str = "terms") -> DataFrame:
    """One row per term of the array: key, pos (0-based, int) and term."""
    # With a plain posexplode, Spark first filters on the size of the array, which tokenizes every text twice.
    return documents.select(key, F.posexplode_outer(terms_col).alias("pos", "term")).where(F.col("term").isNotNull())


def clean_tokens(documents: DataFrame, key: str = "path", text_col: str = "text") -> DataFrame:
    """Ordered clean tokens of each document: key, pos, term."""
    return explode_terms(with_clean_terms(documents.select(key, text_col), text_col), key)


def screen_documents(documents: DataFrame, key: str = "path", text_col: str = "text") -> DataFrame:
    """key, n_tokens and accepted (at least one clean token).

    The test comes before the length and stop-word filters, so a document of
    stop words or one-letter tokens is accepted. Nothing is deleted.
    """
    n = F.size(tx.clean_terms(text_col)).cast("long")
    return documents.select(key, n.alias("n_tokens")).withColumn("accepted", F.col("n_tokens") > 0)


def drop_short_tokens(tokens: DataFrame, min_length: int = 2) -> DataFrame:
    """Tokens with at least `min_length` characters; positions keep their gaps."""
    return tokens.where(F.length("term") >= min_length)


def load_stop_list(stop_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """The distinct words of one list exactly as written, the empty string excluded."""
    return (
        stop_terms.where((F.col("list_name") == list_name) & (F.col("term") != ""))
        .select("term")
        .distinct()
    )


def remove_stop_words(tokens: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Drop every occurrence of a stop word and keep every other occurrence.

    A left anti-join, which keeps repeats (set difference would not). The
    stop list is counted and broadcast when small, so the token side never
    shuffles for it.
    """
    return tokens.join(broadcast_if_small(stop_list), "term", "left_anti")


def stop_words_found(corpus_tokens: DataFrame, stop_list: DataFrame, key: str = "path") -> DataFrame:
    """Distinct stop words among the corpus tokens with occurrence and document counts."""
    hits = corpus_tokens.join(broadcast_if_small(stop_list), "term", "left_semi")
    return hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.countDistinct(key).alias("n_documents"),
    )


def split_words(documents: DataFrame, key: str = "path", text_col: str = "text") -> DataFrame:
    """One row per white-space separated word: key, pos, word."""
    return documents.select(key, F.posexplode(tx.whitespace_words(text_col)).alias("pos", "word"))


def split_lines(documents: DataFrame, key: str = "path", text_col: str = "text") -> DataFrame:
    """One row per non-empty line: key, line_no (all lines counted), line.

    Lines end at LF, CR or CR LF; terminators are not part of the line.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\r\n|\r|\n", -1)
    return (
        documents.select(key, F.posexplode(lines).alias("line_no", "line"))
        .where(F.col("line") != "")
    )


def document_names(manifest: DataFrame) -> DataFrame:
    """path, name and n_same_name, the number of distinct paths with that name."""
    named = manifest.select("path", tx.document_name("path").alias("name"))
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n_same_name"))
    return named.join(counts, "name").select("path", "name", "n_same_name")


def document_snippets(documents: DataFrame, length: int = 500) -> DataFrame:
    """path and snippet: the first characters of the text with line breaks removed."""
    return documents.select("path", tx.snippet("text", length).alias("snippet"))
