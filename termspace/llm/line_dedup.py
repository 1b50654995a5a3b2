"""Removal of lines that many documents share, keeping one document's copy.

Lines travel as 128-bit hashes, range-partitioned and sorted by document and
position, so that one pass over each partition finds the first occurrence in
every document. Documents are dealt into slices within a hash, which lets range
partitions split a line found in a third of all documents. The decision is a
run-length compressed keep bitmap for each document that loses lines; the texts
are read again only to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termspace.llm.tables import read, stage, whole_text

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_THE_END = 2**31 - 1
SLICES = 1024  # parts into which the documents of one line can be split


def line_key(line: Column) -> Column:
    """The line without surrounding blanks, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def text_hash() -> Column:
    """Tells rows that share a doc_id apart by their text."""
    return F.xxhash64(whole_text())


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least `min_chars` characters: two hashes, document, position."""
    lines = docs.select("doc_id", text_hash().alias("text_hash"), F.posexplode(F.split(whole_text(), "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(7), "key").alias("h2"), "doc_id", "text_hash", "position")


def first_occurrences(lines: DataFrame) -> DataFrame:
    """The first of each document's rows for each line, by position."""
    sliced = lines.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    # The window keeps the range partitions: it sorts and reads them, without another shuffle.
    by_document = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc_nulls_last("doc_id"), "position")
    seen = (F.row_number().over(by_document) > 1) & F.lag("doc_id").over(by_document).eqNullSafe(F.col("doc_id"))
    return sliced.repartitionByRange("h1", "h2", "slice").withColumn("seen", seen).where("not seen").select("h1", "h2", "doc_id", "position")


def keep_maps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: `doc_id`, `text_hash`, `n_dropped`, `keep_runs`.

    A line of at least `min_chars` characters found in `min_docs` documents
    stays only in the one with the largest doc_id, there as often as it
    occurs. `keep_runs` lists the runs of lines that stay as (start, length),
    0-based; the last run is open-ended. Documents that keep every line have
    no row. Rows with the same doc_id count as one document; a null doc_id is
    smaller than any other.
    """
    lines = stage(line_occurrences(docs, min_chars), "line-hashes")
    firsts = first_occurrences(lines.select("h1", "h2", "doc_id", "position"))
    shared = firsts.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)
    shared = stage(shared.select("h1", "h2", "keeper"), "shared-lines")  # apart from the join, which can then split a hot line
    lost = lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = lost.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda p: p + 1))
    ends = F.concat("dropped", F.array(F.lit(TO_THE_END)))
    runs = F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e - s).alias("length")))
    return dropped.select("doc_id", "text_hash", F.size("dropped").cast("long").alias("n_dropped"), F.filter(runs, lambda r: r["length"] > 0).alias("keep_runs"))


def kept_text(text: Column, keep_runs: Column) -> Column:
    """The lines that the bitmap keeps, joined again; without a bitmap, the text as it is."""
    # The one-element array binds the split lines to a variable, so that they are split once.
    bound = F.array(F.struct(F.split(text, "\n", -1).alias("lines"), keep_runs.alias("runs")))
    joined = F.transform(bound, lambda b: F.array_join(F.flatten(F.transform(b["runs"], lambda r: F.slice(b["lines"], r["start"] + 1, r["length"]))), "\n"))
    return F.when(keep_runs.isNull(), text).otherwise(joined[0])


def with_kept_text(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """`docs` with the added columns `kept` (text without its shared lines) and `n_dropped`.

    Every row stays, empty and null texts as the empty text. Added columns
    replace columns of the same name.
    """
    maps = keep_maps(docs.select("doc_id", "text"), min_chars, min_docs).select(
        F.col("doc_id").alias("_map_id"), F.col("text_hash").alias("_map_hash"), F.col("n_dropped").alias("_map_dropped"), F.col("keep_runs").alias("_map_runs"))
    same = docs["doc_id"].eqNullSafe(maps["_map_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == maps["_map_hash"])
    joined = docs.join(maps.hint("shuffle_hash"), same, "left")
    joined = joined.withColumn("kept", kept_text(whole_text(), F.col("_map_runs"))).withColumn("n_dropped", F.coalesce("_map_dropped", F.lit(0).cast("long")))
    return joined.drop("_map_id", "_map_hash", "_map_dropped", "_map_runs")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the SHA-256 of what stays of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return with_kept_text(docs).select(
        "doc_id", F.size(F.split(whole_text(), "\n", -1)).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


# States deduplicated_lines without its bitmaps.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.doc_id, position, line, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped
  FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
