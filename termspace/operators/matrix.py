"""Matrix views of the index over the ordinals: histograms, incidence, vectors.

The stored index is sparse. Dense forms are generated per document from the
vocabulary size V with `sequence(0, V-1)`, never by pairing every document
with every term in a join; they are opt-in, as their size is N x V.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termspace.operators.ordinals import dense_ordinals


def term_ordinals(term_stats: DataFrame) -> DataFrame:
    """term_id 0..V-1 in ascending term order, and term."""
    return dense_ordinals(term_stats.select("term"), "term", "term_id").select("term_id", "term")


def document_ordinals(accepted: DataFrame) -> DataFrame:
    """doc_index 0..N-1 in ascending binary order of the full path, path and name."""
    return dense_ordinals(accepted.select("path", "name"), "path", "doc_index").select("doc_index", "path", "name")


def sparse_cells(postings: DataFrame, docs: DataFrame, vocab: DataFrame, value_col: str = "tf") -> DataFrame:
    """doc_index, term_id and value for every posting, joined to both ordinal tables."""
    return (
        postings.join(vocab, "term").join(docs.select("path", "doc_index"), "path")
        .select("doc_index", "term_id", F.col(value_col).alias("value"))
    )


def assemble_vectors(cells: DataFrame, docs: DataFrame, size: int, value_type: str = "double") -> DataFrame:
    """One sparse vector per document: doc_index, path, size, indices, values.

    Each document's cells are gathered and sorted by term_id inside its own
    group, bounded by the document's distinct terms. Documents without cells
    (an empty bag) get two empty arrays.
    """
    grouped = cells.groupBy("doc_index").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "value"))).alias("_cells")
    )
    empty_idx = F.array().cast("array<bigint>")
    empty_val = F.array().cast(f"array<{value_type}>")
    return docs.select("doc_index", "path").join(grouped, "doc_index", "left").select(
        "doc_index", "path", F.lit(size).cast("long").alias("size"),
        F.coalesce(F.transform("_cells", lambda c: c["term_id"]), empty_idx).alias("indices"),
        F.coalesce(F.transform("_cells", lambda c: c["value"].cast(value_type)), empty_val).alias("values"),
    )


def dense_array(indices: Column, values: Column | None, size: int, value_type: str = "double",
                fill: int | float | None = None) -> Column:
    """The dense array of `size` values from ascending sparse indices and their values.

    Built in one pass as runs of zeros between the entries: entry k is
    preceded by indices[k] - indices[k-1] - 1 zeros, and the last run fills
    up to `size`. Linear in size + entries; no per-position lookup. With
    `values` None every entry is `fill`. `values` should be a stored column:
    an expression would be re-evaluated at every entry.
    """
    zero = F.lit(0).cast(value_type)
    empty = F.array().cast(f"array<{value_type}>")
    nnz = F.size(indices)

    def run(k: Column) -> Column:
        start = F.when(k == 0, F.lit(0).cast("long")).otherwise(F.get(indices, k - 1) + 1)
        end = F.when(k == nnz, F.lit(size).cast("long")).otherwise(F.get(indices, k))
        entry = F.lit(fill) if values is None else F.get(values, k)
        value = F.when(k < nnz, F.array(entry.cast(value_type))).otherwise(empty)
        return F.concat(F.array_repeat(zero, (end - start).cast("int")), value)

    return F.flatten(F.transform(F.sequence(F.lit(0), nnz), run))


def densify(vectors: DataFrame, size: int) -> DataFrame:
    """doc_index and weights: the dense array of `size` values, 0.0 where absent."""
    return vectors.select("doc_index", dense_array(F.col("indices"), F.col("values"), size).alias("weights"))


def inverted_lists(cells: DataFrame, vocab: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """term_id, term, doc_indices (ascending) and df for every vocabulary term.

    Two levels: documents are first gathered per (term, range of doc_index)
    and sorted there in parallel, then each term only concatenates its
    already sorted blocks in block order. A term present in most documents
    therefore never sorts its whole list in one task.
    """
    blocked = cells.withColumn("_block", F.floor(F.col("doc_index") / F.lit(block_size)))
    per_block = blocked.groupBy("term_id", "_block").agg(
        F.sort_array(F.collect_list("doc_index")).alias("_docs")
    )
    merged = per_block.groupBy("term_id").agg(
        F.sort_array(F.collect_list(F.struct("_block", "_docs"))).alias("_parts")
    )
    lists = merged.select("term_id", F.flatten(F.transform("_parts", lambda p: p["_docs"])).alias("doc_indices"))
    return vocab.join(lists, "term_id").select(
        "term_id", "term", "doc_indices", F.size("doc_indices").cast("long").alias("df")
    )
