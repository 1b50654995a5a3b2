"""Scores of many texts against many documents, block by block.

A join on terms makes one row for every term that a query and a document share,
and all of them are shuffled to be added up. Here queries and documents are kept
as sparse vectors and dealt into blocks. Each task multiplies one block of
queries by one block of documents and returns only what its caller picks from
the scores, so what is shuffled grows with the vectors and not with the products.

Scores are those of `search.score_documents`: the sum of tf x qtf x idf^2 over
the shared terms. They do not depend on the blocks. Products of common terms are
matrix products of whole numbers, exact in any order: idf^2 is split into parts
of 26 bits. All other products are added in term order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspace.operators.search import TIE_DIGITS
from termspace.session import broadcast_if_small, new_run_dir

BLOCK_CELLS = 6_000_000  # terms of a block, counted once for each of its texts
BLOCK_DOCS = 8_192
KEPT_SCORES = 16_000_000  # scores of a block where all of them are kept
SCORES_AT_ONCE = 1 << 21
PRODUCTS_AT_ONCE = 1 << 20
COMMON_IDF = 1.0  # terms of more than about a tenth of the documents
COLUMNS_AT_ONCE = 1_024
_PART = float(1 << 26)
_PARTS = 4

# Takes the scores of some queries (rows) with all documents of a block, those queries and those documents.
Pick = Callable[[np.ndarray, pa.Table, pa.Table], pa.Table]


def vectors(postings: DataFrame, terms: DataFrame, key: str, tf: str = "tf") -> DataFrame:
    """One row for each `key`: its ascending `terms` (ordinals), their `counts` and `idfs`, and `norm`, its Euclidean length.

    `terms` has term, term_id and idf. The rows are stored once and read back.
    """
    cells = postings.select(key, "term", tf).join(terms, "term")
    cell = F.struct(F.col("term_id").cast("int").alias("term_id"), F.col(tf).cast("int").alias("tf"), "idf")
    weight = F.col(tf) * F.col("idf")
    grouped = cells.groupBy(key).agg(F.sort_array(F.collect_list(cell)).alias("cells"), F.sqrt(F.sum(weight * weight)).alias("norm"))
    path = new_run_dir(postings.sparkSession, "vectors")
    grouped.select(key, F.col("cells.term_id").alias("terms"), F.col("cells.tf").alias("counts"), F.col("cells.idf").alias("idfs"), "norm").write.parquet(path)
    return postings.sparkSession.read.parquet(path)


def numbered_terms(term_ordinals: DataFrame, term_stats: DataFrame) -> DataFrame:
    """term, term_id and idf of the vocabulary, broadcast where it is small."""
    return broadcast_if_small(term_ordinals.select("term", "term_id").join(term_stats.select("term", "idf"), "term"))


def _cells(table: pa.Table, *values: str) -> tuple[np.ndarray, ...]:
    """The row number of every term of the vectors, the terms, and the arrays `values` beside them."""
    lists = [table.column(name).combine_chunks() for name in ("terms", *values)]
    rows = np.repeat(np.arange(len(table)), lists[0].value_lengths().to_numpy())
    return rows, *(x.flatten().to_numpy() for x in lists)


def scored(queries: pa.Table, documents: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The first row and the scores of some queries at a time, with a column for each document."""
    n_docs = len(documents)
    doc, term, tf = _cells(documents, "counts")
    by_term = np.argsort(term, kind="stable")
    doc, term, tf = doc[by_term], term[by_term], tf[by_term].astype(np.float64)
    known, first = np.unique(term, return_index=True)
    ends = np.append(first, len(term))
    row, term, qtf, idf = _cells(queries, "counts", "idfs")
    place = np.searchsorted(known, term)
    found = place < len(known)
    found[found] = known[place[found]] == term[found]
    row, place, qtf, idf = row[found], place[found], qtf[found].astype(np.float64), idf[found]
    common = idf < COMMON_IDF
    columns = np.unique(place[common])
    step = max(1, SCORES_AT_ONCE // max(1, n_docs))
    for low in range(0, len(queries), step):
        high = min(low + step, len(queries))
        own = slice(*np.searchsorted(row, [low, high]))
        r, p, w, i, c = row[own] - low, place[own], qtf[own], idf[own] ** 2, common[own]
        scores = _rare(r[~c], p[~c], w[~c], i[~c], doc, tf, ends, (high - low, n_docs))
        if len(columns):
            parts = np.zeros((_PARTS, *scores.shape))
            for at in range(0, len(columns), COLUMNS_AT_ONCE):
                parts += _common(r[c], p[c], w[c], i[c], doc, tf, ends, columns[at : at + COLUMNS_AT_ONCE], scores.shape)
            total = parts[-1]
            for part in parts[-2::-1]:
                total = part + total / _PART
            scores += total / _PART
        yield low, scores


def _rare(row, place, qtf, square, doc, tf, ends, shape) -> np.ndarray:
    """Scores by terms that few documents hold: each product is added by itself, in term order."""
    scores = np.zeros(shape)
    held = ends[place + 1] - ends[place]
    total = np.concatenate([[0], np.cumsum(held)])
    starts = np.searchsorted(row, np.arange(shape[0] + 1))
    low = 0
    while low < shape[0]:
        limit = total[starts[low]] + PRODUCTS_AT_ONCE
        high = max(low + 1, int(np.searchsorted(total[starts], limit, side="right")) - 1)
        own = slice(starts[low], starts[high])
        n = held[own]
        if n.sum():
            at = np.arange(n.sum()) + np.repeat(ends[place[own]] - (total[own] - total[own.start]), n)
            cell = np.repeat((row[own] - low) * shape[1], n) + doc[at]
            scores[low:high] = np.bincount(cell, tf[at] * np.repeat(qtf[own], n) * np.repeat(square[own], n), (high - low) * shape[1]).reshape(-1, shape[1])
        low = high
    return scores


def _common(row, place, qtf, square, doc, tf, ends, columns, shape) -> np.ndarray:
    """Scores by terms that many documents hold, the `columns`, in _PARTS parts of whole numbers, exact in any order."""
    inside = (place >= columns[0]) & (place <= columns[-1])
    row, column, qtf, rest = row[inside], np.searchsorted(columns, place[inside]), qtf[inside], square[inside]
    held = ends[columns + 1] - ends[columns]
    at = np.arange(held.sum()) + np.repeat(ends[columns] - (np.cumsum(held) - held), held)
    counts = np.zeros((len(columns), shape[1]))
    counts[np.repeat(np.arange(len(columns)), held), doc[at]] = tf[at]
    parts = np.zeros((_PARTS, shape[0], len(columns)))
    for part in parts:
        rest = rest * _PART
        whole = np.floor(rest)
        part[row, column] = qtf * whole
        rest -= whole
    return (parts.reshape(-1, len(columns)) @ counts).reshape(_PARTS, *shape)


def compare(queries: DataFrame, documents: DataFrame, pick: Pick, schema: str | T.StructType, most_scores: int | None = None) -> DataFrame:
    """What `pick` returns for all `queries` and `documents`, both rows of `vectors` with any further columns.

    Several tasks see each query, each with other documents. A `pick` that keeps
    most scores needs `most_scores`, about the number of them in one block.
    """
    spark = queries.sparkSession
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    (n_queries, query_cells), (n_docs, doc_cells) = size(queries), size(documents)
    doc_blocks = max(1, -(-doc_cells // BLOCK_CELLS), -(-n_docs // BLOCK_DOCS))
    tasks = 3 * spark.sparkContext.defaultParallelism
    query_blocks = max(1, -(-query_cells // BLOCK_CELLS), min(-(-tasks // doc_blocks), n_queries // 256))
    if most_scores:
        query_blocks = max(query_blocks, -(-n_queries * n_docs // (doc_blocks * most_scores)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # By content: the rows of a block hold about as many terms as those of any other.
        block = F.pmod(F.xxhash64(*[c for c in df.columns if c not in ("terms", "counts", "idfs")]), F.lit(n_own)).cast("int")
        fresh = df.toDF(*df.columns)  # a table compared with itself needs columns of its own on each side
        return fresh.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def picked(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [pick(scores, asked.slice(low, len(scores)), held) for low, scores in scored(asked, held)]
        return pa.concat_tables(found or [pick(np.zeros((0, len(held))), asked, held)])

    left = dealt(queries, "query_block", query_blocks, "doc_block", doc_blocks).groupBy("query_block", "doc_block")
    right = dealt(documents.drop("idfs"), "doc_block", doc_blocks, "query_block", query_blocks).groupBy("query_block", "doc_block")
    return left.cogroup(right).applyInArrow(picked, schema)


def best(scores: np.ndarray, k: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` highest scores above 0 of each row; ties at TIE_DIGITS go to the smaller `order`."""
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = scores.shape[1] - min(int(k.max()), scores.shape[1])
    cut = np.partition(scores, least, axis=1)[:, least] * (1 - 10.0 ** (2 - TIE_DIGITS))
    row, column = np.nonzero((scores >= cut[:, None]) & (scores > 0))
    value = scores[row, column]
    scale = 10.0 ** (TIE_DIGITS - 1 - np.floor(np.log10(value)))
    by = np.lexsort((order[column], -np.round(value * scale) / scale, row))
    row, column = row[by], column[by]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k[row]], column[rank < k[row]]


def best_documents(queries: DataFrame, documents: DataFrame, key: str, other: bool = False) -> DataFrame:
    """`key`, doc_index and score of the `k` best documents of each query in each block of documents.

    `queries` has `key` and `k`, `documents` has doc_index. With `other`, `key`
    is a doc_index too and a document is not its own result.
    """
    def pick(scores: np.ndarray, asked: pa.Table, held: pa.Table) -> pa.Table:
        doc = held.column("doc_index").to_numpy()
        if other:
            scores[asked.column(key).to_numpy()[:, None] == doc] = 0
        row, column = best(scores, asked.column("k").to_numpy(), doc)
        return pa.table({key: asked.column(key).take(pa.array(row)), "doc_index": doc[column], "score": scores[row, column]})

    kind = dict(queries.dtypes)[key]
    return compare(queries, documents.select("doc_index", "terms", "counts"), pick, f"{key} {kind}, doc_index long, score double")


def all_scores(queries: DataFrame, documents: DataFrame, keep: str) -> DataFrame:
    """`keep`, doc_index and score of every query and document with a score above 0.

    `keep` is a column of `queries`, `documents` has doc_index. Tasks return one
    row for each query and block of documents, which is unfolded after them.
    """
    def pick(scores: np.ndarray, asked: pa.Table, held: pa.Table) -> pa.Table:
        row, column = np.nonzero(scores > 0)
        ends = pa.array(np.searchsorted(row, np.arange(len(scores) + 1)), pa.int32())
        matches = pa.StructArray.from_arrays([pa.array(held.column("doc_index").to_numpy()[column]), pa.array(scores[row, column])], ["doc_index", "score"])
        return pa.table({keep: asked.column(keep).slice(0, len(scores)), "matches": pa.ListArray.from_arrays(ends, matches)})

    match = T.StructType([T.StructField("doc_index", T.LongType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([queries.schema[keep], T.StructField("matches", T.ArrayType(match))])
    found = compare(queries, documents.select("doc_index", "terms", "counts"), pick, schema, KEPT_SCORES)
    return found.select(keep, F.inline("matches"))
