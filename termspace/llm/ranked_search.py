"""Ranked keyword search for a set of queries, by the Best Position Algorithm.

Every term has an impact list: its documents by falling contribution to a score.
The lists of a query are read from the top in parallel, and each document met is
scored at once by direct accesses to the other lists (after Akbarinia, Pacitti and
Valduriez, "Best Position Algorithms for Top-k Queries", 2007). A list's best
position is the end of its unbroken run of seen positions, direct accesses
included. The contributions at the best positions bound the score of every unseen
document, and the search stops once that bound is strictly below the kth best.

Documents are searched in blocks of bounded size, each with its own lists; a task
carries its best documents from block to block, so later blocks stop earlier.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termspace.llm.tables import read, stage, whole_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
CELLS = 1 << 22  # terms times documents of a block, 8 bytes each
QUERY_TERMS = 1 << 13  # distinct terms of the queries that are searched in one pass
READ_AT_ONCE = 16  # positions of each list between two looks at the bound

Hit = tuple[int, int | None, int]  # falling score, document, order


def terms(text: str) -> list[str]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return TERM.findall(text.translate(LOWER))


def best_positions(impacts: np.ndarray, order: np.ndarray, sizes: np.ndarray, k: int, floor: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the `k` best of one query, and their scores.

    `impacts` (term, document) answers direct accesses, `order` lists each term's
    documents by falling impact, `sizes` how many have the term. `floor` is a
    score that `k` documents elsewhere have reached.
    """
    n_docs = impacts.shape[1]
    seen = np.zeros(n_docs, bool)
    found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    best, depth = np.zeros(len(order), np.int64), 0
    while True:
        # A list that is used up holds no unseen document and adds nothing to the bound.
        open_ = np.flatnonzero(best < sizes)
        bound = int(impacts[open_, order[open_, best[open_]]].sum())
        if not bound or bound < floor:
            break
        window = order[open_, depth : depth + READ_AT_ONCE]
        met = np.unique(window[np.arange(depth, depth + window.shape[1]) < sizes[open_, None]])
        met = met[~seen[met]]
        seen[met] = True
        depth += READ_AT_ONCE
        found.append(met)
        scores.append(impacts[:, met].sum(axis=0))
        for term in open_:
            at = max(int(best[term]), min(depth, int(sizes[term])))
            while at < sizes[term]:  # direct accesses may have seen the positions that follow
                unseen = ~seen[order[term, at : min(at + 64, sizes[term])]]
                if unseen.any():
                    at += int(unseen.argmax())
                    break
                at += len(unseen)
            best[term] = at
        known = np.concatenate(scores)
        if len(known) >= k:
            floor = max(floor, int(np.partition(known, -k)[-k]))
            keep = known >= floor
            found, scores = [np.concatenate(found)[keep]], [known[keep]]
    docs, known = np.concatenate(found), np.concatenate(scores)
    top = np.lexsort((ids[docs], -known))[:k]
    return docs[top][known[top] > 0], known[top][known[top] > 0]


def term_counts(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """`doc_id`, `n` (all terms) and the counts of the vocabulary's terms for every document with a term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, times = [], [], []
            for text in batch.column(1).to_pylist():
                own = terms(text)
                counts = Counter(own)
                shared = [t for t in counts if t in vocabulary]
                n.append(len(own))
                found.append([vocabulary[t] for t in shared])
                times.append([counts[t] for t in shared])
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(counted, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


def search_block(docs: DataFrame, queries: list[tuple[int | None, str]], k: int) -> DataFrame:
    """The `k` best documents of each of `queries`, a list of bounded size."""
    asked = [sorted(set(terms(text))) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted({t for own in asked for t in own}))}
    counts = stage(term_counts(docs, vocabulary), "query-term-counts")
    n_docs, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row a query term
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    wanted = [np.array([vocabulary[t] for t in own], np.int64) for own in asked]
    block_docs = max(1, CELLS // max(1, len(vocabulary)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[Hit]] = [[] for _ in queries]
        for batch in batches:
            for low in range(0, len(batch), block_docs):
                _search(batch.slice(low, block_docs), best)
        rows = [(q, doc, -score) for q, own in enumerate(best) for score, doc, _ in own]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int32(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    def _search(batch: pa.RecordBatch, best: list[list[Hit]]) -> None:
        names = batch.column(0).to_pylist()
        ids = np.array([-(2**63) if i is None else i for i in names], np.int64)  # null ids come first
        held = batch.column(2)
        doc = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy(zero_copy_only=False))
        term, times = held.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        m = 100 - 90 + (90 * batch.column(1).to_numpy() * n_docs) // length
        impacts = np.zeros((len(vocabulary), len(batch)), np.int64)
        impacts[term, doc] = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * m[doc]))
        order = np.argsort(-impacts, axis=1, kind="stable").astype(np.int32)
        sizes = (impacts > 0).sum(axis=1)
        for own, hits in zip(wanted, best, strict=True):
            floor = -hits[-1][0] if len(hits) == k else 0
            docs_, scores = best_positions(impacts[own], order[own], sizes[own], k, floor, ids)
            hits += [(-int(s), names[d], int(ids[d])) for d, s in zip(docs_, scores, strict=True)]
            hits.sort(key=lambda hit: (hit[0], hit[2]))
            del hits[k:]

    found = counts.mapInArrow(searched, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The queries in blocks of at most QUERY_TERMS distinct terms (or one query), read one after the other."""
    block: list[tuple[int | None, str]] = []
    known: set[str] = set()
    for item, text in queries.select(F.col("item_id").cast("long"), whole_text()).toLocalIterator():
        own = set(terms(text))
        if block and len(known | own) > QUERY_TERMS:
            yield block
            block, known = [], set()
        block.append((item, text))
        known |= own
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents of highest score above 0 for each of `queries`.

    `docs` has `doc_id` and `text`, `queries` has `item_id` and `text`; other
    columns are left out. Returns `item_id`, `rank` (from 1), `doc_id` and
    `score`, equal scores by ascending doc_id, null ids first. Null and empty
    texts hold no term, and a query without a known term has no rows.
    Documents in repeated rows are ranked each, and repeated queries answered each.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries):
        found = found.union(search_block(docs, block, k))
    return found


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
