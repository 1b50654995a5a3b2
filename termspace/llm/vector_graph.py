"""Approximate nearest neighbours over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each shard greedy searches
propose neighbours for every vector, and relaxed distance pruning keeps a
diverse few of them (after Subramanya et al., "DiskANN", 2019). A query runs a
beam search over every shard, and the best hits of all shards are merged.

Nearness is the inner product. Vectors get one more component that gives all of
a shard the same length, which turns it into an ordinary distance for pruning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termspace.llm.tables import read, stage

SHARD_VECTORS = 8_192
QUERY_BLOCK = 8_192  # queries that meet one shard in one task
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 64, 160
RELAXATION = 1.2
AT_ONCE = 512  # searches that advance together
EXPANDED = 4  # beam entries expanded in each step


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest nodes found for each query, best first, and their inner products.

    `graph` holds the neighbours of each node, -1 where there are fewer.
    Missing results have node -1 and similarity -inf.
    """
    n = len(queries)
    ids = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, dtype=np.float32)
    done = np.ones((n, width), dtype=bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, queries @ vectors[start], False
    active = np.arange(n)
    while len(active):
        own, own_near, own_done = ids[active], near[active], done[active]
        order = np.argsort(own_done, axis=1, kind="stable")[:, :EXPANDED]  # rows are sorted by nearness
        chosen = np.where(np.take_along_axis(own_done, order, 1), -1, np.take_along_axis(own, order, 1))
        np.put_along_axis(own_done, order, True, 1)
        fresh = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(active), -1)
        fresh.sort(axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        sims = np.einsum("qd,qcd->qc", queries[active], vectors[fresh])
        sims[fresh < 0] = -np.inf
        sims[sims < own_near[:, -1:]] = -np.inf
        row, col = np.nonzero(sims > -np.inf)
        known = (own[row] == fresh[row, col][:, None]).any(axis=1)
        sims[row[known], col[known]] = -np.inf
        all_ids = np.concatenate([own, np.where(sims > -np.inf, fresh, -1)], axis=1)
        all_near = np.concatenate([own_near, sims], axis=1)
        all_done = np.concatenate([own_done, sims == -np.inf], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        ids[active], near[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_near, all_done))
        active = active[~done[active].all(axis=1)]
    return ids, near


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each of `nodes` among its `candidates` (-1: none)."""
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    own = vectors[candidates]
    length = float(vectors[0] @ vectors[0])
    to_node = np.maximum(0, length - np.einsum("qd,qcd->qc", vectors[nodes], own))
    to_node[candidates < 0] = np.inf
    between = np.maximum(0, length - own @ own.transpose(0, 2, 1))
    kept, rows = np.full((len(nodes), DEGREE), -1), np.arange(len(nodes))
    for k in range(DEGREE):
        first = to_node.argmin(axis=1)
        open_ = to_node[rows, first] < np.inf
        if not open_.any():
            break
        kept[open_, k] = candidates[rows, first][open_]
        to_node[RELAXATION**2 * between[rows, first] <= to_node] = np.inf
        to_node[rows, first] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """The pruned graph over vectors of equal length, and the node where searches start."""
    n, rng = len(vectors), np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, DEGREE))
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    order = rng.permutation(n)
    for low in range(0, n, AT_ONCE):
        nodes = order[low : low + AT_ONCE]
        found, _ = beam_search(vectors, graph, start, vectors[nodes], BUILD_BEAM)
        graph[nodes] = robust_prune(vectors, nodes, np.concatenate([found, graph[nodes]], axis=1))
        # Edges back: nodes that are full choose again among old and new neighbours.
        target, source = graph[nodes].ravel(), np.repeat(nodes, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        by = np.argsort(target, kind="stable")
        target, source = target[by], source[by]
        ends, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        for part in range(0, int(place.max(initial=-1)) + 1, DEGREE):  # popular nodes take their new edges in turns
            own = (place >= part) & (place < part + DEGREE)
            new = np.full((len(ends), DEGREE), -1)
            new[np.searchsorted(ends, target[own]), place[own] - part] = source[own]
            some = np.flatnonzero((new >= 0).any(axis=1))
            for block in range(0, len(some), AT_ONCE):
                at = some[block : block + AT_ONCE]
                graph[ends[at]] = robust_prune(vectors, ends[at], np.concatenate([graph[ends[at]], new[at]], axis=1))
    return graph, start


def equal_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([x.values.to_numpy(zero_copy_only=False) for x in column])


def searchable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` of the vectors that can be compared, one row for each id.

    Null, empty and zero vectors, those with null or non-finite components and
    those of another length than most are left out.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0))
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (size["n"] if size else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The `k` nearest vectors found for each row of `vectors` for which `is_query` holds.

    `vectors` has `vec_id` and `embedding`. Returns `query_id`, `rank` (from 1),
    `vec_id` and `score` (the inner product in double precision), ties by
    vec_id. A query is not its own neighbour; equal vectors are indexed once
    and all come back. Fewer rows come back where there are fewer candidates.
    """
    table = stage(searchable(vectors), "vectors")
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest k others.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = stage(table.withColumn("place", place).where(F.col("place") <= k + 1), "copies")
    index = copies.where("place = 1").select(F.col("vec_id").alias("node"), "embedding")
    queries = table.where(is_query)
    n_shards = max(1, math.ceil(index.count() / SHARD_VECTORS))
    n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def built(group: pa.Table) -> pa.Table:
        graph, start = build_graph(equal_length(_matrix(group.column("embedding"))))
        return pa.table({
            "shard": group.column("shard"), "node": group.column("node"), "embedding": group.column("embedding"),
            "place": pa.array(np.arange(len(graph))), "neighbours": pa.array(list(graph), pa.list_(pa.int64())), "start": pa.array(np.full(len(graph), start))})

    def searched(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"query_id": [], "node": [], "score": []}
        if len(shard) and len(asked):
            shard = shard.sort_by("place")
            exact, nodes = _matrix(shard.column("embedding")), shard.column("node").to_numpy()
            vectors, graph = equal_length(exact), _matrix(shard.column("neighbours"))
            wanted, ids = _matrix(asked.column("embedding")), asked.column("query_id").to_numpy()
            for low in range(0, len(wanted), AT_ONCE):
                own = wanted[low : low + AT_ONCE]
                flat = np.column_stack([own, np.zeros(len(own))]).astype(np.float32)
                best, _ = beam_search(vectors, graph, shard.column("start")[0].as_py(), flat, SEARCH_BEAM)
                best = best[:, : k + 1]
                row, col = np.nonzero(best >= 0)
                found["query_id"].append(ids[low + row])
                found["node"].append(nodes[best[row, col]])
                found["score"].append(np.einsum("ij,ij->i", own[row], exact[best[row, col]]))
        kinds = {"query_id": np.int64, "node": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in found.items()})

    dealt = index.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(n_shards)))
    graph = stage(dealt.groupBy("shard").applyInArrow(built, "shard long, node long, embedding array<double>, place long, neighbours array<long>, start long"), "graph")
    spread = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    asked = spread(queries.select(F.col("vec_id").alias("query_id"), "embedding"), "shard", n_shards).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
    hits = spread(graph, "block", n_blocks).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(searched, "query_id long, node long, score double")

    same = copies.select("embedding", "vec_id").join(index, "embedding").select("node", "vec_id")
    ranked = hits.join(same, "node").where("vec_id <> query_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, among all others."""
    return nearest(read(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
