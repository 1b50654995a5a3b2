"""Short codes for vectors: each part of a vector becomes the index of its codebook's nearest entry.

The nearest entry is found by Orchard's search ("A fast nearest-neighbor search
algorithm", 1991): every entry keeps a list of the others by distance. A search
walks the list of its best entry so far, jumps to the list of an entry that is
nearer, marks what it visited, and stops where the list passes twice the current
distance. All arithmetic is on integers, so results do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import read, stage
from termspace.session import broadcast_if_small

SCALE = 4096  # integer steps in 1.0


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def orchard(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest of `entries` for each of `points`, ties to the lower one, and its squared distance."""
    n, k = len(points), len(entries)
    between = squared(entries[:, None], entries[None])
    lists = np.argsort(between, axis=1, kind="stable")  # each entry first finds itself, or an equal one
    reach = np.take_along_axis(between, lists, 1)
    best, near = np.zeros(n, np.int64), squared(points, entries[0])
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    place, active = np.zeros(n, np.int64), np.arange(n)
    while len(active):
        # Beyond twice the current distance every entry is farther than the current one.
        active = active[place[active] < k]
        active = active[reach[best[active], place[active]] <= 4 * near[active]]
        seen = lists[best[active], place[active]]
        place[active] += 1
        fresh = ~visited[active, seen]
        rows, seen = active[fresh], seen[fresh]
        visited[rows, seen] = True
        distance = squared(points[rows], entries[seen])
        better = (distance < near[rows]) | ((distance == near[rows]) & (seen < best[rows]))
        rows = rows[better]
        best[rows], near[rows], place[rows] = seen[better], distance[better], 0
    return best, near


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """A batch of equally long vectors as an array of (part, row, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `label` and `steps`, the components in integer steps rounded down.

    Rows whose vector is null or holds null or non-finite components are left out.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>")).where(F.forall("embedding", sound))
    return good.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long")).alias("steps"))


def refined(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch.column(0), parts)):
                code, _ = orchard(points, codebooks[part])
                np.add.at(total[part], code, points)
                count[part] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(count)
        columns = [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    found = table.select("steps").mapInArrow(sums, "part long, entry long, n long, total array<long>")
    # One row for each task and entry; added up here component by component, one row an entry reaches the driver.
    added = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(width)])
    after = codebooks.copy()
    for part, entry, n, *total in added.collect():
        after[part, entry] = np.array(total, np.int64) // n
    return after


def coded(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all sound vectors, and the codebooks (part, entry, component) that decode them.

    `vectors` has `vec_id`, `embedding` and `label`. The result has `vec_id`,
    `label`, `code` (two hex digits a part) and `error` (squared distance to
    the decoded vector, in steps of 1/4096). Null, partly null and non-finite
    vectors are left out; repeated rows are coded each, null ids too. Codebooks
    start from the vectors with the `entries` smallest ids, null ids last.
    Vectors must have one length, which `parts` divides (a ValueError says so
    otherwise), and components below 32,768, so that errors fit 64 bits.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    table = stage(integer_vectors(vectors), "integer-vectors")
    sizes = [r["n"] for r in table.select(F.size("steps").alias("n")).distinct().limit(2).collect()]
    if len(sizes) > 1 or any(n % parts for n in sizes):
        raise ValueError(f"vectors need one length that {parts} divides")
    first = table.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).collect()
    width = sizes[0] // parts if sizes else 0
    codebooks = np.array([r["steps"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if width else 0):
        codebooks = refined(table, codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [orchard(points, codebooks[part]) for part, points in enumerate(_parts(batch.column(2), parts))] if len(batch) else []
            codes = np.array([code for code, _ in found], np.uint8).reshape(parts, -1).T
            error = sum(near for _, near in found) if found else np.zeros(0, np.int64)
            columns = [batch.column(0), batch.column(1), pa.array([bytes(c).hex() for c in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    codes = table.select("vec_id", "label", "steps").mapInArrow(encoded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    return codes, codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of every embedding, with the error of all embeddings of its label."""
    codes, codebooks = coded(read(spark, tables_dir, "embeddings"))
    codes = stage(codes, "vector-codes")
    per_label = broadcast_if_small(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(per_label, codes["label"].eqNullSafe(per_label["_label"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
