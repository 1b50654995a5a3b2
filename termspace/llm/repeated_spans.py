"""Removal of long byte strings that occur more than once in a corpus.

Every window of `length` bytes is assigned to the smallest hash of a short
string inside it, so equal windows meet under the same key at the same distance
from it. Stretches of windows that are equal as a whole are found by their
digests. Where stretches of one key differ, their texts are lined up at the key
and a column-wise construction decides which windows repeat: each round inserts
one symbol of every text and updates the sorted order of the collection and the
lengths that neighbours have in common (after Bauer, Cox and Rosone,
"Lightweight algorithms for constructing and inverting the BWT of string
collections", 2013, and Durbin's positional variant, 2014).

A key with more differing stretches than one task should hold, as a passage quoted
in very many contexts has, is split: its stretches are cut into shorter runs of windows,
keyed by the longer string that all windows of a run share. Runs inside the passage are
then equal as a whole, and only those across its ends are cut again.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import read, stage, whole_text

ANCHOR = 40  # bytes of the short strings
PART = 1 << 22  # a longer text is searched in overlapping parts; positions fit 24 bits
TEXTS_AT_ONCE = 6_000  # stretches that a task holds in memory, plus those of the last key
ROWS_AT_ONCE = 1_000
KEY_TEXTS = 2_000  # differing stretches of one key that are compared in one task
SPLIT = 8  # runs that a stretch of a crowded key is cut into
NO_SYMBOL = 256
_BASE = 0x9E3779B97F4A7C15


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes that start at each position."""
    powers, sums, size = {}, {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while size < 32:
        powers[size] = np.uint64(pow(_BASE, size, 1 << 64))
        own = sums[size]
        sums[2 * size] = own[:-size] * powers[size] + own[size:]
        size *= 2
    n = len(data) - ANCHOR + 1
    h = sums[32][:n] * np.uint64(pow(_BASE, 8, 1 << 64)) + sums[8][32 : 32 + n]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: key, anchor, first window and number of windows."""
    n, span = len(data) - length + 1, length - ANCHOR + 1
    h = anchor_hashes(data)
    low = np.uint64((1 << 24) - 1)
    value = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the leftmost counts
    padded = np.full(-(-len(value) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(value)] = value
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return h[anchor[first]].view(np.int64), anchor[first], first, np.diff(first, append=n)


def repeated_windows(group: np.ndarray, anchor: np.ndarray, texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Windows that two texts of a group share at the same distance from their anchors.

    Returns (text, first window, end of windows) in positions of each text.
    """
    left = int(anchor.max())
    width = left + max(len(t) - a for t, a in zip(texts, anchor, strict=True))
    symbols = np.full((width, len(texts)), NO_SYMBOL, dtype=np.int16)
    for i, (text, a) in enumerate(zip(texts, anchor, strict=True)):
        symbols[left - a : left - a + len(text), i] = np.frombuffer(text, dtype=np.uint8)
    order = np.argsort(group, kind="stable")
    family = np.unique(group[order], return_inverse=True)[1] * (NO_SYMBOL + 1)
    common = np.zeros(len(texts) + 1, dtype=np.int64)  # symbols that each text has in common with the one before it
    ends = np.zeros((width + 1, len(texts)), dtype=bool)
    for column in range(width):
        symbol = family + symbols[column, order]
        by = np.argsort(symbol, kind="stable")
        equal = np.flatnonzero((symbol[by[1:]] == symbol[by[:-1]]) & (symbol[by[1:]] - family[by[1:]] != NO_SYMBOL))
        p, q = by[equal], by[equal + 1]
        shared = common[q]
        far = np.flatnonzero(q > p + 1)
        if len(far):
            shared[far] = np.minimum.reduceat(common, np.column_stack([p[far] + 1, q[far] + 1]).ravel())[::2]
        common = np.zeros(len(texts) + 1, dtype=np.int64)
        common[equal + 1] = shared + 1
        order = order[by]
        ends[column, order] = np.maximum(common[:-1], common[1:]) >= length
    step = np.diff(ends.astype(np.int8), axis=0, prepend=0).T
    which, opened = np.nonzero(step == 1)
    closed = np.nonzero(step == -1)[1]
    shift = left - anchor[which] + length - 1
    return list(zip(which.tolist(), (opened - shift).tolist(), (closed - shift).tolist(), strict=True))


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in range(6)]
            for row, text in enumerate(batch.column(2)):
                whole = text.as_buffer()
                for low in range(0, len(whole) - length + 1, PART):
                    data = np.frombuffer(whole, dtype=np.uint8)[low : low + PART + length - 1]
                    key, anchor, first, windows = stretches(data, length)
                    raw = data.tobytes()
                    digest = b"".join(hashlib.blake2b(raw[a : a + n + length - 1], digest_size=8).digest() for a, n in zip(first.tolist(), windows.tolist(), strict=True))
                    for at, x in enumerate((np.full(len(key), row), key, np.frombuffer(digest, dtype=np.int64), low + first, windows, anchor - first)):
                        parts[at].append(x)
            row, key, digest, first, windows, anchor = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), *map(pa.array, (key, digest, first, windows, anchor))],
                ["doc_id", "text_hash", "key", "digest", "first", "windows", "anchor"])

    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), whole_text().cast("binary").alias("bytes")).where(F.length("bytes") >= length)
    return rows.mapInArrow(found, "doc_id long, text_hash long, key long, digest long, first long, windows long, anchor long")


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows among differing stretches, whole keys at a time."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _small_batches(batches):
            held.append(batch)
            if sum(map(len, held)) >= TEXTS_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table.column("key").to_numpy()
                cut = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])  # the last key may go on
                if cut:
                    yield from ranges(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield from ranges(pa.Table.from_batches(held))

    def ranges(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table):
            hits = repeated_windows(table.column("key").to_numpy(), table.column("anchor").to_numpy(), table.column("bytes").to_pylist(), length)
            which, low, high = (np.array(x, dtype=np.int64) for x in (zip(*hits) if hits else ((), (), ())))
            first = table.column("first").to_numpy()[which]
            own = table.select(["doc_id", "text_hash"]).take(pa.array(which)).combine_chunks()
            yield from own.append_column("low", pa.array(first + low)).append_column("high", pa.array(first + high + length - 1)).to_batches()

    dealt = pieces.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(found, "doc_id long, text_hash long, low long, high long")


def _split(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """`pieces` cut into runs of at most `width` windows, keyed by the bytes that all windows of a run share.

    Runs are counted from the anchor, so equal windows of a key meet again under the new one.
    """
    names = ["doc_id", "text_hash", "key", "digest", "first", "anchor", "bytes"]
    digest = lambda data: int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            rows = []
            for doc_id, text_hash, key, first, anchor, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = len(text) - length
                for run in range((anchor - last) // width, anchor // width + 1):
                    end = anchor - run * width  # the run's last window, and the first byte that all its windows share
                    low, high = max(0, end - width + 1), min(last, end)
                    shared = text[end : end - width + 1 + length]
                    run_bytes = text[low : high + length]
                    rows.append((doc_id, text_hash, digest(struct.pack("<qq", key, run) + shared), digest(run_bytes), first + low, anchor - low, run_bytes))
            types = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    rows = pieces.select("doc_id", "text_hash", "key", "first", "anchor", "bytes")
    return rows.mapInArrow(cut, "doc_id long, text_hash long, key long, digest long, first long, anchor long, bytes binary")


def _kinds(alike: DataFrame, label: str) -> DataFrame:
    """Of the distinct stretches of each key, those found more than once and those still to be compared."""
    keys = alike.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    return stage(alike.join(keys, "key").where("n > 1 or (kinds > 1 and least = 1)"), label)


def without_repeats(docs: DataFrame, length: int = 400, key_texts: int = KEY_TEXTS) -> DataFrame:
    """`docs` (`doc_id`, `text`) without the bytes of strings of `length` bytes that occur again.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (removed runs) and
    `kept` (the remaining bytes). Every occurrence goes, in the same document or
    another one; overlaps count. Null texts are empty. Each repeated row counts
    as an occurrence of its own. `key_texts` bounds the differing stretches that
    one task compares; it does not change the result.
    """
    stored = stage(_stretch_rows(docs, length), "stretches")
    alike = stored.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "windows", "anchor")).alias("one"))
    alike = _kinds(alike, "alike")
    whole = stored.join(alike.where("n > 1").select("key", "digest"), ["key", "digest"]).select(
        "doc_id", "text_hash", F.col("first").alias("low"), (F.col("first") + F.col("windows") + length - 1).alias("high"))
    wanted = alike.where("kinds > 1 and least = 1").select("key", "one.*", (F.col("kinds") > key_texts).alias("crowded")).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("key", "first", "windows", "anchor", "crowded")).alias("pieces"))
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), whole_text().cast("binary").alias("bytes"))
    same = lambda other: texts["doc_id"].eqNullSafe(other["_id"]) & (texts["text_hash"] == other["_hash"])
    cut = F.transform("pieces", lambda p: F.struct(p["key"].alias("key"), p["first"].alias("first"), p["anchor"].alias("anchor"), p["crowded"].alias("crowded"),
                      F.substring("bytes", (p["first"] + 1).cast("int"), (p["windows"] + length - 1).cast("int")).alias("bytes")))
    pieces = texts.join(wanted.hint("shuffle_hash"), same(wanted)).select("doc_id", "text_hash", F.explode(cut).alias("p")).select("doc_id", "text_hash", "p.*")
    crowded = not alike.where(F.col("kinds") > key_texts).isEmpty()
    if crowded:
        pieces = stage(pieces, "pieces")  # read twice; the texts are shuffled for it once
    found = whole.union(_compared(pieces.where("not crowded").drop("crowded"), length))
    width = length - ANCHOR + 1
    while crowded:
        width = -(-width // SPLIT)
        runs = stage(_split(pieces.where("crowded"), length, width), "runs")
        alike = _kinds(runs.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "anchor", "bytes")).alias("one")), "alike-runs")
        found = found.union(runs.join(alike.where("n > 1").select("key", "digest"), ["key", "digest"]).select(
            "doc_id", "text_hash", F.col("first").alias("low"), (F.col("first") + F.length("bytes")).alias("high")))
        pieces = alike.where("kinds > 1 and least = 1").select("key", "one.*", (F.col("kinds") > key_texts).alias("crowded"))
        found = found.union(_compared(pieces.where("not crowded").drop("crowded"), length))
        crowded = width > 1 and not pieces.where("crowded").isEmpty()
    removed = stage(found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")), "repeated-ranges")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                spans: list[list[int]] = []
                for low, high in sorted((r["low"], r["high"]) for r in ranges.as_py() or []):
                    if spans and low <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], high)
                    else:
                        spans.append([low, high])
                edges = [0, *(x for span in spans for x in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if spans else text
                rows.append((len(text), len(text) - len(rest), len(spans), rest))
            sizes = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sizes, pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(removed.hint("shuffle_hash"), same(removed), "left").select("doc_id", "bytes", "ranges")
    return joined.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when repeated strings of 400 bytes are removed."""
    kept = without_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
