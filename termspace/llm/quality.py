"""Quality scores from a byte-level convolutional network written in numpy.

Learned filters run over the UTF-8 bytes of the whole document. Their largest
response is kept for each of the overlapping chunks that cover it, and the
chunk responses are combined into one probability, so the work and the memory
for a text of any length stay in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import fold, read, whole_text
from termspace.llm.training import sampled_texts

WIDTH, FILTERS, HIDDEN = 8, 24, 16
BLOCK = 128  # a chunk is two neighbouring blocks; each block is in two chunks
STRIDE = 2
GROUP_BYTES = 1 << 18  # bytes that pass through the filters at once
FITTED_DOCUMENTS = 3_000  # most labelled documents that the network is fitted on


def layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each padded to whole blocks, and their numbers of blocks."""
    blocks = np.array([-(-(len(t) + WIDTH) // BLOCK) for t in texts])
    flat = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks, strict=True))
    return np.frombuffer(flat + bytes(WIDTH), dtype=np.uint8), blocks


def start_parameters(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {
        "filters": rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
        "hidden": rng.normal(0, 0.2, (2 * FILTERS, HIDDEN)).astype(np.float32), "hidden_bias": np.zeros(HIDDEN, np.float32),
        "out": rng.normal(0, 0.2, HIDDEN).astype(np.float32), "out_bias": np.zeros(1, np.float32),
    }


def block_responses(p: dict[str, np.ndarray], flat: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The largest response of each filter in each block, and where it was found."""
    n = len(flat) - WIDTH
    pooled, found = [], []
    for low in range(0, n, GROUP_BYTES):
        high = min(n, low + GROUP_BYTES)
        total = p["filters"][0].take(flat[low:high:STRIDE], axis=0)
        for j in range(1, WIDTH):
            total += p["filters"][j].take(flat[low + j : high + j : STRIDE], axis=0)
        total = total.reshape(-1, BLOCK // STRIDE, FILTERS)
        if places:
            at = total.argmax(axis=1)
            found.append(low + (np.arange(len(at)) * BLOCK)[:, None] + at * STRIDE)
            pooled.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        else:
            pooled.append(total.max(axis=1))
    return np.concatenate(pooled), np.concatenate(found) if places else None


def combine(p: dict[str, np.ndarray], pooled: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document logits from block responses, with what the gradient needs."""
    first = np.concatenate([[0], np.cumsum(blocks)[:-1]])
    # A chunk joins each block with the next one of its document, the last block with itself.
    partner = np.arange(len(pooled)) + 1
    partner[first + blocks - 1] -= 1
    right = pooled[partner] > pooled
    chunks = np.tanh(np.where(right, pooled[partner], pooled) / 4)
    mean = np.add.reduceat(chunks, first, axis=0) / blocks[:, None]
    most = np.maximum.reduceat(chunks, first, axis=0)
    joined = np.concatenate([mean, most], axis=1)
    hidden = np.maximum(joined @ p["hidden"] + p["hidden_bias"], 0)
    return hidden @ p["out"] + p["out_bias"][0], hidden, joined, chunks, right, partner


def gradient(p: dict[str, np.ndarray], texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean log loss over a batch of documents."""
    flat, blocks = layout(texts)
    pooled, found = block_responses(p, flat, places=True)
    logit, hidden, joined, chunks, right, partner = combine(p, pooled, blocks)
    d_logit = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(texts)).astype(np.float32)
    d_hidden = np.outer(d_logit, p["out"]) * (hidden > 0)
    d_joined = d_hidden @ p["hidden"].T
    doc = np.repeat(np.arange(len(texts)), blocks)
    d_chunks = (d_joined[:, :FILTERS] / blocks[:, None])[doc]
    most = joined[:, FILTERS:][doc] == chunks
    d_chunks += np.where(most, d_joined[:, FILTERS:][doc], 0) / np.maximum(1, np.add.reduceat(most, np.concatenate([[0], np.cumsum(blocks)[:-1]]), axis=0))[doc]
    d_chunks *= (1 - chunks**2) / 4
    d_filters = np.zeros_like(p["filters"])
    column = np.broadcast_to(np.arange(FILTERS), found.shape)
    source = np.where(right, found[partner], found)
    for j in range(WIDTH):
        cell = flat[source + j].astype(np.int64) * FILTERS + column
        d_filters[j] = np.bincount(cell.ravel(), weights=d_chunks.ravel(), minlength=256 * FILTERS).reshape(256, FILTERS)
    return {"filters": d_filters, "hidden": joined.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0), "out": hidden.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}


def fit(texts: list[str], labels: list[int], bytes_seen: int = 120_000_000, batch: int = 32, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network by Adam; the passes together read about `bytes_seen` bytes."""
    p = start_parameters(seed)
    if not texts:
        return p
    raw, y = [t.encode("utf-8", "replace") for t in texts], np.asarray(labels, dtype=np.float32)
    rng = np.random.default_rng(seed)
    epochs = int(np.clip(bytes_seen / max(1, sum(map(len, raw))), 4, 60))
    steps, t = epochs * -(-len(raw) // batch), 0
    m, v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(len(raw))
        for low in range(0, len(order), batch):
            own, t = order[low : low + batch], t + 1
            rate = 0.01 * (1 - 0.95 * t / steps)
            for k, g in gradient(p, [raw[i] for i in own], y[own]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                p[k] = (p[k] - rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return p


def score(p: dict[str, np.ndarray], texts: list[str]) -> np.ndarray:
    """The probability of good quality of each whole text."""
    if not texts:
        return np.zeros(0)
    flat, blocks = layout([t.encode("utf-8", "replace") for t in texts])
    logit = combine(p, block_responses(p, flat)[0], blocks)[0]
    return 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))


def quality_scores(docs: DataFrame, parameters: dict[str, np.ndarray]) -> DataFrame:
    """`doc_id` and `score` of each row of `docs` (`doc_id`, `text`); null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
            parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1) if texts else []
            values = [score(parameters, [texts[i] for i in part]) for part in parts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(values) if values else [], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str, folds: int = 5, held_out: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, by a network that never saw the held-out fold.

    The network is fitted on at most FITTED_DOCUMENTS labelled documents.
    Without any label every document gets the untrained network's score.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    ids = labels.where(fold("doc_id", folds) != held_out).select("doc_id", F.col("quality").alias("label"))
    sample = sampled_texts(docs, ids, FITTED_DOCUMENTS)
    parameters = fit([t for t, _ in sample], [y for _, y in sample])
    return quality_scores(docs, parameters).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
