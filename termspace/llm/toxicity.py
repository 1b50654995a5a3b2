"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic documents carry a label that the model trusts; the rest
of the corpus is a mixture of clean and toxic text. The classifier minimises
the risk estimate that corrects for that mixture by the share of toxic text,
with the estimated risk on clean text held at or above zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import fold, read, whole_text
from termspace.llm.training import sampled_texts

BITS = 18
GRAM = 5  # bytes of a feature, word boundaries included
POSITIVES, UNLABELLED = 2_000, 4_000  # most documents that the model is fitted on
CLEAR_BY, DECAY = 4.0, 1e-4  # the best of twelve pairs on inner folds of the rows that models may be fitted on

# Bytes as features see them: lower case, and every run boundary of a word a space.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint32)


def gram_ids(text: str) -> np.ndarray:
    """A hashed feature for each run of GRAM bytes of the whole text."""
    raw = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", dtype=np.uint8)
    a = _FOLDED[raw]
    n = len(a) - GRAM + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64)
    h = a[:n].copy()
    for k in range(1, GRAM):
        h *= np.uint32(0x01000193)
        h ^= a[k : k + n]
    h *= np.uint32(0x9E3779B1)
    return h >> np.uint32(32 - BITS)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic; each feature counts once a text."""
        ids = gram_ids(text)
        total = self.bias + float(self.weights[np.unique(ids[self.weights[ids] != 0])].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(positives: list[str], unlabelled: list[str], prior: float, rounds: int = 150, kept: int = 4_000, clear_by: float = CLEAR_BY, decay: float = DECAY) -> ToxicityModel:
    """Fit a logistic model on hashed features by the non-negative risk estimate.

    Features are first screened: only the `kept` ones whose share of positive
    documents exceeds their share of unlabelled documents most clearly stay, by
    `clear_by` standard errors at least. `decay` draws the weights towards 0.
    """
    if not positives or not unlabelled:
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), -30.0)
    sets = [np.unique(gram_ids(t)) for t in [*positives, *unlabelled]]
    n_p, n_u = len(positives), len(unlabelled)
    in_p = np.bincount(np.concatenate(sets[:n_p]), minlength=1 << BITS)
    in_u = np.bincount(np.concatenate(sets[n_p:]), minlength=1 << BITS)
    p, u = in_p / n_p, in_u / n_u
    clear = (p - u) / np.sqrt((u + 1 / n_u) / n_p + u / n_u + 1e-9)
    clear[in_p < 3] = 0
    chosen = np.argsort(-clear, kind="stable")[:kept]
    chosen = np.sort(chosen[clear[chosen] > clear_by])
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    own = [place[s][place[s] >= 0] for s in sets]
    columns, row = np.concatenate(own), np.repeat(np.arange(n_p + n_u), [len(x) for x in own])
    w, b = np.zeros(len(chosen)), 0.0
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for t in range(1, rounds + 1):
        z = np.bincount(row, weights=w[columns], minlength=n_p + n_u) + b
        s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_neg = np.logaddexp(0, z)
        clean_risk = loss_neg[n_p:].mean() - prior * loss_neg[:n_p].mean()
        g = np.empty(n_p + n_u)
        if clean_risk >= 0:
            g[:n_p] = prior / n_p * (s[:n_p] - 1) - prior / n_p * s[:n_p]
            g[n_p:] = s[n_p:] / n_u
        else:  # the estimate overfits: step back from the clean risk alone
            g[:n_p] = prior / n_p * s[:n_p]
            g[n_p:] = -s[n_p:] / n_u
        grad = np.append(np.bincount(columns, weights=g[row], minlength=len(chosen)) + decay * w, g.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        step = 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the confirmed toxic documents in `labels` (`doc_id`, `toxic`) and on unlabelled text.

    At most POSITIVES toxic and UNLABELLED other documents of `docs` are read;
    the share of toxic text comes from all labels. Without a toxic document
    the model scores every text as clean.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = sampled_texts(docs, labels.where("toxic = 1").select("doc_id", F.lit(1).alias("label")), POSITIVES)
    rest = sampled_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), UNLABELLED)
    return fit([t for t, _ in toxic], [t for t, _ in rest], prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` (`doc_id`, `text`) as `doc_id` and `score`; null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    seen = fold("doc_id", folds) != held_out
    model = fit_toxicity(docs.where(seen), labels.where(seen))
    return toxicity_scores(docs, model).select(
        "doc_id", (~seen).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` whose whole text scores under `threshold`, all columns kept."""
    schema, place = docs.schema, docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text or "") < threshold for text in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, schema)
