"""Token counts of whole texts, without storing any token.

Texts reach Python in Arrow batches and are taken from them a few at a time, as
the pieces of a text need many times its own memory. Each text is cut where a
space stands between two other characters: a byte-level BPE with the usual
word pattern never merges across such a place, so the counts of the pieces add
up to the count of the text, however long it is. A worker keeps the counts of
pieces it has met and encodes only new ones, in batches of even size in bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.tables import read, whole_text

SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
ENCODE_BYTES = 1 << 18  # characters handed to the tokenizer at once
TEXT_BYTES = 1 << 20  # bytes of the texts whose pieces are held at once, unless one text is longer
REMEMBERED_PIECES = 800_000  # per worker, about 100 MB
REMEMBERED_LENGTH = 64  # longer pieces rarely come back

_tokenizers: dict[int, tuple[object, dict[str, int]]] = {}


def _tokenizer(definition: str) -> tuple[object, dict[str, int]]:
    """The worker's tokenizer and the piece counts it remembers."""
    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _tokenizers[key] = tokenizer, {}
    return _tokenizers[key]


def count_tokens(texts: list[str], definition: str) -> list[int]:
    """The number of tokens of each text."""
    tokenizer, known = _tokenizer(definition)
    if len(known) > REMEMBERED_PIECES:
        known.clear()
    pieces = [SAFE_BOUNDARY.split(text) for text in texts]
    fresh: set[str] = set()
    for own in pieces:
        fresh.update(own)
    fresh.difference_update(known)
    counts, group, size = {}, [], 0
    for piece in fresh:
        group.append(piece)
        size += len(piece)
        if size >= ENCODE_BYTES:
            counts.update(_encode(tokenizer, group))
            group, size = [], 0
    counts.update(_encode(tokenizer, group))
    known.update((piece, n) for piece, n in counts.items() if len(piece) <= REMEMBERED_LENGTH)
    counts = {piece: n for piece, n in counts.items() if len(piece) > REMEMBERED_LENGTH}
    return [sum(known[p] if len(p) <= REMEMBERED_LENGTH else counts[p] for p in own) if counts
            else sum(map(known.__getitem__, own)) for own in pieces]


def _encode(tokenizer: object, group: list[str]) -> Iterator[tuple[str, int]]:
    return zip(group, map(len, tokenizer.encode_batch_fast(group, add_special_tokens=False)), strict=True)


def few_at_a_time(texts: pa.Array, n_bytes: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about TEXT_BYTES bytes."""
    group = np.cumsum(n_bytes.to_numpy()) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for low, high in zip(edges, edges[1:]):
        yield texts.slice(low, high - low).to_pylist()


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs` (`doc_id`, `text`).

    `tokenizer_path` names a byte-level BPE in the JSON form of the tokenizers
    library; no begin, end or added special tokens are counted, and special
    strings inside a text count as the library's default has it. A null text
    counts as empty, with 0 tokens. Repeated rows and null ids come back as
    they are; other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [count for texts in few_at_a_time(batch.column(2), batch.column(1)) for count in count_tokens(texts, definition)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))
    return texts.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")


def default_tokenizer() -> str:
    """The path of `byte_bpe_50k.json` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of `limit` tokens.

    Without `tokenizer_path`, `byte_bpe_50k.json` in the folder TOKENIZER_DIR is used.
    """
    path = tokenizer_path or default_tokenizer()
    counts = token_counts(read(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
