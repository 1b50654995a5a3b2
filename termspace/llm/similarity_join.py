"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts that share a band of MinHash values are candidates. Their signatures are
compared a few values at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance (after
Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012). What is left is verified on the n-grams themselves.

Groups of copies of any size stay linear: identical texts are one node, members
of a bucket are first compared with its most central text, and only texts of buckets
that still hold different groups are compared with each other, in blocks. Links
inside a group are counted in the same way, without listing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.llm.components import components
from termspace.llm.tables import read, stage, whole_text

WORDS = 5
BANDS, ROWS = 40, 6  # a pair at 0.8 shares no band with a probability of 5e-6
TOLERANCE = 1e-6
STEP = 24  # MinHash values compared at a time
BLOCK_TEXTS = 512  # texts of a block
GRAMS_AT_ONCE = 4_096  # columns of the matrices that count common n-grams

_rng = np.random.default_rng(11)
_FACTORS = (_rng.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_BAND_FACTORS = _rng.integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: Column) -> Column:
    """The hashed words of a text, split at white space."""
    return F.transform(F.array_remove(F.split(text, r"\s+"), ""), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashed runs of WORDS words; a shorter text is one run."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    w = words.astype(np.int64).view(np.uint64)
    n = max(1, len(w) - WORDS + 1)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(min(WORDS, len(w))):
        h = (h ^ w[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return np.unique(h)


def sketch(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte of each MinHash value, and a hash of each band."""
    x = (grams >> np.uint64(32)).astype(np.uint32) ^ grams.astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for low in range(0, len(x), 2048):
        least = np.minimum(least, (x[None, low : low + 2048] * _FACTORS + _SHIFTS).min(axis=1))
    bands = (least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    bands ^= bands >> np.uint64(31)
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8), bands.view(np.int64)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For 0 .. all compared values, the matches below which a pair is dropped.

    With a uniform prior, m matches among k values leave the similarity with a
    Beta-shaped posterior; one byte of two different values agrees by chance
    once in 256.
    """
    s = (np.arange(4000) + 0.5) / 4000
    agree = s + (1 - s) / 256
    needed = [0]
    for k in range(1, BANDS * ROWS + 1):
        low, high = 0, k
        while low < high:
            m = (low + high) // 2
            log = m * np.log(agree) + (k - m) * np.log1p(-agree)
            p = np.exp(log - log.max())
            low, high = (low, m) if p[s >= threshold].sum() >= tolerance * p.sum() else (m + 1, high)
        needed.append(low)
    return needed


def plausible(left: np.ndarray, right: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which pairs of signatures survive the step-by-step comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for low in range(0, left.shape[1], STEP):
        matches = matches + (left[alive, low : low + STEP] == right[alive, low : low + STEP]).sum(axis=1)
        stay = matches >= needed[min(low + STEP, left.shape[1])]
        alive, matches = alive[stay], matches[stay]
    return alive


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sets of distinct n-grams reach the Jaccard similarity."""
    if min(len(left), len(right)) < threshold * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common >= threshold * (len(left) + len(right) - common) - 1e-9


def _sketches(texts: DataFrame) -> DataFrame:
    """`node`, `signature` and `bands` of distinct texts that have words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            made = [sketch(shingles(flat[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s, _ in made], pa.binary()), pa.array([b for _, b in made], pa.list_(pa.int64()))],
                ["node", "signature", "bands"])

    return texts.where(F.size("words") > 0).select("node", "words").mapInArrow(sketched, "node long, signature binary, bands array<long>")


def _pruned(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (`a`, `b`) whose signatures leave the threshold within reach."""
    needed = least_matches(threshold)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(len(batch), -1) for k in (2, 3))
                yield batch.select([0, 1]).take(pa.array(plausible(left, right, needed)))

    a = sketches.select(F.col("node").alias("a"), F.col("signature").alias("left"))
    b = sketches.select(F.col("node").alias("b"), F.col("signature").alias("right"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right").mapInArrow(compared, "a long, b long")


def _verified(pairs: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose n-gram sets really reach the threshold."""
    both = pairs.join(grams.select(F.col("node").alias("a"), F.col("grams").alias("left")), "a").join(
        grams.select(F.col("node").alias("b"), F.col("grams").alias("right")), "b")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(x.values.to_numpy(), y.values.to_numpy(), threshold) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(measured, "a long, b long")


def _gram_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct n-grams of the texts in `nodes`."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(words.values.to_numpy()).view(np.int64) for words in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"])

    wanted = texts.join(nodes, "node", "left_semi")
    return wanted.select("node", word_hashes(F.col("text")).alias("words")).mapInArrow(listed, "node long, grams array<long>").dropDuplicates(["node"])


def _bridges(open_rows: DataFrame, sketches: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Links between different groups of texts that share buckets.

    `open_rows` has `node`, its `component` and the `first` node of a bucket it
    shares. Texts connected by buckets form a family; families are cut into
    blocks, and each task compares two blocks in memory and returns only links
    that join groups, never the pairs it has looked at.
    """
    needed = least_matches(threshold)
    # A text ties the first nodes of its buckets together; most texts of a group tie the same ones.
    tied = stage(open_rows.groupBy("node").agg(F.min("first").alias("b"), F.collect_set("first").alias("firsts")), "ties")
    firsts = tied.select(F.explode("firsts").alias("a"), "b").distinct()
    family = components(tied.select(F.col("node").alias("a"), "b").union(firsts))
    texts = stage(open_rows.select("node", "component").distinct().join(family.withColumnRenamed("component", "family"), "node"), "families")
    sizes = texts.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    blocks = texts.join(stage(sizes, "family-sizes"), "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "component", "block", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = dealt.join(sketches.select("node", "signature"), "node").join(grams, "node")

    def linked(group: pa.Table) -> pa.Table:
        nodes, component, block = (group.column(k).to_pylist() for k in ("node", "component", "block"))
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint8).reshape(len(nodes), -1)
        sets = [x.values.to_numpy() for x in group.column("grams")]
        own = np.unique(component, return_inverse=True)[1]
        within, side = len(set(block)) == 1, np.asarray(block)
        links = []
        for i in range(len(nodes) - 1):
            rest = np.arange(i + 1, len(nodes))
            rest = rest[(own[rest] != own[i]) & (within | (side[rest] != side[i]))]
            for j in rest[plausible(np.broadcast_to(signatures[i], (len(rest), signatures.shape[1])), signatures[rest], needed)]:
                if own[i] != own[j] and similar(sets[i], sets[j], threshold):
                    links.append((nodes[i], nodes[j]))
                    own[own == own[j]] = own[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("family", "low", "high").applyInArrow(linked, "a long, b long")


def common_grams(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of `left` has in common with each set of `right`, both positions in `sets`."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = times[column] > 1  # an n-gram of one text is common to none
    column, row = (np.cumsum(times > 1) - 1)[column[several]], row[several]
    by_column = np.argsort(column, kind="stable")
    column, row = column[by_column], row[by_column]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(values), GRAMS_AT_ONCE):
        first, last = np.searchsorted(column, [low, low + GRAMS_AT_ONCE])
        if first == last:
            break
        holds = np.zeros((len(sets), GRAMS_AT_ONCE), np.float32)
        holds[row[first:last], column[first:last] - low] = 1
        common += holds[left] @ holds[right].T
    return common


def _link_counts(groups: DataFrame, sketches: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """`node` and `links`, the documents whose text is similar to that of the node, but not the same.

    `groups` has `node`, its `component` and the `copies` of its text. Groups are
    cut into blocks, and each task compares two blocks in memory.
    """
    needed = least_matches(threshold)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    blocks = groups.join(stage(sizes, "group-sizes"), "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "component", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = dealt.join(sketches.select("node", "signature"), "node").join(grams, "node")

    def counted(group: pa.Table) -> pa.Table:
        block, copies = (group.column(k).to_numpy() for k in ("block", "copies"))
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint8).reshape(len(block), -1)
        sets = [x.values.to_numpy() for x in group.column("grams")]
        sizes = np.array([len(s) for s in sets])
        within = group.column("low")[0] == group.column("high")[0]
        left = np.arange(len(block)) if within else np.flatnonzero(block == block.min())
        right = left if within else np.flatnonzero(block != block.min())
        links = np.zeros(len(block), np.int64)
        if len(right):
            common = common_grams(sets, left, right)
            for i, own in zip(left, common, strict=True):
                alive = plausible(np.broadcast_to(signatures[i], (len(right), signatures.shape[1])), signatures[right], needed)
                near = alive[own[alive] >= threshold * (sizes[i] + sizes[right[alive]] - own[alive]) - 1e-9]
                near = right[near][right[near] != i]
                links[i] += copies[near].sum()
                if not within:
                    links[near] += copies[i]
        return pa.table({"node": group.column("node"), "links": pa.array(links)})

    found = rows.groupBy("component", "low", "high").applyInArrow(counted, "node long, links long")
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, count_links: bool = True) -> DataFrame:
    """The near-duplicate group of each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `class_id` (the smallest doc_id of its group; groups join
    all texts linked over any chain), `n_links` (the other documents with the
    same or a similar text; 0 for all without `count_links`), `text_hash` and `text_group` (the same for all
    rows of a group, also where a doc_id stands for several texts).
    Texts without words, null ones included, are linked to none. Texts of
    fewer than five words are similar only if their words are the same. A null
    doc_id gets a class of its text like any other.
    """
    node = F.xxhash64(whole_text())
    texts = docs.select(node.alias("node"), whole_text().alias("text"))
    members = docs.select("doc_id", node.alias("node"), (F.trim(F.regexp_replace(whole_text(), r"\s+", " ")) == "").alias("blank"))
    sketches = stage(_sketches(texts.select("node", word_hashes(F.col("text")).alias("words"))).dropDuplicates(["node"]), "sketches")
    keyed = sketches.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage(keyed.join(stage(sizes, "bucket-sizes"), "bucket"), "shared-buckets")
    # The text that shares most bands with others stands nearest to the middle of its group.
    weights = stage(shared.groupBy("node").agg(F.sum("size").alias("weight")), "weights")
    weighed = shared.join(weights, "node")
    hubs = stage(weighed.groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("hub")), "hubs")
    buckets = stage(shared.select("bucket", "node").join(hubs, "bucket"), "buckets")
    nodes = buckets.select("node").distinct()
    grams = stage(_gram_sets(texts, nodes), "grams")

    first = buckets.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("bands"))
    best = first.groupBy("node").agg(F.max_by("hub", F.struct("bands", "hub")).alias("hub"))
    stars = stage(_verified(_pruned(best.select(F.col("node").alias("a"), F.col("hub").alias("b")), sketches, threshold), grams, threshold), "stars")
    grouped = components(stars)

    # Only buckets that still hold texts of different groups can hide another link.
    placed = stage(buckets.join(grouped, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first")).where("low <> high")
    open_rows = stage(placed.join(stage(mixed.select("bucket", "first"), "mixed-buckets"), "bucket").select("node", "component", "first").distinct(), "open-texts")
    bridges = stage(_bridges(open_rows, sketches, grams, threshold), "bridges")
    links = stage(stars.union(bridges), "verified")
    if not bridges.isEmpty():
        grouped = components(links)

    per_node = members.where(~F.col("blank")).groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    per_node = stage(per_node.join(grouped, "node", "left"), "text-groups")
    group = F.coalesce("component", "node")
    classes = per_node.groupBy(group.alias("group")).agg(F.min("first_id").alias("class_id"))
    named = per_node.withColumn("group", group).join(classes, "group").select(
        "node", "class_id", F.col("group").alias("text_group"), (F.col("copies") - 1).alias("n_links"))
    if count_links:
        degree = stage(_link_counts(per_node.where("component IS NOT NULL").select("node", "component", "copies"), sketches, grams, threshold), "link-counts")
        named = named.join(degree, "node", "left").withColumn("n_links", F.col("n_links") + F.coalesce("links", F.lit(0))).drop("links")
    else:
        named = named.withColumn("n_links", F.lit(0))
    joined = members.join(named, "node", "left")
    return joined.select(
        "doc_id", F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("node").alias("text_hash"), F.when(F.col("blank"), F.xxhash64("doc_id")).otherwise(F.col("text_group")).alias("text_group"))


def one_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs` with one row of each near-duplicate group, that of the smallest doc_id; all columns stay."""
    groups = near_duplicates(docs, threshold, count_links=False).groupBy("text_group").agg(F.min(F.struct("doc_id", "text_hash")).alias("keeper"))
    keepers = stage(groups.select(F.col("keeper.doc_id").alias("_keeper_id"), F.col("keeper.text_hash").alias("_keeper_hash")), "keepers")
    same = docs["doc_id"].eqNullSafe(keepers["_keeper_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == keepers["_keeper_hash"])
    return docs.join(keepers, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.8 or more."""
    return near_duplicates(read(spark, tables_dir, "documents"))
