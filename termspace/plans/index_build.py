"""Building and opening the stored search index.

An index is a folder of these Parquet tables, each with a folder per batch of documents:

* ``manifest``   one row per listed path: name, source, first_listed_at,
  length, n_listings, n_tokens, n_long_tokens, accepted and snippet;
* ``postings``   one row per accepted document and distinct bag term: path,
  term, tf; files are sorted by term so a term filter skips row groups;
* ``term_stats`` one row per vocabulary term: term, df, idf;
* ``stopwords``  the stop list the build used.

* ``removed``    the paths that a batch took out of earlier ones;
* ``snapshots``  which batches count, written last.

A full build and an update both write a batch of their own and then a snapshot.
Readers follow the last finished snapshot, so a running or broken update changes
nothing for them, and nothing that a snapshot names is ever written again.

Weights, ordinals and matrices are derived on demand, because every new
document changes N and with it every weight.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termspace.functions import text as tx
from termspace.operators import blocks as bl
from termspace.operators import corpus as ops
from termspace.operators import index as idx
from termspace.operators import ledger as lg
from termspace.operators import matrix as mx
from termspace.session import broadcast_if_small, new_run_dir, path_exists
from termspace.sources import tables as src

MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("first_listed_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("n_listings", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_long_tokens", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("snippet", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("tf", T.LongType()),
])

TERM_STATS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("df", T.LongType()),
    T.StructField("idf", T.DoubleType()),
])

STOPWORDS = T.StructType([T.StructField("term", T.StringType())])

REMOVED = T.StructType([T.StructField("path", T.StringType())])

SNAPSHOT = T.StructType([T.StructField(n, T.LongType()) for n in ("part", "n_docs", "ledger_batch")])

TABLES = {"manifest": MANIFEST, "postings": POSTINGS, "term_stats": TERM_STATS, "stopwords": STOPWORDS}


@dataclass(frozen=True)
class Index:
    """One snapshot of a stored index: its folder, number, accepted documents N and the batches that count."""

    spark: SparkSession
    root: str
    n_docs: int
    version: int
    parts: tuple[int, ...]

    def table(self, name: str) -> DataFrame:
        if name in ("manifest", "postings"):
            return self._live_rows(name)
        # The stop list is that of the build; every snapshot has its own statistics.
        part = self.parts[0] if name == "stopwords" else self.version
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{name}/batch={part}")

    def _batches(self, name: str, schema: T.StructType) -> DataFrame:
        batched = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(batched).parquet(f"{self.root}/{name}").where(F.col("batch").isin(*self.parts))

    def _live_rows(self, name: str) -> DataFrame:
        """Rows of all batches that count, less those of documents that a later one took out."""
        schema = TABLES[name]
        rows = self._batches(name, schema)
        if path_exists(self.spark, f"{self.root}/removed"):
            removed = self._batches("removed", REMOVED)
            last = removed.groupBy(F.col("path").alias("gone")).agg(F.max("batch").alias("gone_in"))
            rows = rows.join(last, (F.col("path") == F.col("gone")) & (F.col("batch") < F.col("gone_in")), "left_anti")
        return rows.select(*schema.fieldNames())

    @property
    def manifest(self) -> DataFrame:
        return self.table("manifest")

    @property
    def accepted(self) -> DataFrame:
        return self.manifest.where(F.col("accepted"))

    @property
    def postings(self) -> DataFrame:
        return self.table("postings")

    @property
    def term_stats(self) -> DataFrame:
        return self.table("term_stats")

    @property
    def stopwords(self) -> DataFrame:
        return self.table("stopwords")

    @property
    def term_ordinals(self) -> DataFrame:
        """term_id 0..V-1 in term order, and term; stored by a full build, else numbered here."""
        if not path_exists(self.spark, f"{self.root}/term_ordinals/batch={self.version}"):
            return mx.term_ordinals(self.term_stats).select("term_id", "term")
        return self.spark.read.parquet(f"{self.root}/term_ordinals/batch={self.version}").select("term_id", "term")

    @property
    def doc_ordinals(self) -> DataFrame:
        """doc_index 0..N-1 in path order, path and name; stored by a full build, else numbered here."""
        if not path_exists(self.spark, f"{self.root}/doc_ordinals/batch={self.version}"):
            return mx.document_ordinals(self.accepted).select("doc_index", "path", "name")
        return self.spark.read.parquet(f"{self.root}/doc_ordinals/batch={self.version}").select("doc_index", "path", "name")

    @cached_property
    def block_vectors(self) -> tuple[DataFrame, DataFrame]:
        """The numbered terms, and one vector for each document with terms, by doc_index, as `blocks.compare` takes them.

        Stored once for all searches of an application.
        """
        terms = bl.numbered_terms(self.term_ordinals, self.term_stats)
        docs = broadcast_if_small(self.doc_ordinals.select("doc_index", "path"))
        return terms, bl.vectors(self.postings.join(docs, "path"), terms, "doc_index")

    def weights(self) -> DataFrame:
        """path, term, tf and weight = tf x idf for every posting."""
        return idx.tfidf_weights(self.postings, self.term_stats)


def counted_documents(versions: DataFrame) -> DataFrame:
    """The manifest row of each version, and `counts`, the number of occurrences of each of its terms."""
    text = tx.decode_utf8("content")
    tokenized = versions.select(
        "path", "name", "source", "first_listed_at", "length", "n_listings",
        tx.clean_terms(text).alias("terms"),
        tx.snippet(text).alias("snippet"),
    )
    n_tokens = F.size("terms").cast("long")
    n_long = F.size(F.filter("terms", lambda t: F.length(t) >= 2)).cast("long")
    return idx.with_term_counts(tokenized.select(
        "path", "name", "source", "first_listed_at", "length", "n_listings",
        n_tokens.alias("n_tokens"), n_long.alias("n_long_tokens"),
        (n_tokens > 0).alias("accepted"), "snippet", "terms",
    ))


def bag_postings(counted: DataFrame, stop_list: DataFrame) -> DataFrame:
    """path, term, tf of the bags of accepted documents: two or more letters, less stop words."""
    return ops.remove_stop_words(ops.drop_short_tokens(idx.term_frequencies(counted)), stop_list).select("path", "term", "tf")


def write_postings(postings: DataFrame, path: str) -> None:
    # Each file covers a narrow range of terms, so a search that filters on its
    # terms opens few files. The path splits the range of a very common term.
    ranged = postings.repartitionByRange("term", "path").sortWithinPartitions("term", "path")
    ranged.write.parquet(path)


def write_manifest(manifest: DataFrame, path: str) -> None:
    # Each file covers a narrow range of paths, for lookups of a few documents.
    manifest.repartitionByRange("path").sortWithinPartitions("path").write.parquet(path)


def new_part(spark: SparkSession, root: str) -> int:
    """A batch number that no earlier build or update used, unfinished ones included."""
    tables = ("stopwords", "removed", "manifest", "postings")
    return 1 + max((n for name in tables for n in lg.batch_folders(spark, f"{root}/{name}")), default=0)


def write_batch(spark: SparkSession, versions: DataFrame, stop: DataFrame, root: str, part: int) -> None:
    """Write the manifest rows and postings of one batch of document versions."""
    counted = counted_documents(versions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_manifest(counted.select(*MANIFEST.fieldNames()), f"{root}/manifest/batch={part}")
        write_postings(bag_postings(counted, stop), f"{root}/postings/batch={part}")
    finally:
        counted.unpersist()


def write_changes(base: Index, versions: DataFrame, leaving: DataFrame) -> int:
    """Write a batch that takes the paths of `leaving` out of `base` and adds `versions`; return its number.

    Readers do not see the batch until `commit_changes` has named it.
    """
    part = new_part(base.spark, base.root)
    base.manifest.select("path").join(leaving.select("path").distinct(), "path", "left_semi").write.parquet(f"{base.root}/removed/batch={part}")
    write_batch(base.spark, versions, base.stopwords, base.root, part)
    return part


def commit_changes(base: Index, part: int, ledger_batch: int) -> Index:
    """Store the statistics after a batch, then the snapshot that makes it count.

    Document frequencies are added up: those of `base`, plus those of the new
    batch, less those of the documents it took out. Old postings are read only
    if there are any such documents.
    """
    spark, root = base.spark, base.root
    after = Index(spark, root, 0, part, (*base.parts, part))
    removed = spark.read.schema(REMOVED).parquet(f"{root}/removed/batch={part}")
    added = spark.read.schema(POSTINGS).parquet(f"{root}/postings/batch={part}")
    changes = base.term_stats.select("term", "df").union(idx.document_frequencies(added))
    if not removed.isEmpty():
        taken = idx.document_frequencies(base.postings.join(removed, "path", "left_semi"))
        changes = changes.union(taken.select("term", -F.col("df")))
    frequencies = changes.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
    return _commit(after, frequencies, ledger_batch)


def _commit(index: Index, frequencies: DataFrame, ledger_batch: int) -> Index:
    n_docs = index.accepted.count()
    frequencies.select("term", "df", tx.idf(F.lit(n_docs), F.col("df")).alias("idf")).write.parquet(f"{index.root}/term_stats/batch={index.version}")
    rows = [(part, n_docs, ledger_batch) for part in index.parts]
    index.spark.createDataFrame(rows, SNAPSHOT).coalesce(1).write.parquet(f"{index.root}/snapshots/batch={index.version}")
    return open_index(index.spark, index.root)


def build_index(spark: SparkSession, doc_files: DataFrame, stop_list: DataFrame, root: str,
                ledger_batch: int = 0, with_ordinals: bool = True) -> Index:
    """Build the index of the listed files into `root` and open it.

    In a folder that holds an index already, the new one takes its place once
    it is complete. `ledger_batch` is the ledger's batch that the index
    stands for; updates of later batches continue from it.
    """
    part = new_part(spark, root)
    stop_list.write.parquet(f"{root}/stopwords/batch={part}")
    built = Index(spark, root, 0, part, (part,))
    write_batch(spark, ops.corpus_versions(doc_files), built.stopwords, root, part)
    frequencies = idx.document_frequencies(built.postings)
    index = _commit(built, frequencies, ledger_batch)
    if with_ordinals:
        mx.term_ordinals(index.term_stats).write.parquet(f"{root}/term_ordinals/batch={part}")
        mx.document_ordinals(index.accepted).write.parquet(f"{root}/doc_ordinals/batch={part}")
    return index


def open_index(spark: SparkSession, root: str, before: int | None = None) -> Index:
    """The last finished snapshot of an index folder that `build_index` or an update wrote.

    With `before`, the last one that stands for a ledger batch below it: an
    update that runs again continues from there, not from its own first attempt.
    """
    for version in reversed(lg.committed_versions(spark, f"{root}/snapshots")):
        rows = spark.read.schema(SNAPSHOT).parquet(f"{root}/snapshots/batch={version}").collect()  # one row a batch
        if before is None or rows[0]["ledger_batch"] < before:
            return Index(spark, root, rows[0]["n_docs"], version, tuple(sorted(r["part"] for r in rows)))
    raise FileNotFoundError(f"no finished index in {root}")


_BUILT: dict[tuple, Index] = {}
_BUILT_LOCK = threading.Lock()


def _input_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Modification times and sizes of the input datasets, to spot changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            marks.append((p, None))
            continue
        status = fs.getFileStatus(hpath)
        if status.isDirectory():
            children = fs.listStatus(hpath)
            marks.append((p, tuple(sorted((c.getPath().getName(), c.getLen(), c.getModificationTime()) for c in children))))
        else:
            marks.append((p, status.getLen(), status.getModificationTime()))
    return tuple(marks)


def corpus_index(spark: SparkSession, tables_dir: str, list_name: str = "default") -> Index:
    """The index of `doc_files` in `tables_dir` with one stop list.

    A stored index of unchanged inputs is reused within the application, so
    a series of searches over the same corpus builds it once.
    """
    inputs = [src.table_path(tables_dir, "doc_files"), src.table_path(tables_dir, "stop_terms")]
    key = (spark.sparkContext.applicationId, tables_dir, list_name, _input_fingerprint(spark, inputs))
    with _BUILT_LOCK:
        found = _BUILT.get(key)
    if found is not None:
        return found
    stop = ops.load_stop_list(src.read_stop_terms(spark, tables_dir), list_name)
    built = build_index(spark, src.read_doc_files(spark, tables_dir), stop, new_run_dir(spark, "index"))
    with _BUILT_LOCK:
        _BUILT[key] = built
    return built
