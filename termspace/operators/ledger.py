"""The processed-files ledger: which corpus paths an index already holds.

A ledger is a folder of versions, `batch=<B>/`, each a complete Parquet
table (path, batch_id) written by the update that committed batch B. The
current ledger is the highest version whose write finished (it holds a
`_SUCCESS` marker), so a commit replaces the ledger as a whole and a write
that died halfway is never read. Paths compare exactly as stored: nothing is
trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """The batch ids of the folders `batch=<B>` under `root`, and whether the write of each finished."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(name[len("batch="):])] = fs.exists(done)
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the finished ledger versions under `root`, ascending."""
    return sorted(batch for batch, finished in batch_folders(spark, root).items() if finished)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def read_ledger(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current ledger, or the last one committed before batch `before`."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return empty_ledger(spark)
    return spark.read.schema(LEDGER).parquet(f"{root}/batch={versions[-1]}").select(*LEDGER.fieldNames())


def open_ledger(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Open the ledger at `root`, creating it when none exists.

    A new ledger starts from the rows of `existing` (an earlier ledger kept
    elsewhere) or empty. A ledger that exists is read and never rewritten.
    """
    if not committed_versions(spark, root):
        start = existing.select("path", F.col("batch_id").cast("long")) if existing is not None else empty_ledger(spark)
        first = start.agg(F.max("batch_id")).first()[0] or 0
        start.write.mode("overwrite").parquet(f"{root}/batch={first}")
    return read_ledger(spark, root)


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """One row per distinct path: first_batch_id and n_commits."""
    return ledger.groupBy("path").agg(
        F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("n_commits")
    )


def new_paths(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of `listed` whose path equals no ledger path (an anti-join, exact match)."""
    return listed.join(ledger.select("path").distinct(), "path", "left_anti")


def next_batch_id(ledger: DataFrame) -> int:
    """1 + the largest batch id of the ledger, or 1 for an empty ledger."""
    return (ledger.agg(F.max("batch_id")).first()[0] or 0) + 1


def next_version(spark: SparkSession, root: str, ledger: DataFrame) -> int:
    """The batch id of the next update: above every committed version and every batch id.

    The newest paths may have left the ledger again, so its rows alone don't tell.
    """
    return max([next_batch_id(ledger), *(v + 1 for v in committed_versions(spark, root))])


def committed_ledger(listed_paths: DataFrame, ledger: DataFrame, batch_id: int) -> DataFrame:
    """The ledger after an update: every listed path with its first batch id, new paths get `batch_id`.

    Ledger paths without a listed file drop out.
    """
    firsts = ledger.groupBy("path").agg(F.min("batch_id").alias("_first"))
    return listed_paths.select("path").join(firsts, "path", "left").select(
        "path", F.coalesce(F.col("_first"), F.lit(batch_id).cast("long")).alias("batch_id")
    )


def commit(ledger_rows: DataFrame, root: str, batch_id: int) -> None:
    """Write ledger version `batch_id`; it becomes current once its write finishes."""
    ledger_rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
