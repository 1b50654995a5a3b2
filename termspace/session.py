"""Session helpers: where jobs keep their stored tables, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a job broadcasts after counting a side. Stop lists,
# one query's terms and top-k result sets sit far below it.
BROADCAST_ROW_LIMIT = 200_000


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the cluster's checkpoint folder.

    The session's `spark.checkpoint.dir` wins. Only a local-mode session
    without one gets a fresh folder of its own, which is then also set as the
    checkpoint folder so `DataFrame.checkpoint()` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running index jobs")
    root = tempfile.mkdtemp(prefix="termspace-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared storage root."""
    return f"{storage_root(spark)}/termspace/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides are shuffled."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
