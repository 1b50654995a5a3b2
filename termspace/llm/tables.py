"""Readers and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termspace.session import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of `tables_dir`, a Parquet dataset named after the table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared folder and return it as read back.

    Cuts the lineage: later jobs, and tasks repeated after a lost executor,
    read the stored rows instead of computing them again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(column: str, parts: int) -> Column:
    """A fixed fold number in 0 .. parts-1 for each key."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts
