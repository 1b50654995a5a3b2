"""Declared schemas and readers for the service's input tables.

Each table is one Parquet dataset named after the table inside a tables
folder. Reading with a declared schema keeps the jobs independent of schema
inference and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOC_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LANDING_LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

STOP_TERMS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("doc_path", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
])

CRAWL_ROOTS = T.StructType([
    T.StructField("root_url", T.StringType()),
    T.StructField("base_url", T.StringType()),
])

CRAWL_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

LEGACY_EXPORTS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "doc_files": DOC_FILES,
    "landing_ledger": LANDING_LEDGER,
    "stop_terms": STOP_TERMS,
    "search_log": SEARCH_LOG,
    "crawl_roots": CRAWL_ROOTS,
    "crawl_pages": CRAWL_PAGES,
    "legacy_exports": LEGACY_EXPORTS,
}


# Streams read a file however old its timestamp is; by default Spark skips files a week older than the newest.
ANY_AGE = "36500d"


# Every micro-batch rewrites statistics and reads the index anew, so it takes as much as a batch job
# handles at ease, however many files that is in.
STREAM_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Source path for streaming a table: a glob, so that a table kept as a single
    file streams like a folder of part files (a plain file path is refused)."""
    return table_path(tables_dir, name) + "*"


def stream_table(spark: SparkSession, name: str, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The files of one input table at `path` as a stream."""
    limit = ("maxBytesPerTrigger", STREAM_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).option("maxFileAge", ANY_AGE).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of `tables_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_files")


def read_stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_terms")


def read_landing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_ledger")


def read_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def read_crawl_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_roots")


def read_crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages")


def read_legacy_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_exports")
