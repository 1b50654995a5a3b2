"""Gap-free ordinals 0..n-1 in sort order, computed in parallel.

A global `row_number()` runs in a single task and `monotonically_increasing_id`
leaves gaps. Instead the rows are range-partitioned on the sort key (Spark
samples the key to pick balanced boundaries, so a crowded key range is split
over several partitions), numbered within each partition, and shifted by
the number of rows in all earlier partitions. The per-partition counts are
one row per partition, a bounded table that is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termspace.session import new_run_dir


def dense_ordinals(df: DataFrame, order_col: str, id_col: str, n_parts: int | None = None) -> DataFrame:
    """Add `id_col`, the 0-based rank of `order_col` (distinct values) in ascending order."""
    spark = df.sparkSession
    parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(order_col).asc()).withColumn("_part", F.spark_partition_id())
    # Stored once: planned twice, the ranges could be sampled with different boundaries for numbers and counts.
    path = new_run_dir(spark, "ordinals")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (F.col("_local") + F.col("_offset")).cast("long")).drop(
        "_part", "_local", "_offset"
    )
