"""Idempotent keyed writes for micro-batches.

A micro-batch may be replayed after a failure (same batch id).  Each batch
writes its rows into its own ``batch_id=<n>`` partition with dynamic
partition overwrite, so a replay replaces rather than duplicates.  The
current table is the newest row per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def current(log: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Newest row per key (greatest batch id, then ``order``)."""
    order_cols = [F.col("batch_id").desc()] + [F.col(c).desc() for c in (order or [])]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def compact(spark: SparkSession, log: str, keys: list[str], target: str,
            order: list[str] | None = None) -> DataFrame:
    """Materialise the current table (newest row per key) at ``target``,
    replacing what was there, and return it as read back."""
    current(spark.read.parquet(log), keys, order).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
