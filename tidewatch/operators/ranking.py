"""1-based positions of rows in a total order, without one task per table.

The rows are range-partitioned and sorted within partitions; each row's
position is its offset inside its partition plus the number of rows in the
partitions before it.  The sorted copy is checkpointed first, so both passes
see the same partitioning and the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import checkpoint_root


def rank_rows(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """Add ``name`` (bigint): the row's 1-based position when sorted by
    ``order_cols`` (ties in arbitrary but consistent order)."""
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
              .checkpoint())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: small by construction
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_off"))
