"""Spark session defaults and the shared checkpoint location."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Settings every job of the library is written against.  Adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time; skew-join
# handling splits the hot keys of the measurement file (Open Water, busy sites).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files once the data they hold is no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Sizing for large clusters (hundreds of executors, tens of terabytes): start
# with many shuffle partitions and let adaptive execution coalesce them to
# about 256 MB each; read Parquet in splits of the same size; split skewed
# join partitions above 512 MB; broadcast only sides measured under 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.python.worker.reuse": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewatch",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied;
    ``cluster`` adds the large-cluster sizing of ``CLUSTER_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the ``tidewatch`` package importable by the executors' Python
    workers (the Arrow UDFs and ``mapInPandas`` functions live in it), the
    same way ``--py-files`` would: the package is zipped once on the driver
    and registered with ``addPyFile``."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="tidewatch-pkg-"), "tidewatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage stream inputs or keep streaming state write
    below this folder, which on a cluster must be shared storage every
    executor can reach.  The setting is read from the session; it is an
    error to run such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running "
            "jobs that checkpoint")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back: later steps
    do not repeat its work, survive lost executors and know its size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, key: str, task_rows: int) -> DataFrame:
    """``df`` in partitions of about ``task_rows`` rows at most, in the order of
    ``key`` so that each run gets the same ones, for steps that hold much more in
    memory than they read.  The number of splits of a file tells nothing here, as
    one of them may have all rows.  With ``task_rows`` or fewer, nothing is moved."""
    rows = df.count()
    if rows <= task_rows:
        return df
    parts = max(-(-rows // task_rows), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, key).sortWithinPartitions(key)
