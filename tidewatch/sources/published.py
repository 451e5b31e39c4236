"""Tables that are replaced as a whole, and never half.

Every version of a table is written to a folder of its own below the table's
path.  Only when it is complete, an empty marker file is created that is named by
a number and the version, and readers take the version with the highest number.  A run that stops
midway leaves no marker, so the version before stays in force; readers that have
begun with an older version can finish with it.

Nothing is deleted: how long old versions are kept is up to the storage's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _markers(spark: SparkSession, path: str) -> list[str]:
    """The markers of the versions put in force, the current one last."""
    folder = f"{path}/{MARKERS}"
    if not path_exists(spark, folder):
        return []
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return sorted(name for name in (f.getPath().getName() for f in files) if not name.startswith((".", "_")))


def write_version(df: DataFrame, path: str, sort_within: list[str] | None = None,
                  partition_by: list[str] | None = None, format: str = "parquet", **options) -> str:
    """Write a new version of the table at ``path`` without putting it in force;
    returns its name."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    rows = df.sortWithinPartitions(*sort_within) if sort_within else df
    rows.write.format(format).options(**options).partitionBy(*partition_by or []).save(f"{path}/{version}")
    return version


def put_in_force(spark: SparkSession, path: str, version: str) -> None:
    """Switch readers of ``path`` to a complete version: one file is created."""
    last = _markers(spark, path)[-1:]
    number = int(last[0].split("-", 1)[0]) + 1 if last else 1
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKERS}/{number:09d}-{version}")
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False).close()


def publish(df: DataFrame, path: str, **how) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may come from the table
    itself; returns the new version as read back.  For ``how`` see ``write_version``."""
    spark, path = df.sparkSession, path.rstrip("/")
    version = write_version(df, path, **how)
    put_in_force(spark, path, version)
    return spark.read.schema(df.schema).format(how.get("format", "parquet")).load(f"{path}/{version}")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the version in force, None if there is none yet."""
    path = path.rstrip("/")
    names = _markers(spark, path)
    return f"{path}/{names[-1].split('-', 1)[1]}" if names else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The version of the Parquet table at ``path`` that is in force."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(folder)
