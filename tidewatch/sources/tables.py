"""Named Parquet tables below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("monitoring_sites", "source_products", "chl_tiles", "monthly_uncertainty_tiles", "bloom_measurements",
          "hab_incidents", "risk_requests", "model_replies")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; filters and projections applied later
    are pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
