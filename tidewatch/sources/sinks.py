"""Writing results for others to read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewatch.sources.published import publish


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, NULL fields written as null; replaces the
    version that was in force at ``path``."""
    publish(df, path, format="json", ignoreNullFields=False)
