"""Fixed-scale number formatting for reports and prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "n/a"


def fixed(c, scale: int = 2, missing: str = MISSING_TEXT) -> Column:
    """A number printed with exactly ``scale`` decimals (no exponent, no
    grouping); NULL and NaN print as ``missing``."""
    x = F.col(c) if isinstance(c, str) else c
    body = F.format_string(f"%.{scale}f", x)
    return F.when(x.isNull() | F.isnan(x), F.lit(missing)).otherwise(body)


def whole(c, missing: str = MISSING_TEXT) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x.cast("bigint").cast("string"), F.lit(missing))
