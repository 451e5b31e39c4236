"""The harmful-algal-bloom incident export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import REPORT_LAYOUTS, parse_report_date
from tidewatch.sources.measurements import KEEP_SPACES, NA_TOKENS
from tidewatch.sources.published import path_exists

INCIDENT_COLUMNS = [
    ("incident_id", "bigint"), ("locationText", "string"), ("initialDate", "string"),
    ("country", "string"), ("syndrome", "string"), ("causative_genus", "string"),
    ("cells_per_litre", "bigint"), ("notes", "string"),
]


def load_incidents(raw: DataFrame, layouts: Sequence[str] = REPORT_LAYOUTS) -> DataFrame:
    """Typed incidents: report date parsed (see ``parse_report_date``, which
    takes the ``layouts``), location text kept exactly as stored, other columns
    copied."""
    return raw.select(
        F.col("incident_id").cast("bigint").alias("incident_id"),
        F.col("locationText").alias("location_text"),
        parse_report_date("initialDate", layouts).alias("initial_date"),
        F.col("country"), F.col("syndrome"), F.col("causative_genus"),
        F.col("cells_per_litre").cast("bigint").alias("cells_per_litre"),
        F.col("notes"),
    )


def read_incidents_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read a Latin-1 incident CSV with quoted commas, quotes and line breaks.

    ``multiLine`` keeps quoted line breaks inside a field; it also stops a
    single file from being split, which is acceptable for an export of this
    kind (many files still read in parallel).  Columns are selected by header
    name and cast afterwards; text that stands for a missing value becomes
    NULL.  With ``missing_ok`` an absent file gives an empty table."""
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in INCIDENT_COLUMNS))
    raw = (spark.read.option("header", True).option("encoding", "ISO-8859-1")
           .option("multiLine", True).option("escape", '"').option("inferSchema", False)
           .options(**KEEP_SPACES).csv(path))
    cols = []
    for name, typ in INCIDENT_COLUMNS:
        c = F.when(~F.col(name).isin(NA_TOKENS), F.col(name)) if name in raw.columns else F.lit(None).cast("string")
        cols.append((c if typ == "string" else c.try_cast(typ)).alias(name))
    return raw.select(*cols)


def import_incidents(spark: SparkSession, paths: Sequence[str], layouts: Sequence[str] = ()) -> DataFrame:
    """Typed incidents of all export files (or folders of such) at ``paths``.
    Each is read by its own header, so the order of columns may differ; one that
    is absent adds no rows.  ``layouts`` lists the forms of dates other than ISO."""
    parts = [read_incidents_csv(spark, path, missing_ok=True) for path in paths]
    return load_incidents(reduce(DataFrame.unionByName, parts), layouts)


def write_incidents_csv(df: DataFrame, path: str) -> None:
    """A Latin-1 export in a new folder; characters that Latin-1 lacks become ``?``."""
    (df.write.option("header", True).option("encoding", "ISO-8859-1")
     .option("escape", '"').option("quoteAll", True).options(**KEEP_SPACES).csv(path))
