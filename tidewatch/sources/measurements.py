"""The measurement file: typed load, CSV exchange and the stored schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import nan_to_null, parse_dates
from tidewatch.sources.published import current_folder, path_exists, publish

# Columns of the measurement table as the scoring run writes it, in order.
MEASUREMENT_COLUMNS = [
    ("obs_seq", "bigint"), ("timestamp", "timestamp_ntz"), ("latitude", "double"),
    ("longitude", "double"), ("chlorophyll_a", "double"), ("site_id", "string"),
    ("site_name", "string"), ("bloom_probability", "double"), ("risk_level", "string"),
    ("bloom_label", "int"), ("data_source", "string"), ("sst", "double"),
    ("turbidity", "double"), ("salinity", "double"),
]
DOUBLE_COLUMNS = [n for n, t in MEASUREMENT_COLUMNS if t == "double"]

# The backend's name for the temperature column.
RENAMES = {"sst": "sea_surface_temperature"}

# CSV options that keep leading and trailing spaces of text fields.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Text the backend's CSV reader treats as a missing value.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def load_measurements(raw: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Typed form of the measurement file as the backend loads it.

    The timestamp text is parsed strictly (see ``parse_iso_timestamp``; the
    caller may list further ``layouts``), NaN
    in every double column becomes NULL, ``sst`` is renamed
    ``sea_surface_temperature`` and every other value is kept exactly.  No row
    is dropped; ``obs_seq`` carries file order.
    """
    cols = []
    for name, typ in MEASUREMENT_COLUMNS:
        if name == "timestamp":
            c = parse_dates(F.col("timestamp"), layouts)
        elif typ == "double":
            c = nan_to_null(F.col(name).cast("double"))
        else:
            c = F.col(name).cast(typ)
        cols.append(c.alias(RENAMES.get(name, name)))
    return raw.select(*cols)


def read_measurements_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the measurement CSV by header name, every column as text first,
    then cast; of a replaced table the version in force.  An explicit schema would bind by position, so it is not used.
    Without an ``obs_seq`` column, file order is taken from the scan."""
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in MEASUREMENT_COLUMNS))
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .options(**KEEP_SPACES).csv(current_folder(spark, path) or path))
    if "obs_seq" not in raw.columns:
        raw = with_file_order(raw)
    out = []
    for name, typ in MEASUREMENT_COLUMNS:
        if name not in raw.columns:
            out.append(F.lit(None).cast("string" if name == "timestamp" else typ).alias(name))
            continue
        if dict(raw.dtypes)[name] != "string":
            out.append(F.col(name).cast(typ).alias(name))
            continue
        c = F.when(~F.col(name).isin(NA_TOKENS), F.col(name))
        out.append((c if name == "timestamp" else c.try_cast(typ)).alias(name))
    return raw.select(*out)


def with_file_order(raw: DataFrame, name: str = "obs_seq") -> DataFrame:
    """Number rows in file order, 0-based.  Splits are packed into tasks by
    size, not by position, so the order is taken from each row's file path,
    the start of its split and its position within the task (captured at the
    scan), then turned into consecutive numbers by a distributed rank."""
    from tidewatch.operators.ranking import rank_rows
    keyed = raw.select("*", F.col("_metadata.file_path").alias("_fp"),
                       F.col("_metadata.file_block_start").alias("_fb"),
                       F.monotonically_increasing_id().alias("_mi"))
    ranked = rank_rows(keyed, ["_fp", "_fb", "_mi"], "_rank")
    return ranked.withColumn(name, (F.col("_rank") - 1).cast("bigint")).drop("_fp", "_fb", "_mi", "_rank")


def write_measurements_csv(df: DataFrame, path: str) -> None:
    """Replace the header CSV at ``path`` (see ``published``).  Text is written
    exactly: Spark's CSV writer would otherwise trim surrounding spaces, which
    are part of some site names."""
    publish(df, path, format="csv", header=True, **KEEP_SPACES)
