"""From delivered tiles to the scored measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.noise import covariate_draws
from tidewatch.functions.scoring import score
from tidewatch.operators.grid import chlorophyll_cells, preferred_product
from tidewatch.operators.ranking import rank_rows
from tidewatch.operators.spatial import DEFAULT_RADIUS, assign_nearest_site
from tidewatch.sources.grid import CHLOROPHYLL_NAMES, DEFAULT_AS_OF, flatten_tiles
from tidewatch.sources.measurements import RENAMES
from tidewatch.sources.published import current_folder, publish, read_published

DATA_SOURCE = "copernicus_satellite"
# Sources whose rows newly delivered tiles replace.
SATELLITE_SOURCES = ("satellite_l4", DATA_SOURCE)
DEFAULT_SEED = 42

OUTPUT_COLUMNS = ["obs_seq", "timestamp", "latitude", "longitude", "chlorophyll_a", "site_id",
                  "site_name", "bloom_probability", "risk_level", "bloom_label", "data_source",
                  "sst", "turbidity", "salinity"]


def score_cells(tiles: DataFrame) -> DataFrame:
    """Every chlorophyll cell of every product, scored; missing stays NULL."""
    cells = flatten_tiles(tiles.where(F.col("variable").isin(CHLOROPHYLL_NAMES)))
    return score(cells.withColumnRenamed("value", "chlorophyll_a")).select(
        "obs_seq", "chlorophyll_a", "bloom_probability", "risk_level", "bloom_label")


def measurements_from_cells(cells: DataFrame, sites: DataFrame, radius: float = DEFAULT_RADIUS,
                            seed: int = DEFAULT_SEED, data_source: str = DATA_SOURCE) -> DataFrame:
    """Cells (obs_seq, time, latitude, longitude, chl) with a present value to
    measurement rows: nearest site, score, provenance and covariates drawn
    by (seed, column, obs_seq).  Row-local work only: nothing is shuffled
    but the broadcast site candidates."""
    rows = cells.select("obs_seq", F.col("time").cast("timestamp_ntz").alias("timestamp"),
                        "latitude", "longitude", F.col("chl").alias("chlorophyll_a"))
    rows = score(assign_nearest_site(rows, sites, radius))
    noise = covariate_draws(seed, "obs_seq")
    return rows.withColumns({"data_source": F.lit(data_source), **noise}).select(*OUTPUT_COLUMNS)


def build_measurements(tiles: DataFrame, products: DataFrame, sites: DataFrame,
                       as_of: str = DEFAULT_AS_OF, radius: float = DEFAULT_RADIUS,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """The measurement table: cells of the single most preferred product
    that has chlorophyll in box and period, each product read under its own
    resolved variable."""
    # at most one row; it restricts the tiles before they are de-duplicated
    # and exploded, so only the chosen product's tile content is shuffled
    chosen = F.broadcast(preferred_product(tiles, products, as_of))
    cells = chlorophyll_cells(tiles.join(chosen, "product_id", "left_semi"), as_of)
    return measurements_from_cells(cells, sites, radius, seed)


def write_measurement_table(measurements: DataFrame, path: str, by_day: bool = False) -> DataFrame:
    """Replace the measurement table at ``path`` as a whole (see
    ``sources.published``) and return it as read back.  Rows are sorted by
    ``obs_seq`` within each output file so file order survives a reader that
    ignores the column.  ``by_day`` partitions the files by calendar day (a
    ``day`` column), so period filters and joins on the day prune whole partitions."""
    if by_day:
        measurements = measurements.withColumn("day", F.to_date("timestamp"))
    return publish(measurements, path, sort_within=["obs_seq"], partition_by=["day"] if by_day else None)


def refreshed_measurements(old: DataFrame, new: DataFrame) -> DataFrame:
    """The measurement file ``old`` brought up to date with rows scored from
    newly delivered tiles.  A satellite row goes if a new one has its date and
    position (to 6 decimals); all else stays, buoy rows and incomplete ones
    included.  Old rows come first, then the new ones, each in their order, and
    are numbered from 0.  Doing it again with the same tiles changes nothing."""
    place = lambda df: df.select(F.to_date("timestamp").alias("_day"), F.round("latitude", 6).alias("_lat"), F.round("longitude", 6).alias("_lon"))
    # only rows that can be replaced take part in the join, so that the many
    # without a position or source do not meet in one task
    replaceable = F.coalesce(F.col("data_source").isin(*SATELLITE_SOURCES) & F.col("timestamp").isNotNull()
                             & F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.lit(False))
    keyed = old.where(replaceable).withColumns({
        "_day": F.to_date("timestamp"), "_lat": F.round("latitude", 6), "_lon": F.round("longitude", 6)})
    kept = keyed.join(place(new).distinct(), ["_day", "_lat", "_lon"], "left_anti").select(*old.columns)
    every = old.where(~replaceable).unionByName(kept).withColumn("_new", F.lit(0)).unionByName(
        new.withColumnsRenamed(RENAMES).withColumn("_new", F.lit(1)))
    ranked = rank_rows(every, ["_new", "obs_seq"], "_place")
    return ranked.withColumn("obs_seq", F.col("_place") - 1).select(*old.columns)


def refresh_measurement_table(path: str, new: DataFrame, first: DataFrame) -> DataFrame:
    """Refresh the published measurement table at ``path`` with ``new`` rows and
    return the version now in force.  Where there is no table yet, ``first`` is
    taken as the one before.  A stop at any time leaves the old version."""
    spark = new.sparkSession
    old = read_published(spark, path) if current_folder(spark, path) else first
    return write_measurement_table(refreshed_measurements(old, new), path)
