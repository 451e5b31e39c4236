"""Operators over the delivered chlorophyll grid.

Filters on product, variable and time are applied to the tile rows, where
they reach the Parquet scan, and the box is tested on each tile's coordinate
range before any tile is exploded into cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import micros
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.sources.grid import (BOX, CHLOROPHYLL_NAMES, DEFAULT_AS_OF, PERIOD_END_DAYS,
                                    PERIOD_START_DAYS, distinct_deliveries, flatten_tiles, tile_overlaps)

DAILY_PRODUCT = "oc_chl_nrt_daily_4km"


def trailing_period(as_of: str = DEFAULT_AS_OF, start_days: int = PERIOD_START_DAYS,
                    end_days: int = PERIOD_END_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """From ``as_of - start_days`` at 00:00:00 through ``as_of - end_days``
    at 23:59:59 (inclusive).  Returned as literals so the optimizer folds them
    into the scan filter."""
    day = dt.date.fromisoformat(as_of)
    start = dt.datetime.combine(day - dt.timedelta(days=start_days), dt.time(0, 0, 0))
    end = dt.datetime.combine(day - dt.timedelta(days=end_days), dt.time(23, 59, 59))
    return start, end


def _in_box(box: dict) -> Column:
    return (F.col("latitude").between(box["lat_min"], box["lat_max"])
            & F.col("longitude").between(box["lon_min"], box["lon_max"]))


def subset_cells(tiles: DataFrame, as_of: str = DEFAULT_AS_OF, box: dict | None = None,
                 variables: list[str] | None = None, products: list[str] | None = None,
                 keep_missing: bool = True, dedup: bool = True) -> DataFrame:
    """Cells of the given chlorophyll variables inside the box and period.

    Columns: obs_seq, product_id, variable, time, latitude, longitude, chl
    (NULL where the cell holds NULL or NaN unless ``keep_missing`` is off).
    ``dedup=False`` skips merging re-delivered tiles, for callers that only
    test whether a cell exists."""
    box = box or BOX
    start, end = trailing_period(as_of)
    t = tiles.where(F.col("variable").isin(variables or CHLOROPHYLL_NAMES)
                    & F.col("time").cast("timestamp_ntz").between(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end)])
                    & tile_overlaps(box["lat_min"], box["lat_max"], box["lon_min"], box["lon_max"]))
    if products is not None:
        t = t.where(F.col("product_id").isin(products))
    cells = flatten_tiles(t, dedup=dedup).where(_in_box(box))
    if not keep_missing:
        cells = cells.where(F.col("value").isNotNull())
    return cells.select("obs_seq", "product_id", "variable",
                        F.col("time").cast("timestamp_ntz").alias("time"),
                        "latitude", "longitude", F.col("value").alias("chl"))


def grid_subset(tiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Chlorophyll cells (any known name) in box and period, missing kept."""
    return subset_cells(tiles, as_of).drop("variable")


def resolve_variable(tiles: DataFrame) -> DataFrame:
    """Per product, the first of the known chlorophyll names it delivers
    (NULL if none).  Only the two key columns are read and shuffled."""
    rank = F.array_position(F.array(*[F.lit(n) for n in CHLOROPHYLL_NAMES]), F.col("variable"))
    names = F.array(*[F.lit(n) for n in CHLOROPHYLL_NAMES])
    best = F.min(F.when(rank > 0, rank))
    return (tiles.select("product_id", "variable").groupBy("product_id")
            .agg(best.alias("_r"))
            .select("product_id", F.when(F.col("_r").isNotNull(),
                                         F.element_at(names, F.col("_r").cast("int"))).alias("variable")))


def chlorophyll_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles of each product's own resolved chlorophyll variable.  The
    semi-join runs on tile rows against one row per product, before any
    tile is exploded into cells; adaptive execution broadcasts that side
    once its measured size is known."""
    resolved = resolve_variable(tiles).where(F.col("variable").isNotNull())
    return tiles.join(resolved, ["product_id", "variable"], "left_semi")


def chlorophyll_cells(tiles: DataFrame, as_of: str = DEFAULT_AS_OF, box: dict | None = None,
                      products: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """In-box, in-period cells with a present value, of each product's own
    resolved chlorophyll variable."""
    return subset_cells(chlorophyll_tiles(tiles), as_of, box, products=products,
                        keep_missing=False, dedup=dedup)


def preferred_product(tiles: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF,
                      box: dict | None = None) -> DataFrame:
    """The single most preferred listed product with at least one kept
    chlorophyll cell (zero or one row: product_id).  Existence does not
    depend on re-deliveries, so tiles are not de-duplicated here and their
    content is never shuffled; only distinct product ids are."""
    present = chlorophyll_cells(tiles, as_of, box, dedup=False).select("product_id").distinct()
    listed = maybe_broadcast(products.select("product_id", F.col("priority").cast("int")))
    best = present.join(listed, "product_id").agg(F.min(F.struct("priority", "product_id")).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(F.col("_b.product_id").alias("product_id"))


def source_fallback(tiles: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF,
                    box: dict | None = None) -> DataFrame:
    """The single most preferred listed product with a kept chlorophyll cell:
    product_id, priority and its number of such cells.  Zero or one row."""
    counts = (chlorophyll_cells(tiles, as_of, box).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("cell_count")))
    listed = maybe_broadcast(products.select("product_id", F.col("priority").cast("int")))
    best = (counts.join(listed, "product_id")
            .agg(F.min(F.struct("priority", "product_id", "cell_count")).alias("_b")))
    return best.where(F.col("_b").isNotNull()).select("_b.product_id", "_b.priority", "_b.cell_count")


def grid_profile(tiles: DataFrame) -> DataFrame:
    """Per product and variable: distinct times, latitudes and longitudes,
    cells and missing cells, over the whole delivered grid.  Cells are counted
    within each tile, and dimensions from the coordinates, so none is exploded
    into a row of its own."""
    keys = ["product_id", "variable"]
    missing = lambda row: F.size(F.filter(row, lambda v: v.isNull() | F.isnan(v)))
    counted = distinct_deliveries(tiles).select(
        *keys, "time", "lat", "lon", (F.size("lat") * F.size("lon")).cast("long").alias("cells"),
        F.aggregate("values", F.lit(0), lambda n, row: n + missing(row)).cast("long").alias("missing"))
    totals = counted.groupBy(*keys).agg(F.count_distinct("time").alias("n_times"), F.sum("cells").alias("n_cells"), F.sum("missing").alias("n_missing"))
    size = lambda c: (counted.select(*keys, c).distinct().select(*keys, F.explode(c).alias("at")).distinct()
                      .groupBy(*keys).agg(F.count("at").alias(f"n_{c}")))
    return totals.join(size("lat"), keys).join(size("lon"), keys).select(*keys, "n_times", "n_lat", "n_lon", "n_cells", "n_missing")


def product_daily_coverage(tiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per product and time step: in-box chlorophyll cells delivered, those
    holding a value, and the valid fraction."""
    cells = subset_cells(tiles, as_of)
    return (cells.groupBy("product_id", "time")
            .agg(F.count(F.lit(1)).alias("cells"), F.count("chl").alias("valid_cells"))
            .withColumn("valid_fraction", F.try_divide(F.col("valid_cells"), F.col("cells"))))


def tile_deliveries(tiles: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per product and day of the tile time: distinct tiles, deliveries,
    repeats, and tiles whose first arrival was more than ``late_hours`` after
    their time step.  Works on tile rows only; cells are never exploded."""
    first = (tiles.groupBy("product_id", "seq_base", "time")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first")))
    late = (F.col("_first").cast("timestamp_ntz")
            > F.col("time").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_hours} HOURS"))
    return (first.groupBy("product_id", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("tiles"), F.sum("_n").alias("deliveries"),
                 F.count(F.when(late, 1)).alias("late_tiles"))
            .select("product_id", "day", "tiles", "deliveries",
                    (F.col("deliveries") - F.col("tiles")).alias("repeats"), "late_tiles"))


def daily_cells(tiles: DataFrame, product: str = DAILY_PRODUCT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Present chlorophyll cells of one product in box and period."""
    return subset_cells(tiles, as_of, products=[product], keep_missing=False)


def cell_climatology(tiles: DataFrame, product: str = DAILY_PRODUCT,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per grid position: valid days, mean, sample deviation and maximum."""
    return (daily_cells(tiles, product, as_of).groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("days_valid"), F.avg("chl").alias("chl_mean"),
                 F.stddev_samp("chl").alias("chl_sd"), F.max("chl").alias("chl_max")))


def chl_anomaly(tiles: DataFrame, product: str = DAILY_PRODUCT,
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each daily cell against its position's climatology.  A window over the
    position replaces a join back to the aggregate: one shuffle on
    (latitude, longitude) serves both the statistics and the rows."""
    w = Window.partitionBy("latitude", "longitude")
    cells = daily_cells(tiles, product, as_of)
    mean = F.avg("chl").over(w)
    sd = F.stddev_samp("chl").over(w)
    out = cells.withColumns({"_mean": mean, "_sd": sd})
    return out.select(
        "obs_seq", "time", "latitude", "longitude", "chl",
        (F.col("chl") - F.col("_mean")).alias("anomaly"),
        F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0),
               (F.col("chl") - F.col("_mean")) / F.col("_sd")).alias("z"))


def monthly_daily_agreement(tiles: DataFrame, products: DataFrame,
                            daily_product: str = DAILY_PRODUCT,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each monthly-product cell against the mean of the daily product in the
    same position and calendar month.  The daily side is pre-aggregated to
    one row per position and month before the join, so the join input is
    bounded by positions x months rather than by days."""
    monthly_ids = maybe_broadcast(products.where(F.col("cadence") == "P1M").select("product_id"))
    cells = subset_cells(tiles, as_of, keep_missing=False)
    monthly = (cells.join(monthly_ids, "product_id", "left_semi")
               .select("product_id", "time", "latitude", "longitude",
                       F.col("chl").alias("monthly_chl"),
                       F.trunc(F.to_date("time"), "month").alias("_month")))
    daily = (cells.where(F.col("product_id") == daily_product)
             .groupBy("latitude", "longitude", F.trunc(F.to_date("time"), "month").alias("_month"))
             .agg(F.avg("chl").alias("daily_mean"), F.count(F.lit(1)).alias("daily_count")))
    joined = monthly.join(daily, ["latitude", "longitude", "_month"])
    return joined.select(
        "product_id", "time", "latitude", "longitude", "monthly_chl", "daily_mean", "daily_count",
        F.when(F.col("daily_mean") != 0, F.col("monthly_chl") / F.col("daily_mean")).alias("ratio"))


def cloud_gap_fill(tiles: DataFrame, product: str = DAILY_PRODUCT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every cell of a daily product in box and period; one without a value gets
    a linear interpolation between the nearest values before and after it at the
    same position.  Nothing is extrapolated, and ``gap_days`` tells how far apart
    the two values are.

    One shuffle by position serves both directions: each is a running maximum
    over the position's own times, so a longer record costs no more per cell."""
    cells = subset_cells(tiles, as_of, products=[product]).withColumn("_us", micros("time"))
    # of several values at one position and time the earliest in file order counts
    value = F.when(F.col("chl").isNotNull(), F.struct(F.col("_us").alias("us"), (-F.col("obs_seq")).alias("first"), "chl"))
    backwards = F.when(F.col("chl").isNotNull(), F.struct((-F.col("_us")).alias("us"), (-F.col("obs_seq")).alias("first"), "chl"))
    position = Window.partitionBy("latitude", "longitude")
    earlier = position.orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    later = position.orderBy((-F.col("_us"))).rangeBetween(Window.unboundedPreceding, -1)
    found = cells.withColumns({"_before": F.max(value).over(earlier), "_after": F.max(backwards).over(later)})
    start, end = F.col("_before.chl"), F.col("_after.chl")
    gap = -F.col("_after.us") - F.col("_before.us")
    between = start + (end - start) * ((F.col("_us") - F.col("_before.us")) / gap)
    filled = F.col("chl").isNull() & F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return found.select(
        "obs_seq", "time", "latitude", "longitude",
        F.when(filled, F.greatest(F.least(start, end), F.least(F.greatest(start, end), between))).otherwise(F.col("chl")).alias("chl"),
        filled.alias("filled"), F.when(filled, gap / F.lit(86_400_000_000.0)).alias("gap_days"))


def monthly_product_bias(tiles: DataFrame, products: DataFrame, uncertainty_tiles: DataFrame,
                         daily_product: str = DAILY_PRODUCT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per monthly product and month: how its cells compare with the daily
    record, each weighted by the inverse square of its stated uncertainty
    (percent), and the share that agrees within it.  Cells without a usable
    uncertainty are only counted."""
    compared = monthly_daily_agreement(tiles, products, daily_product, as_of).where(F.col("ratio").isNotNull())
    place = ["product_id", "time", "latitude", "longitude"]
    stated = (flatten_tiles(uncertainty_tiles).where(F.col("value") > 0)
              .withColumn("time", F.col("time").cast("timestamp_ntz"))
              .groupBy(*place).agg(F.min_by("value", "obs_seq").alias("u")))
    rows = compared.join(stated, place, "left")
    weight = 1 / (F.col("u") * F.col("u"))
    within = F.when(F.col("u").isNotNull(), (F.abs(F.col("ratio") - 1) <= F.col("u") / 100).cast("double"))
    return rows.groupBy("product_id", "time").agg(
        F.count("u").alias("cells"), F.count(F.when(F.col("u").isNull(), 1)).alias("cells_without"),
        F.try_divide(F.sum(F.col("ratio") * weight), F.sum(weight)).alias("weighted_ratio"), F.avg(within).alias("within_share"))
