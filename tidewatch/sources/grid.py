"""Gridded chlorophyll tiles: one row per product, variable, time step and
block, with the cell values as a ``[lat][lon]`` matrix.  ``flatten_tiles``
turns them into one row per cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import nan_to_null

# Names under which a product may deliver chlorophyll, in order of preference.
CHLOROPHYLL_NAMES = ["CHL", "chl", "chlor_a"]

# The study box (degrees, ends inclusive) and the trailing period.
BOX = {"lat_min": 51.0, "lat_max": 55.5, "lon_min": -11.0, "lon_max": -5.5}
DEFAULT_AS_OF = "2024-06-09"
PERIOD_START_DAYS = 100
PERIOD_END_DAYS = 10

TILE_KEY = "seq_base"


def distinct_deliveries(tiles: DataFrame) -> DataFrame:
    """Keep one delivery per tile content (re-deliveries repeat ``seq_base``).

    The de-duplication shuffles tiles, not cells, so it moves 1/144 of the
    rows the cell level would, and map-side partial de-duplication applies."""
    return tiles.dropDuplicates([TILE_KEY])


def tile_overlaps(lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> Column:
    """Tile-level box test on the coordinate arrays, rising or falling: tiles
    that cannot hold an in-box cell are dropped before they are exploded."""
    return ((F.array_min("lat") <= F.lit(lat_max)) & (F.array_max("lat") >= F.lit(lat_min))
            & (F.array_min("lon") <= F.lit(lon_max)) & (F.array_max("lon") >= F.lit(lon_min)))


def flatten_tiles(tiles: DataFrame, keep: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """One row per cell: ``obs_seq = seq_base + i * size(lon) + j`` with
    latitude ``lat[i]``, longitude ``lon[j]`` and ``value = values[i][j]``
    (NULL for both NULL and NaN).  Re-delivered tiles yield their cells once.

    Each tile is exploded row by row: the first generator carries one row of
    the matrix with its latitude, the second the single cell, so the whole
    matrix is never copied per cell and the big side is never shuffled."""
    keep = keep if keep is not None else ["product_id", "variable", "time"]
    src = distinct_deliveries(tiles) if dedup else tiles
    rows = src.select(
        *keep, "seq_base", F.size("lon").alias("_nlon"), "lon",
        F.posexplode(F.arrays_zip(F.col("lat").alias("la"), F.col("values").alias("row")))
        .alias("_i", "_r"))
    cells = rows.select(
        *keep, "seq_base", "_nlon", "_i", F.col("_r.la").alias("latitude"),
        F.posexplode(F.arrays_zip(F.col("lon").alias("lo"), F.col("_r.row").alias("v")))
        .alias("_j", "_c"))
    return cells.select(
        (F.col("seq_base") + F.col("_i") * F.col("_nlon") + F.col("_j")).alias("obs_seq"),
        *keep,
        F.col("latitude"),
        F.col("_c.lo").alias("longitude"),
        nan_to_null(F.col("_c.v")).alias("value"),
    )


def grid_flatten(tiles: DataFrame) -> DataFrame:
    """Every cell of every tile, missing cells included."""
    return flatten_tiles(tiles).select(
        "obs_seq", "product_id", "variable", F.col("time").cast("timestamp_ntz").alias("time"),
        "latitude", "longitude", "value")


def grid_positions(tiles: DataFrame) -> DataFrame:
    """Every position (latitude, longitude) of the grid, some of them repeated.
    Reads the coordinates only; tiles of one block share them and count once."""
    blocks = tiles.select("lat", "lon").distinct()
    return blocks.select(F.explode("lat").alias("latitude"), "lon").select("latitude", F.explode("lon").alias("longitude"))
