"""Repairing the measurement file, and comparing its two kinds of sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import bucket_of, bucket_width
from tidewatch.functions.scoring import score
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.operators.spatial import OPEN_WATER_ID, OPEN_WATER_NAME
from tidewatch.sources.measurements import load_measurements
from tidewatch.sources.published import publish

# Without these a measurement cannot be used.
REQUIRED = ("timestamp", "latitude", "longitude", "chlorophyll_a")


@dataclass(frozen=True)
class Curated:
    """The clean table, the rows set aside with what they lack (``lacking``), and
    one row of counts: rows read, kept, merged and set aside."""

    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def repair_measurements(m: DataFrame, sites: DataFrame) -> DataFrame:
    """Typed measurements with site names from the catalog and scores recomputed;
    rows that are then equal in all but ``obs_seq`` become one.  Names are
    restored first, so no misspelling or outdated score keeps copies apart."""
    catalog = sites.groupBy("site_id").agg(F.min_by("site_name", "site_ord").alias("_name"))
    named = m.join(maybe_broadcast(catalog), "site_id", "left").withColumn(
        "site_name", F.when(F.col("site_id") == OPEN_WATER_ID, OPEN_WATER_NAME).otherwise(F.coalesce("_name", "site_name")))
    rows = score(named).select(*m.columns)
    others = [c for c in m.columns if c != "obs_seq"]
    return rows.groupBy(*others).agg(F.min("obs_seq").alias("obs_seq")).select(*m.columns)


def curate_measurements(raw: DataFrame, sites: DataFrame, path: str, layouts: tuple[str, ...] = ("DD/MM/YYYY",)) -> Curated:
    """Publish the repaired measurement file at ``path``/clean and its unusable
    rows at ``path``/quarantine, each replacing the version before as a whole.
    Timestamps may also have one of the ``layouts``."""
    typed = load_measurements(raw, layouts).withColumn(
        "lacking", F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])))
    usable = F.size("lacking") == 0
    quarantine = publish(typed.where(~usable), f"{path}/quarantine")
    clean = publish(repair_measurements(typed.where(usable).drop("lacking"), sites), f"{path}/clean", sort_within=["obs_seq"])
    count = lambda df: df.agg(F.count(F.lit(1))).scalar()
    counts = raw.agg(F.count(F.lit(1)).alias("read")).withColumns({"kept": count(clean), "set_aside": count(quarantine)})
    return Curated(clean, quarantine, counts.withColumn("merged", F.col("read") - F.col("kept") - F.col("set_aside")))


def satellite_buoy_matchup(raw: DataFrame, buoy: str = "in_situ_buoy", satellite: str = "satellite_l4", reach: float = 0.062) -> DataFrame:
    """Each buoy observation against the satellite cells less than ``reach``
    degrees away in latitude and in longitude on the same date.  Rows repeated in
    the file count once.

    Both sides are put into squares at least ``reach`` wide; only buoy rows, the
    few, are copied to the neighbouring squares, and the join is on square and date."""
    others = [c for c in raw.columns if c != "obs_seq"]
    once = raw.where(F.col("data_source").isin(buoy, satellite)).groupBy(*others).agg(F.min("obs_seq").alias("obs_seq"))
    width = bucket_width(reach)
    m = load_measurements(once).dropna(subset=list(REQUIRED)).select(
        "obs_seq", "data_source", "latitude", "longitude", "chlorophyll_a", F.to_date("timestamp").alias("day"),
        bucket_of(F.col("latitude"), width).alias("row"), bucket_of(F.col("longitude"), width).alias("column"))
    near = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    buoys = m.where(F.col("data_source") == buoy).withColumn("near", F.explode(near)).select(
        "obs_seq", "day", (F.col("row") + F.col("near.i")).alias("row"), (F.col("column") + F.col("near.j")).alias("column"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("chlorophyll_a").alias("buoy_chl"))
    cells = m.where(F.col("data_source") == satellite).drop("obs_seq", "data_source")
    matches = buoys.join(cells, ["day", "row", "column"]).where(
        (F.abs(F.col("latitude") - F.col("lat")) < reach) & (F.abs(F.col("longitude") - F.col("lon")) < reach))
    found = matches.groupBy("obs_seq", "buoy_chl").agg(F.count(F.lit(1)).alias("satellite_rows"), F.avg("chlorophyll_a").alias("satellite_mean"))
    return found.withColumn("ratio", F.when(F.col("buoy_chl") != 0, F.col("satellite_mean") / F.col("buoy_chl")))
