"""Aggregates with stated error bounds, for dashboards that refresh often.
Quantiles and distinct cells come from a bounded sketch per group; the most
frequent locations are counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.requests import validation_columns
from tidewatch.session import stored

QUANTILES = [0.5, 0.9, 0.99]
#: Size of a cell summary as a power of two: a standard error of 0.8 %.
SUMMARY_SIZE = 14


def approx_site_quantiles(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: exact count and approximate median, 90th and 99th
    percentiles of chlorophyll.  Each returned value is one of the site's
    values whose rank is within n / ``accuracy`` of the exact rank; the
    quantile summaries merge map-side, so a hot site adds no skew."""
    q = F.percentile_approx("chlorophyll_a", QUANTILES, accuracy)
    return (m.where(F.col("site_name").isNotNull() & F.col("chlorophyll_a").isNotNull())
            .groupBy("site_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("site_name", "n", *[F.col("_q")[i].alias(f"p{int(round(x * 100))}")
                                        for i, x in enumerate(QUANTILES)]))


def approx_daily_cells(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct (latitude, longitude) pairs from a
    HyperLogLog++ sketch (relative standard deviation ``rsd``; small counts
    are exact in its sparse form)."""
    rows = m.where(F.col("timestamp").isNotNull() & F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull())
    return (rows.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).alias("est_cells")))


def approx_top_locations(incidents: DataFrame, support: float = 0.01) -> DataFrame:
    """Location texts that ``support`` of the non-null rows or more have, with
    their counts.  These are exact: rows are counted before the shuffle, so
    only one row per text and partition is sent."""
    rows = incidents.select(F.col("locationText").alias("location_text")).where(F.col("location_text").isNotNull())
    counts = rows.groupBy("location_text").agg(F.count(F.lit(1)).alias("est_incidents"))
    return counts.where(F.col("est_incidents") >= F.lit(support) * rows.agg(F.count(F.lit(1))).scalar())


def daily_cell_summaries(m: DataFrame) -> DataFrame:
    """Per site name and day a sketch of the positions observed (``name``, ``day``,
    ``cells``).  Sketches of any days merge, so a stored table of them answers
    ``period_cell_counts`` for new periods without the measurements."""
    rows = m.where("site_name IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    return rows.groupBy(F.col("site_name").alias("name"), F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("latitude", "longitude"), SUMMARY_SIZE).alias("cells"))


def _runs(days: DataFrame) -> DataFrame:
    """For each observed day of a name (``at``, counted from 0) and each level the
    sketch of a run of days.  At level k the days are cut into stretches of 2**k:
    a run leads from its day to the end of an even stretch, or from the start of an
    odd one to its day.  So two runs that meet make up any period."""
    level = F.explode(F.sequence(F.lit(0), F.floor(F.log2("n")).cast("int"))).alias("level")
    cut = days.select("name", "at", "cells", level).withColumn("stretch", F.expr("shiftright(at, level)"))
    from_edge = F.when(F.col("stretch") % 2 == 0, -F.col("at")).otherwise(F.col("at"))
    so_far = Window.partitionBy("name", "level", "stretch").orderBy(from_edge).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cut.select("name", "level", "at", F.hll_union_agg("cells").over(so_far).alias("cells"))


def period_cell_counts(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per request with a site and two readable bounds, about how many distinct
    positions were observed there from its first to its last day, both whole.
    ``summaries`` come from ``daily_cell_summaries``.  Each distinct period merges
    two sketches, however long it is and however many requests ask for it."""
    checks = validation_columns()
    asked = requests.where(F.col("site") != "").select(
        "request_id", F.col("site").alias("name"), *[F.to_date(checks[bound]).alias(bound) for bound in ("start_ts", "end_ts")]).where(
        "start_ts IS NOT NULL AND end_ts IS NOT NULL")
    observed = summaries.groupBy("name").agg(F.array_sort(F.collect_set("day")).alias("days"))
    before = lambda limit: F.size(F.filter("days", limit))
    placed = asked.join(observed, "name", "left").select(
        "request_id", "name", before(lambda day: day < F.col("start_ts")).alias("first"), (before(lambda day: day <= F.col("end_ts")) - 1).alias("last"))

    names = observed.select("name", F.size("days").alias("n"), F.posexplode("days").alias("at", "day"))
    runs = stored(_runs(summaries.join(names, ["name", "day"])), "cell-runs")
    apart = F.col("first").bitwiseXOR(F.col("last"))
    periods = placed.where("first <= last").select("name", "first", "last").distinct().withColumn(
        "level", F.when(apart == 0, 0).otherwise(F.floor(F.log2(apart))).cast("int"))
    found = (periods.join(runs.withColumnsRenamed({"at": "first", "cells": "early"}), ["name", "level", "first"])
             .join(runs.withColumnsRenamed({"at": "last", "cells": "late"}), ["name", "level", "last"])
             .select("name", "first", "last", F.hll_sketch_estimate(F.hll_union("early", "late")).alias("est_cells")))
    return placed.join(found, ["name", "first", "last"], "left").select("request_id", F.coalesce("est_cells", F.lit(0)).cast("long").alias("est_cells"))
