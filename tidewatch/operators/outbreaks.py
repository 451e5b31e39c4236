"""Incident reports linked to monitoring sites in any spelling, and the
outbreaks that the reports of a site add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.similarity import DEFAULT_CUTOFF
from tidewatch.functions.timeparse import parse_report_date, report_date_form
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.operators.fuzzy import similar_pairs
from tidewatch.session import stored

#: Names are looked up in a text by their first characters, so many at most.
HEAD = 4


def plain_text(text: str) -> Column:
    """``text`` in lower case with single spaces and none at the ends; null if
    nothing is left.  Accents stay."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " ")), F.lit(""))


def _contained(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Per text that contains names, the longest of them.  A name meets only the
    texts that have its first characters somewhere."""
    heads = F.transform(F.sequence(F.lit(1), F.length("text")), lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(HEAD)), lambda width: F.substring("text", at, width)))
    posted = texts.select("text", F.explode(F.array_distinct(F.flatten(heads))).alias("head"))
    found = posted.join(maybe_broadcast(names.withColumn("head", F.substring("name", 1, HEAD))), "head").where(F.contains("text", "name"))
    return found.groupBy("text").agg(F.max_by("site_id", F.struct(F.length("name"), -F.col("site_ord"))).alias("site_id"))


def location_sites(incidents: DataFrame, sites: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """The site that each distinct location text means, as (text, site_id, score).
    A text that contains site names means the longest; any other the most similar
    name, if it reaches ``cutoff``.  Ties go to the lowest ``site_ord``."""
    names = sites.select(plain_text("site_name").alias("name"), "site_id", "site_ord").where("name IS NOT NULL").groupBy("name").agg(
        F.min_by("site_id", "site_ord").alias("site_id"), F.min("site_ord").alias("site_ord"))
    texts = incidents.select(plain_text("locationText").alias("text")).where("text IS NOT NULL").distinct()
    inside = stored(_contained(texts, names), "named-sites")
    pairs = similar_pairs(names, texts.join(inside, "text", "left_anti"), cutoff, location_col="text")
    best = pairs.join(names, "name").groupBy(F.col("location_text").alias("text")).agg(
        F.max(F.struct("score", (-F.col("site_ord")).alias("first"), "site_id")).alias("best"))
    return inside.select("text", "site_id", F.lit(1.0).alias("score")).unionByName(best.select("text", "best.site_id", "best.score"))


def _linked(incidents: DataFrame, sites: DataFrame, cutoff: float) -> DataFrame:
    return incidents.withColumn("text", plain_text("locationText")).join(location_sites(incidents, sites, cutoff), "text", "left")


def incident_site_links(incidents: DataFrame, sites: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Every incident with the site that its location text means and how well the
    two agree; both are null where no site comes near."""
    return _linked(incidents, sites, cutoff).select("incident_id", "site_id", "score")


def outbreak_history(incidents: DataFrame, sites: DataFrame, days_apart: int = 7, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Outbreaks per site: reports that follow each other within ``days_apart``
    days, through chains of any length.

    A report filed twice counts once, and one dated by its year alone names no
    day.  Reports are added up per site and day first, so the window that finds
    the gaps holds a row per day, however many reports a site has."""
    reports = incidents.dropDuplicates([c for c in incidents.columns if c != "incident_id"]).where(
        report_date_form("initialDate") != "year").withColumn("day", F.to_date(parse_report_date("initialDate")))
    days = _linked(reports, sites, cutoff).where("site_id IS NOT NULL AND day IS NOT NULL").groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("reports"), F.collect_set("syndrome").alias("syndromes"), F.max("cells_per_litre").alias("cells_max"))
    in_order = Window.partitionBy("site_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > days_apart, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("outbreak", F.sum("starts").over(in_order))
    return numbered.groupBy("site_id", "outbreak").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("reports").alias("reports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("syndromes")))).alias("syndromes"),
        F.max("cells_max").cast("long").alias("cells_max")).drop("outbreak")
