"""Operators over the incident export.

Location texts are compared exactly (case, surrounding spaces and accents
make different values); a site is linked to incidents through its single
best fuzzy-matching location text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.similarity import DEFAULT_CUTOFF
from tidewatch.functions.timeparse import report_date_form
from tidewatch.operators.fuzzy import best_matches, similar_pairs
from tidewatch.operators.spatial import OPEN_WATER_NAME


def distinct_locations(incidents: DataFrame) -> DataFrame:
    """Distinct non-null location texts with the rows carrying each (partial
    aggregation before the shuffle absorbs the hot location)."""
    return (incidents.where(F.col("locationText").isNotNull()).groupBy("locationText")
            .agg(F.count(F.lit(1)).alias("incidents"))
            .withColumnRenamed("locationText", "location_text"))


def top_incident_locations(incidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` texts with most reports (ties by text); a top-k over the
    aggregated counts."""
    top = distinct_locations(incidents).orderBy(F.desc("incidents"), "location_text").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("incidents"), "location_text"))
                      .alias("rank"), "location_text", "incidents")


def incident_date_quality(incidents: DataFrame) -> DataFrame:
    """Rows per written form of the report date."""
    return (incidents.groupBy(report_date_form("initialDate").alias("date_form"))
            .agg(F.count(F.lit(1)).alias("rows")))


def incident_dedup(incidents: DataFrame, key: str = "incident_id") -> DataFrame:
    """Groups of reports equal in every column but the id."""
    others = [c for c in incidents.columns if c != key]
    return (incidents.groupBy(*others)
            .agg(F.min(key).alias("first_incident_id"), F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list(key)).alias("incident_ids"))
            .where(F.col("copies") >= 2)
            .select("first_incident_id", "copies", "incident_ids"))


def incident_monthly_syndromes(typed: DataFrame) -> DataFrame:
    """Reports and distinct locations per calendar month and syndrome (NULL
    syndrome a value of its own), over typed incidents with a date."""
    return (typed.where(F.col("initial_date").isNotNull())
            .groupBy(F.trunc(F.to_date("initial_date"), "month").alias("month"), "syndrome")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("location_text").alias("locations")))


def site_names(sites: DataFrame) -> DataFrame:
    """Catalog site names plus open water, the names incidents are matched to."""
    return (sites.select(F.col("site_name").alias("name"))
            .unionByName(sites.sparkSession.createDataFrame([(OPEN_WATER_NAME,)], "name string"))
            .distinct())


def location_texts(incidents: DataFrame) -> DataFrame:
    return (incidents.select(F.col("locationText").alias("location_text"))
            .where(F.col("location_text").isNotNull()).distinct())


def name_similarity(sites: DataFrame, incidents: DataFrame,
                    cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Site and location pairs scoring at least the cutoff."""
    return (similar_pairs(site_names(sites), location_texts(incidents), cutoff)
            .select(F.col("name").alias("site_name"), "location_text", "score"))


def site_matches(sites: DataFrame, incidents: DataFrame,
                 cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per site name (catalog plus open water): matched_location and score,
    both NULL when nothing reaches the cutoff."""
    best = best_matches(site_names(sites), location_texts(incidents), cutoff)
    return (site_names(sites).join(best, "name", "left")
            .withColumnRenamed("name", "site_name"))


def fuzzy_location_match(sites: DataFrame, incidents: DataFrame,
                         cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per site: best location text, its score and all incidents filed under
    exactly that text (any date), 0 without a match."""
    counts = distinct_locations(incidents).withColumnRenamed("location_text", "matched_location")
    return (site_matches(sites, incidents, cutoff).join(counts, "matched_location", "left")
            .select("site_name", "matched_location", "score",
                    F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incident_count")))


def _matched_incidents(sites: DataFrame, incidents: DataFrame, typed: DataFrame,
                       cutoff: float) -> DataFrame:
    matched = site_matches(sites, incidents, cutoff).where(F.col("matched_location").isNotNull())
    return typed.join(matched.select("site_name", "matched_location"),
                      typed["location_text"] == F.col("matched_location"))


def incident_yearly_counts(sites: DataFrame, incidents: DataFrame, typed: DataFrame,
                           cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per matched site and year: dated incidents under its matched text."""
    return (_matched_incidents(sites, incidents, typed, cutoff)
            .where(F.col("initial_date").isNotNull())
            .groupBy("site_name", F.year("initial_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def site_incident_summary(sites: DataFrame, incidents: DataFrame, typed: DataFrame,
                          cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per matched site: incidents, dated ones, first and last report and the
    distinct syndromes seen, in ascending order."""
    return (_matched_incidents(sites, incidents, typed, cutoff)
            .groupBy("site_name", "matched_location")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("initial_date").alias("dated"),
                 F.min("initial_date").alias("first_report"),
                 F.max("initial_date").alias("last_report"),
                 F.sort_array(F.collect_set("syndrome")).alias("syndromes")))


def bloom_warning_skill(sites: DataFrame, incidents: DataFrame, typed: DataFrame, m: DataFrame,
                        cutoff: float = DEFAULT_CUTOFF, horizon: int = 7) -> DataFrame:
    """Per matched site, its observed days counted by whether the day had a
    bloom-labelled row (a warning) and whether an incident was reported on it
    or within ``horizon`` days, that day included: hits, false_alarms, misses
    and quiet.  Days without observations are not counted."""
    reported = (_matched_incidents(sites, incidents, typed, cutoff).where(F.col("initial_date").isNotNull())
                .select("site_name", F.to_date("initial_date").alias("day")).distinct())
    followed = (reported.select("site_name", F.explode(F.sequence(F.date_sub("day", horizon - 1), "day")).alias("day"))
                .distinct().withColumn("followed", F.lit(True)))
    matched = site_matches(sites, incidents, cutoff).where(F.col("matched_location").isNotNull()).select("site_name").distinct()
    days = (m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("site_name", F.to_date("timestamp").alias("day"))
            .agg(F.coalesce(F.max(F.col("bloom_label") == 1), F.lit(False)).alias("warned"))
            .join(matched, "site_name", "left_semi").join(followed, ["site_name", "day"], "left"))
    warned, seen = F.col("warned"), F.col("followed").isNotNull()
    return days.groupBy("site_name").agg(
        F.count_if(warned & seen).alias("hits"), F.count_if(warned & ~seen).alias("false_alarms"),
        F.count_if(~warned & seen).alias("misses"), F.count_if(~warned & ~seen).alias("quiet"))
