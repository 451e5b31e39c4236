"""Dashboard views that combine the measurement file, the site catalog, the
incident export and the model reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.similarity import DEFAULT_CUTOFF
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.operators.incidents import fuzzy_location_match
from tidewatch.operators.measurements import bloom_episodes, latest_site_reading
from tidewatch.operators.replies import model_answers


def request_answer_latency(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per request that has model log rows: when it arrived, how many attempts
    were made, when the final usable answer came and the seconds in between
    (NULL without a usable answer)."""
    ans = model_answers(replies)
    first = replies.groupBy("request_id").agg(F.min("replied_at").alias("first_reply_at"))
    j = (requests.select("request_id", F.col("submitted_at").cast("timestamp_ntz").alias("submitted_at"))
         .join(ans, "request_id").join(first, "request_id"))
    secs = F.timestamp_diff("SECOND", F.col("submitted_at"), F.col("answered_at"))
    return j.select("request_id", "submitted_at", "attempts",
                    F.col("first_reply_at").cast("timestamp_ntz").alias("first_reply_at"),
                    "answered_at", secs.alias("latency_seconds"))


def coast_daily_risk(m: DataFrame, sites: DataFrame) -> DataFrame:
    """Per coast of the catalog and calendar day: rows measured at its sites
    (matched by site_id), critical rows, mean chlorophyll and the number of
    sites observed.  The catalog side is broadcast after a size check."""
    cat = maybe_broadcast(sites.select("site_id", "coast"))
    rows = m.where(F.col("timestamp").isNotNull()).join(cat, "site_id")
    return (rows.groupBy("coast", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("risk_level") == "critical", 1)).alias("critical_rows"),
                 F.avg("chlorophyll_a").alias("chl_mean"),
                 F.count_distinct("site_id").alias("sites_observed")))


def site_risk_overview(m: DataFrame, sites: DataFrame, incidents: DataFrame,
                       cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """One row per catalog site: measured rows and span under its exact name,
    days with critical rows, bloom episodes and the longest one, the level of
    its latest reading (last in file), and its matched incident location with
    the incidents filed there."""
    named = m.where(F.col("site_name").isNotNull())
    stats = (named.groupBy("site_name")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.to_date(F.min("timestamp")).alias("first_day"),
                  F.to_date(F.max("timestamp")).alias("last_day"),
                  F.count_distinct(F.when(F.col("risk_level") == "critical",
                                          F.to_date("timestamp"))).alias("critical_days")))
    eps = (bloom_episodes(m).groupBy("site_name")
           .agg(F.count(F.lit(1)).alias("episodes"), F.max("days").alias("longest_episode_days")))
    latest = latest_site_reading(m).select("site_name", F.col("risk_level").alias("latest_level"))
    match = fuzzy_location_match(sites, incidents, cutoff)
    return (sites.select("site_id", "site_name", "coast")
            .join(stats, "site_name", "left").join(eps, "site_name", "left")
            .join(latest, "site_name", "left").join(match, "site_name", "left")
            .select("site_id", "site_name", "coast",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_day", "last_day",
                    F.coalesce("critical_days", F.lit(0)).cast("bigint").alias("critical_days"),
                    F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
                    "longest_episode_days", "latest_level", "matched_location",
                    F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count")))


def critical_to_report_lag(m: DataFrame, sites: DataFrame, incidents: DataFrame, typed: DataFrame,
                           cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per catalog site with critical measurements and a matched incident
    location: the first day with a critical row under its exact name, the
    first dated incident filed under the matched text on or after that day,
    and the days in between (NULL when no later report exists).  Shows
    whether reports follow what the satellite flagged."""
    first_critical = (m.where((F.col("risk_level") == "critical") & F.col("timestamp").isNotNull())
                      .groupBy("site_name").agg(F.to_date(F.min("timestamp")).alias("first_critical_day")))
    match = (fuzzy_location_match(sites, incidents, cutoff)
             .where(F.col("matched_location").isNotNull()).select("site_name", "matched_location"))
    base = sites.select("site_name").join(first_critical, "site_name").join(match, "site_name")
    reports = typed.where(F.col("initial_date").isNotNull()).select(
        F.col("location_text").alias("matched_location"), F.to_date("initial_date").alias("_d"))
    later = (reports.join(maybe_broadcast(base), "matched_location")
             .where(F.col("_d") >= F.col("first_critical_day"))
             .groupBy("site_name").agg(F.min("_d").alias("next_report_day")))
    return (base.join(later, "site_name", "left")
            .select("site_name", "matched_location", "first_critical_day", "next_report_day",
                    F.datediff("next_report_day", "first_critical_day").alias("lag_days")))
