"""One risk context per request: the latest reading at the site in the
period, the incident count at the matched location and the question, with a
status instead of an error, so one bad request never fails the job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.similarity import DEFAULT_CUTOFF
from tidewatch.operators.incidents import location_texts
from tidewatch.operators.requests import (incident_points, latest_readings_from,
                                          readings_per_timestamp, request_incident_counts_from,
                                          request_status)

STATUSES = ["missing_fields", "invalid_date", "no_measurements", "ok"]

CONTEXT_COLUMNS = ["request_id", "site", "chl_a", "sst", "turbidity", "probability",
                   "event_count", "user_question", "matched_location", "score", "status"]


@dataclass
class ContextInputs:
    """The static side of risk contexts, reduced once: readings per site and
    timestamp, distinct incident location texts and dated incident points.
    A stream of requests prepares these once (and checkpoints them) instead
    of re-reading the full tables for every micro-batch."""
    per_ts: DataFrame
    locations: DataFrame
    points: DataFrame

    def checkpoint(self) -> "ContextInputs":
        return ContextInputs(self.per_ts.checkpoint(), self.locations.checkpoint(),
                             self.points.checkpoint())


def prepare_context_inputs(m: DataFrame, incidents: DataFrame, typed: DataFrame) -> ContextInputs:
    return ContextInputs(readings_per_timestamp(m), location_texts(incidents), incident_points(typed))


def risk_context_from(requests: DataFrame, inputs: ContextInputs, order_by: str = "obs_seq",
                      cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """``risk_context`` over precomputed ``ContextInputs``."""
    st = request_status(requests).select("request_id", "site", "user_question", "pre_status")
    latest = latest_readings_from(requests, inputs.per_ts, order_by).select(
        "request_id", F.col("chlorophyll_a").alias("chl_a"),
        F.col("sea_surface_temperature").alias("sst"), "turbidity",
        F.col("bloom_probability").alias("probability"), F.lit(True).alias("_found"))
    counts = request_incident_counts_from(requests, inputs.locations, inputs.points, cutoff)
    j = st.join(latest, "request_id", "left").join(counts, "request_id", "left")
    status = F.coalesce(F.col("pre_status"),
                        F.when(F.col("_found").isNull(), F.lit("no_measurements")),
                        F.lit("ok"))
    ok = status == "ok"
    return j.select(
        "request_id", "site",
        *[F.when(ok, F.col(c)).alias(c) for c in ["chl_a", "sst", "turbidity", "probability"]],
        F.when(ok, F.col("incident_count")).alias("event_count"), "user_question",
        F.when(ok, F.col("matched_location")).alias("matched_location"),
        F.when(ok, F.col("score")).alias("score"),
        status.alias("status"))


def risk_context(requests: DataFrame, m: DataFrame, incidents: DataFrame, typed: DataFrame,
                 order_by: str = "obs_seq", cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Status is the first that applies: missing_fields, invalid_date,
    no_measurements, ok.  Readings come from the matching row last in file
    order (``order_by="timestamp"`` takes the newest instead); event_count,
    matched_location and score from the fuzzy incident count.  Non-ok rows
    carry NULL context."""
    return risk_context_from(requests, prepare_context_inputs(m, incidents, typed), order_by, cutoff)
