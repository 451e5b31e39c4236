"""Answering whole tables of site-and-period requests.

A request names a site and a closed period ``[start, end]``.  Request bounds
are parsed by the measurement timestamp rule, so a date-only end bound means
midnight at the start of that day.  Matching measurements need the exact
site name.

Where a query needs one reading, a count or a mean for each request, the other
table is reduced to one row per name and timestamp and then added up in blocks
of days (see ``periods``), so long periods cost hardly more than short ones.
Only where every matching row is wanted are requests joined by the days of their
period, clipped to the days that were measured; the exact bounds apply after the
join.  The day key spreads a busy site over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.scoring import RISK_LEVELS, level_rank
from tidewatch.functions.similarity import DEFAULT_CUTOFF
from tidewatch.functions.timeparse import parse_iso_timestamp
from tidewatch.operators.fuzzy import best_matches
from tidewatch.operators.incidents import location_texts
from tidewatch.operators.measurements import site_dates
from tidewatch.operators.periods import period_parts

REQUEST_FIELDS = ["site", "start_date", "end_date", "user_question"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def validation_columns() -> dict[str, Column]:
    """The checks of a request as column expressions over its own fields:
    missing_fields (a required field NULL or empty; blank text counts as
    present), the parsed bounds, invalid_date (a given bound that does not
    parse) and reversed (start after end).  Computed in the same projection
    as the request, never by joining the request table to itself."""
    missing = _blank("site")
    for c in REQUEST_FIELDS[1:]:
        missing = missing | _blank(c)
    start = parse_iso_timestamp("start_date")
    end = parse_iso_timestamp("end_date")
    bad = ((~_blank("start_date") & start.isNull()) | (~_blank("end_date") & end.isNull()))
    return {"missing_fields": missing, "start_ts": start, "end_ts": end,
            "invalid_date": bad, "reversed": F.coalesce(start > end, F.lit(False))}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: missing_fields, start_ts, end_ts, invalid_date, reversed."""
    return requests.select("request_id", *[c.alias(n) for n, c in validation_columns().items()])


def request_status(requests: DataFrame) -> DataFrame:
    """The request's columns, its checks and a status of the first failing
    check: missing_fields, invalid_date, else NULL (checked later against
    the data)."""
    v = requests.withColumns(validation_columns())
    status = (F.when(F.col("missing_fields"), F.lit("missing_fields"))
              .when(F.col("invalid_date"), F.lit("invalid_date")))
    return v.withColumn("pre_status", status)


def request_daily_volume(requests: DataFrame) -> DataFrame:
    """Requests per day of arrival, with how many fail each check."""
    v = requests.select("submitted_at", *[c.alias(n) for n, c in validation_columns().items()])
    missing = F.col("missing_fields")
    invalid = F.col("invalid_date") & ~missing
    rev = F.col("reversed") & ~missing & ~F.col("invalid_date")
    return (v.groupBy(F.to_date("submitted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(missing, 1)).alias("missing_fields"),
                 F.count(F.when(invalid, 1)).alias("invalid_date"),
                 F.count(F.when(rev, 1)).alias("reversed")))


def default_request_range(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Fill NULL bounds from the site's measured coverage (exact name)."""
    cov = site_dates(m).select(F.col("site").alias("_site"), F.col("start_date").alias("_cs"),
                                  F.col("end_date").alias("_ce"))
    j = requests.join(cov, requests["site"] == F.col("_site"), "left")
    s = F.coalesce("start_date", "_cs")
    e = F.coalesce("end_date", "_ce")
    filled = ((F.col("start_date").isNull() & F.col("_cs").isNotNull())
              | (F.col("end_date").isNull() & F.col("_ce").isNotNull()))
    return j.select("request_id", s.alias("start_date"), e.alias("end_date"), filled.alias("filled"))


def repair_request_range(requests: DataFrame, m: DataFrame, anchor: str = "start") -> DataFrame:
    """Clamp parseable bounds into the site's coverage by calendar date.  Of
    crossed bounds the ``anchor`` ("start" or "end") stays and the other moves
    to it."""
    if anchor not in ("start", "end"):
        raise ValueError("anchor must be 'start' or 'end'")
    cov = site_dates(m).select(F.col("site").alias("_site"),
                                  F.to_date("start_date").alias("_cs"), F.to_date("end_date").alias("_ce"))
    j = requests.join(cov, requests["site"] == F.col("_site"), "left")
    s0 = F.to_date(parse_iso_timestamp("start_date"))
    e0 = F.to_date(parse_iso_timestamp("end_date"))
    ok = F.col("_cs").isNotNull() & F.col("_ce").isNotNull() & s0.isNotNull() & e0.isNotNull()
    s1 = F.least(F.greatest(s0, F.col("_cs")), F.col("_ce"))
    e1 = F.least(F.greatest(e0, F.col("_cs")), F.col("_ce"))
    s2, e2 = (s1, F.greatest(s1, e1)) if anchor == "start" else (F.least(s1, e1), e1)
    return j.select(
        "request_id",
        F.when(ok, F.date_format(s2, "yyyy-MM-dd")).otherwise(F.col("start_date")).alias("start_date"),
        F.when(ok, F.date_format(e2, "yyyy-MM-dd")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(ok, (s2 != s0) | (e2 != e0)).otherwise(F.lit(False)).alias("changed"))


def repaired_request_readings(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Requests for measured sites, each with a usable period and what was
    measured in it, both end days whole.

    Missing or unreadable bounds come from the site's coverage, others move
    into it, and a start after the end moves to the end.  ``rows`` counts the
    measurements; the reading is the last of them in file order.  Measurements
    are reduced to one row per site and day, and each distinct period is
    answered once, however many requests ask for it."""
    cov = site_dates(m).where(F.col("start_date").isNotNull()).select(
        F.col("site").alias("site_name"), F.to_date("start_date").alias("_first"), F.to_date("end_date").alias("_last"))
    bounds = [F.least(F.greatest(F.coalesce(F.to_date(parse_iso_timestamp(c)), edge), F.col("_first")), F.col("_last"))
              for c, edge in (("start_date", F.col("_first")), ("end_date", F.col("_last")))]
    asked = requests.join(cov, requests["site"] == cov["site_name"]).select(
        "request_id", "site_name", F.least(*bounds).alias("start_day"), bounds[1].alias("end_day"))
    daily = (m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("site_name", F.to_date("timestamp").alias("_day"))
             .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(
                 "obs_seq", "timestamp", "chlorophyll_a", "bloom_probability")).alias("_r")))
    period = ["site_name", "start_day", "end_day"]
    found = (asked.select(*period).distinct().join(daily, "site_name")
             .where(F.col("_day").between(F.col("start_day"), F.col("end_day")))
             .groupBy(*period).agg(F.sum("_n").alias("_n"), F.max("_r").alias("_r")))
    return asked.join(found, period, "left").select(
        "request_id", "start_day", "end_day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows"), "_r.*")


def request_site_resolution(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Whether a request's site is known exactly, only up to case and
    surrounding spaces (with the least such known name), or not at all."""
    known = m.select(F.col("site_name").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    exact = known.select(F.col("_k").alias("_exact"))
    loose = (known.groupBy(F.lower(F.trim("_k")).alias("_norm"))
             .agg(F.min("_k").alias("_suggest")))
    r = (requests.select("request_id", "site")
         .join(exact, F.col("site") == F.col("_exact"), "left")
         .join(loose, F.lower(F.trim(F.col("site"))) == F.col("_norm"), "left"))
    res = (F.when(_blank("site"), F.lit("missing"))
           .when(F.col("_exact").isNotNull(), F.lit("exact"))
           .when(F.col("_suggest").isNotNull(), F.lit("loose"))
           .otherwise(F.lit("unknown")))
    return r.select("request_id", res.alias("resolution"),
                    F.when(res == "loose", F.col("_suggest")).alias("suggestion"))


def answerable_requests(requests: DataFrame) -> DataFrame:
    """Requests with a site and two parseable, ordered bounds: request_id,
    site, start_ts, end_ts."""
    v = validation_columns()
    ok = (~_blank("site") & ~_blank("start_date") & ~_blank("end_date")
          & v["start_ts"].isNotNull() & v["end_ts"].isNotNull() & ~v["reversed"])
    return requests.where(ok).select("request_id", "site", v["start_ts"].alias("start_ts"),
                                     v["end_ts"].alias("end_ts"))


def request_days(reqs: DataFrame, key: str, lo: Column, hi: Column) -> DataFrame:
    """One row per request and calendar day of its period, clipped to the
    day range [lo, hi] that the other side of the join covers."""
    first = F.greatest(F.to_date("start_ts"), lo)
    last = F.least(F.to_date("end_ts"), hi)
    return (reqs.where(first <= last)
            .select("*", F.explode(F.sequence(first, last)).alias("_day"))
            .withColumnRenamed(key, "_key"))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its input has fewer splits than
    the session's parallelism (a small or unsplittable file), so the fan-out
    join that follows runs on every core; inputs with enough splits are left
    as they are and add no shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *keys)
    return df


def _in_period(ts: str = "timestamp") -> Column:
    return F.col(ts).between(F.col("start_ts"), F.col("end_ts"))


def _day_extent(df: DataFrame, ts: str) -> tuple[Column, Column]:
    """First and last day of ``df`` as one scalar subquery (one scan)."""
    ext = df.agg(F.struct(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi"))).scalar()
    return ext["lo"], ext["hi"]


def request_measurements(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Every measurement row of each answerable request's exact site within
    its closed period; repeated rows each appear."""
    rows = m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())
    lo, hi = _day_extent(rows, "timestamp")
    reqs = request_days(answerable_requests(requests), "site", lo, hi)
    keyed = spread(rows.withColumns({"_key": F.col("site_name"), "_day": F.to_date("timestamp")}),
                   ["_key", "_day"])
    j = keyed.join(reqs, ["_key", "_day"]).where(_in_period())
    return j.select("request_id", "obs_seq", "timestamp", "latitude", "longitude", "chlorophyll_a",
                    "sea_surface_temperature", "turbidity", "bloom_label", "bloom_probability")


def _per_timestamp(m: DataFrame, aggs: list[Column]) -> DataFrame:
    return (m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.col("site_name").alias("name"), "timestamp").agg(*aggs))


def _totals(per_ts: DataFrame, requests: DataFrame, merge: list[Column]) -> DataFrame:
    """The rows of ``per_ts`` in each answerable request's period, merged."""
    periods = answerable_requests(requests).withColumnRenamed("site", "name")
    return period_parts(per_ts, periods, merge, "timestamp").groupBy("request_id").agg(*merge)


READING = ["obs_seq", "timestamp", "chlorophyll_a", "sea_surface_temperature", "turbidity",
           "bloom_probability"]


def readings_per_timestamp(m: DataFrame) -> DataFrame:
    """The measurement rows reduced to the one last in file order per exact
    site name and timestamp (map-side partial aggregation absorbs hot
    sites).  Every latest or newest reading of a request is one of these."""
    return _per_timestamp(m, [F.max_by(F.struct(*READING), F.col("obs_seq")).alias("_r")])


def latest_readings_from(requests: DataFrame, per_ts: DataFrame,
                         order_by: str = "obs_seq") -> DataFrame:
    """``latest_readings`` over a precomputed ``readings_per_timestamp``."""
    if order_by not in ("obs_seq", "timestamp"):
        raise ValueError("order_by must be 'obs_seq' or 'timestamp'")
    order = (F.col("_r.obs_seq") if order_by == "obs_seq"
             else F.struct(F.col("_r.timestamp"), F.col("_r.obs_seq")))
    return _totals(per_ts, requests, [F.max_by(F.col("_r"), order).alias("_r")]).select("request_id", "_r.*")


def latest_readings(requests: DataFrame, m: DataFrame, order_by: str = "obs_seq") -> DataFrame:
    """Per request with matches: the matching row last in file order
    (``order_by="obs_seq"``) or newest (``order_by="timestamp"``, ties to the
    later row).  Rows are first reduced to one per site and timestamp."""
    return latest_readings_from(requests, readings_per_timestamp(m), order_by)


def request_newest_reading(requests: DataFrame, m: DataFrame) -> DataFrame:
    return latest_readings(requests, m, order_by="timestamp")


def site_period_averages(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Per request with matches: row count, means of the four readings and of
    the label, and the worst exact level.  Sums and counts are taken per
    (site, timestamp) first, then added up per request."""
    cols = {"chl": "chlorophyll_a", "sst": "sea_surface_temperature", "turb": "turbidity",
            "prob": "bloom_probability"}
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("bloom_label").alias("_lab"),
            F.count("bloom_label").alias("_labn"),
            F.max(F.when(F.col("risk_level").isin(RISK_LEVELS), level_rank("risk_level"))).alias("_lvl")]
    for k, c in cols.items():
        aggs += [F.sum(c).alias(f"_s_{k}"), F.count(c).alias(f"_c_{k}")]
    per = _per_timestamp(m, aggs)
    added = ["_n", "_lab", "_labn", *[f"_{part}_{k}" for k in cols for part in "sc"]]
    g = _totals(per, requests, [F.max("_lvl").alias("_lvl"), *[F.sum(c).alias(c) for c in added]])
    names = F.array(*[F.lit(x) for x in RISK_LEVELS])
    return g.select(
        "request_id", F.col("_n").alias("n"),
        *[F.try_divide(F.col(f"_s_{k}"), F.col(f"_c_{k}")).alias(out) for k, out in
          [("chl", "chl_mean"), ("sst", "sst_mean"), ("turb", "turbidity_mean"),
           ("prob", "probability_mean")]],
        F.try_divide(F.col("_lab"), F.col("_labn")).alias("label_share"),
        F.when(F.col("_lvl").isNotNull(), F.element_at(names, F.col("_lvl"))).alias("worst_level"))


def incident_points(typed: DataFrame) -> DataFrame:
    """Dated incidents reduced to one row per exact location text and
    timestamp, with their number of reports."""
    return (typed.where(F.col("location_text").isNotNull() & F.col("initial_date").isNotNull())
            .groupBy(F.col("location_text").alias("name"), "initial_date").agg(F.count(F.lit(1)).alias("_n")))


def request_incident_counts_from(requests: DataFrame, locations: DataFrame, points: DataFrame,
                                 cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """``request_incident_counts`` over precomputed ``location_texts`` and
    ``incident_points``."""
    sites = (requests.select(F.col("site").alias("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    best = best_matches(sites, locations, cutoff)
    start = parse_iso_timestamp("start_date")
    end = parse_iso_timestamp("end_date")
    base = (requests.select("request_id", "site", start.alias("start_ts"), end.alias("end_ts"))
            .join(best, F.col("site") == F.col("name"), "left").drop("name"))
    periods = base.where(F.col("matched_location").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        "request_id", F.col("matched_location").alias("name"), "start_ts", "end_ts")
    counts = period_parts(points, periods, [F.sum("_n").alias("_n")], "initial_date").groupBy("request_id").agg(F.sum("_n").alias("_cnt"))
    bounds_ok = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    return (base.join(counts, "request_id", "left")
            .select("request_id", "matched_location", "score",
                    F.when(bounds_ok, F.coalesce("_cnt", F.lit(0))).cast("bigint")
                    .alias("incident_count")))


def request_incident_counts(requests: DataFrame, incidents: DataFrame, typed: DataFrame,
                            cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per request: the best fuzzy location for its site (over all incidents,
    any date), its score and the incidents filed under exactly that text in
    the period.  The count is NULL when a bound is missing or unparseable,
    0 when nothing matches."""
    return request_incident_counts_from(requests, location_texts(incidents),
                                        incident_points(typed), cutoff)


MEASUREMENT_VIEW = ["timestamp", "latitude", "longitude", "chlorophyll_a", "sea_surface_temperature",
                    "turbidity", "bloom_label", "bloom_probability"]


def site_period_filter(m: DataFrame, site: str, start: str, end: str, whole_end_day: bool = False) -> DataFrame:
    """Rows of one exact site name in a closed period, for a single request.
    Bounds are parsed by the request rule; the literal filter reaches the
    scan.  A date-only end means midnight, or with ``whole_end_day`` the end of
    that day."""
    bounds = m.sparkSession.createDataFrame([(start, end)], "s string, e string").select(
        parse_iso_timestamp("s").alias("s"), parse_iso_timestamp("e").alias("e"))
    lo, hi = bounds.select("s").scalar(), bounds.select("e").scalar()
    inside = F.col("timestamp").between(lo, hi)
    if whole_end_day and len(end.strip()) == len("2024-03-01"):
        inside = (F.col("timestamp") >= lo) & (F.to_date("timestamp") <= F.to_date(hi))
    return (m.where((F.col("site_name") == F.lit(site)) & inside)
            .select("obs_seq", *MEASUREMENT_VIEW))
