"""Profiles, audits and time views of the measurement file.

Inputs are the typed measurement table of ``sources.measurements.
load_measurements`` (parsed timestamps, NaN as NULL) unless a function says
it takes the raw file.  Site names are compared exactly: case and trailing
spaces make different names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.noise import covariate_draws
from tidewatch.functions.scoring import (RISK_LEVELS, bloom_label, bloom_probability,
                                         level_table, risk_level)
from tidewatch.functions.text import fixed
from tidewatch.functions.timeparse import micros, present
from tidewatch.operators.ranking import rank_rows
from tidewatch.operators.spatial import OPEN_WATER_NAME

DEFAULT_SEED = 42


def dataset_summary(m: DataFrame) -> DataFrame:
    """One row: rows, distinct (lat, lon) pairs (a NULL is a value of its
    own), named sites other than open water, time extent and chlorophyll
    statistics.  The two distinct counts run as scalar subqueries with their
    own partial aggregation, instead of an Expand that would copy every row
    once per distinct aggregate."""
    cells = m.select("latitude", "longitude").distinct().agg(F.count(F.lit(1))).scalar()
    named = (m.where(F.col("site_name") != F.lit(OPEN_WATER_NAME)).select("site_name").distinct()
             .agg(F.count(F.lit(1))).scalar())
    return m.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.avg("chlorophyll_a").alias("chl_mean"), F.stddev_samp("chlorophyll_a").alias("chl_std"),
        F.min("chlorophyll_a").alias("chl_min"), F.max("chlorophyll_a").alias("chl_max"),
    ).select("record_count", cells.alias("distinct_cells"), named.alias("named_sites"),
             "first_time", "last_time", "chl_mean", "chl_std", "chl_min", "chl_max")


def site_dates(m: DataFrame) -> DataFrame:
    """Per non-null site name: first and last measured date (YYYY-MM-DD),
    NULL when it has no parseable timestamp."""
    agg = (m.where(F.col("site_name").isNotNull()).groupBy("site_name")
           .agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi")))
    return agg.select(
        F.col("site_name").alias("site"),
        F.date_format("_lo", "yyyy-MM-dd").alias("start_date"),
        F.date_format("_hi", "yyyy-MM-dd").alias("end_date"))


def site_coverage(m: DataFrame) -> DataFrame:
    """``site_dates`` with each site's rank in code-point order."""
    return rank_rows(site_dates(m), ["site"], "site_rank").withColumn("site_rank", F.col("site_rank").cast("int"))


def risk_counts(m: DataFrame) -> DataFrame:
    """Rows per level (the four levels, exact names) and the table total."""
    per = (m.where(F.col("risk_level").isin(RISK_LEVELS)).groupBy("risk_level")
           .agg(F.count(F.lit(1)).alias("n")))
    total = m.agg(F.count(F.lit(1))).scalar()
    levels = level_table(m.sparkSession)
    return (F.broadcast(levels).join(per, "risk_level", "left")
            .select("risk_level", "level_ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    total.alias("_total")))


def risk_distribution(m: DataFrame) -> DataFrame:
    """Four rows: n per level, its share of all rows in percent and its rank
    by falling count (ties by level order); empty levels included."""
    c = risk_counts(m)
    return c.select(
        "risk_level", "n",
        F.try_divide(F.lit(100.0) * F.col("n"), F.col("_total")).alias("share_pct"),
        F.row_number().over(Window.orderBy(F.desc("n"), "level_ord")).alias("level_rank"))


def summary_report(m: DataFrame) -> DataFrame:
    """The printed summary as numbered lines: chlorophyll mean, std, min and
    max with two decimals, then one line per level in rank order with its
    count and share."""
    s = dataset_summary(m)
    stats = s.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("line_no"),
                 F.concat(F.lit(f"{label}: "), fixed(col, 2), F.lit(" mg/m3")).alias("line"))
        for i, (label, col) in enumerate(
            [("mean", "chl_mean"), ("std", "chl_std"), ("min", "chl_min"), ("max", "chl_max")],
            start=1)])).alias("l")).select("l.*")
    dist = risk_distribution(m).select(
        (F.col("level_rank") + F.lit(4)).cast("int").alias("line_no"),
        F.concat(F.col("risk_level"), F.lit(": "), F.col("n").cast("string"),
                 F.lit(" observations ("), fixed("share_pct", 1), F.lit("%)")).alias("line"))
    return stats.unionByName(dist)


def measurement_preview(m: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows earliest in the file (a top-k, not a full sort)."""
    return (m.select("obs_seq", "timestamp", "site_name", "chlorophyll_a", "risk_level")
            .orderBy("obs_seq").limit(n))


def latest_site_reading(m: DataFrame) -> DataFrame:
    """Per site name, the row last in file order (greatest obs_seq), fields
    taken together from that one row.  ``max_by`` aggregates partially on
    the map side, so the hot open-water key costs one row per partition."""
    fields = F.struct("obs_seq", "timestamp", "chlorophyll_a", "bloom_probability", "risk_level")
    return (m.where(F.col("site_name").isNotNull()).groupBy("site_name")
            .agg(F.max_by(fields, F.col("obs_seq")).alias("_r"))
            .select("site_name", "_r.*"))


def site_risk_counts(m: DataFrame) -> DataFrame:
    """Rows per stored (site_name, risk_level) pair, NULL a value of its own."""
    return m.groupBy("site_name", "risk_level").agg(F.count(F.lit(1)).alias("n"))


def _dated(m: DataFrame) -> DataFrame:
    return m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())


def daily_site_stats(m: DataFrame) -> DataFrame:
    """Per site and calendar day: rows with chlorophyll, mean, max and
    critical rows."""
    return (_dated(m).where(F.col("chlorophyll_a").isNotNull())
            .groupBy("site_name", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("chlorophyll_a").alias("chl_mean"),
                 F.max("chlorophyll_a").alias("chl_max"),
                 F.count(F.when(F.col("risk_level") == "critical", 1)).alias("critical_rows")))


def bloom_episodes(m: DataFrame) -> DataFrame:
    """Runs of consecutive bloom days per site (gaps and islands).  Rows are
    reduced to one per site and day before the window, so a hot site costs
    at most one row per day in its partition."""
    days = (_dated(m).where(F.col("bloom_label") == 1)
            .groupBy("site_name", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("_rows")))
    w = Window.partitionBy("site_name").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return (days.withColumn("_island", island).groupBy("site_name", "_island")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.sum("_rows").alias("rows"))
            .drop("_island"))


def site_chl_trend(m: DataFrame) -> DataFrame:
    """Seven-day calendar window over each site's daily means, and the change
    from the previous measured day."""
    d = daily_site_stats(m).select("site_name", "day", "chl_mean")
    dn = F.unix_date("day")
    w7 = Window.partitionBy("site_name").orderBy(dn).rangeBetween(-6, 0)
    wp = Window.partitionBy("site_name").orderBy("day")
    return d.select(
        "site_name", "day",
        F.count(F.lit(1)).over(w7).cast("int").alias("days_in_window"),
        F.avg("chl_mean").over(w7).alias("chl_mean_7d"),
        F.lag("day").over(wp).alias("prev_day"),
        (F.col("chl_mean") - F.lag("chl_mean").over(wp)).alias("change"))


def site_coverage_gaps(m: DataFrame) -> DataFrame:
    """Calendar days inside each site's measured span with no row.  Work is
    bounded by sites x days, after reducing rows to distinct site-days."""
    days = _dated(m).select("site_name", F.to_date("timestamp").alias("day")).distinct()
    span = days.groupBy("site_name").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    every = span.select("site_name", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return every.join(days, ["site_name", "day"], "left_anti")


def late_measurement_rows(m: DataFrame, lag_hours: float = 24.0,
                          block_rows: int = 1 << 18) -> DataFrame:
    """Rows whose time is more than ``lag_hours`` before the greatest time of
    any earlier row in file order, with that lag in hours.

    The running maximum over file order is computed in blocks of
    ``block_rows`` consecutive positions: one window per block (bounded
    task size) plus the exclusive prefix maximum of the blocks' maxima, so no
    single task sees the whole file."""
    t = (m.where(F.col("timestamp").isNotNull())
         .select("obs_seq", "timestamp", F.floor(F.col("obs_seq") / F.lit(block_rows)).alias("_blk"),
                 micros("timestamp").alias("_us")))
    within = Window.partitionBy("_blk").orderBy("obs_seq").rowsBetween(Window.unboundedPreceding, -1)
    blocks = t.groupBy("_blk").agg(F.max("_us").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_blk", F.max("_bmax").over(before).alias("_pmax"))
    rows = t.withColumn("_wmax", F.max("_us").over(within)).join(prefix, "_blk", "left")
    prior = F.greatest(F.col("_wmax"), F.col("_pmax"))
    lag_us = prior - F.col("_us")
    return (rows.where(lag_us > F.lit(int(lag_hours * 3_600_000_000)))
            .select("obs_seq", "timestamp", (lag_us / F.lit(3_600_000_000.0)).alias("lag_hours")))


def measurement_dedup(raw: DataFrame, key: str = "obs_seq") -> DataFrame:
    """Groups of raw rows equal in every column but ``key`` (NULL equals
    NULL, NaN equals NaN), with their first and last position and size."""
    others = [c for c in raw.columns if c != key]
    return (raw.groupBy(*others)
            .agg(F.min(key).alias("first_obs_seq"), F.max(key).alias("last_obs_seq"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_obs_seq", "last_obs_seq", "copies"))


def measurement_rule_audit(raw: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows with chlorophyll whose stored probability, level or label
    disagrees with the scoring rule (levels compared exactly)."""
    chl = F.col("chlorophyll_a")
    exp_p = bloom_probability(chl)
    out = raw.where(present(chl)).select(
        "obs_seq", exp_p.alias("expected_probability"),
        risk_level(exp_p).alias("expected_level"), bloom_label(chl).alias("expected_label"),
        "bloom_probability", "risk_level", "bloom_label")
    checks = out.select(
        "obs_seq", "expected_probability", "expected_level", "expected_label",
        F.coalesce(F.abs(F.col("bloom_probability") - F.col("expected_probability")) <= F.lit(tolerance),
                   F.lit(False)).alias("probability_ok"),
        F.coalesce(F.col("risk_level") == F.col("expected_level"), F.lit(False)).alias("level_ok"),
        F.coalesce(F.col("bloom_label") == F.col("expected_label"), F.lit(False)).alias("label_ok"))
    return checks.where(~(F.col("probability_ok") & F.col("level_ok") & F.col("label_ok")))


def fill_covariates(m: DataFrame, seed: int = DEFAULT_SEED, key: str = "obs_seq",
                    columns: dict[str, str] | None = None) -> DataFrame:
    """Keep present covariate values; draw missing ones from their normal by
    (seed, column, key) and flag rows holding any synthetic value.
    ``columns`` maps a covariate's normal name to its column in ``m``."""
    columns = columns or {"sst": "sst", "turbidity": "turbidity", "salinity": "salinity"}
    draws = covariate_draws(seed, key)
    filled, flags = {}, []
    for name, colname in columns.items():
        c = F.col(colname)
        filled[colname] = F.when(present(c), c).otherwise(draws[name])
        flags.append(~present(c))
    flag = flags[0]
    for f in flags[1:]:
        flag = flag | f
    return m.withColumns({**filled, "covariates_synthetic": flag})
