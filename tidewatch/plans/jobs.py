"""Named jobs over a data folder of Parquet tables.

Each job takes a session and the folder holding the monitoring tables
(``monitoring_sites``, ``source_products``, ``chl_tiles``,
``bloom_measurements``, ``hab_incidents``, ``risk_requests``,
``model_replies``) and returns its result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import (approx, context, curation, graph, grid, incidents, measurements, ml,
                                 outbreaks, overview, replies, requests, risk_map, spatial)
from tidewatch.operators import explain
from tidewatch.plans import build
from tidewatch.session import scratch_path, stored
from tidewatch.sources.grid import grid_flatten as _grid_flatten
from tidewatch.sources.grid import grid_positions
from tidewatch.sources.incidents import load_incidents as _load_incidents
from tidewatch.sources.measurements import load_measurements as _load_measurements
from tidewatch.sources.tables import read_table

# Session setting that names the language model request bodies are meant for.
MODEL_SETTING = "spark.tidewatch.model"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _m(spark, data_dir):
    return _load_measurements(_t(spark, data_dir, "bloom_measurements"))


def _inc(spark, data_dir):
    return _t(spark, data_dir, "hab_incidents")


def _typed(spark, data_dir):
    return _load_incidents(_inc(spark, data_dir))


# --- grid -----------------------------------------------------------------

def build_measurements(spark, data_dir):
    """Scored measurement table from the delivered tiles: one row per in-box, in-period chlorophyll cell of the preferred product."""
    return build.build_measurements(_t(spark, data_dir, "chl_tiles"),
                                    _t(spark, data_dir, "source_products"),
                                    _t(spark, data_dir, "monitoring_sites"))


def grid_flatten(spark, data_dir):
    """Every cell of every delivered tile, missing cells included, with its file position."""
    return _grid_flatten(_t(spark, data_dir, "chl_tiles"))


def resolve_variable(spark, data_dir):
    """Per product, the variable that holds chlorophyll (first of CHL, chl, chlor_a delivered)."""
    return grid.resolve_variable(_t(spark, data_dir, "chl_tiles"))


def source_fallback(spark, data_dir):
    """The most preferred product with chlorophyll in the study box and period, with its cell count."""
    return grid.source_fallback(_t(spark, data_dir, "chl_tiles"),
                                _t(spark, data_dir, "source_products"))


def grid_subset(spark, data_dir):
    """Chlorophyll cells of all products cut to the study box and trailing period, missing values kept."""
    return grid.grid_subset(_t(spark, data_dir, "chl_tiles"))


def grid_profile(spark, data_dir):
    """Per product and variable: dimension sizes, cells and missing cells of the delivered grid."""
    return grid.grid_profile(_t(spark, data_dir, "chl_tiles"))


def nearest_site(spark, data_dir):
    """Per grid position: nearest monitoring site within 0.5 degrees (else open water) and the distance."""
    return spatial.nearest_site_positions(grid_positions(_t(spark, data_dir, "chl_tiles")), _t(spark, data_dir, "monitoring_sites"))


def score_cells(spark, data_dir):
    """Bloom probability, risk level and label for every chlorophyll cell; missing stays missing."""
    return build.score_cells(_t(spark, data_dir, "chl_tiles"))


def product_daily_coverage(spark, data_dir):
    """Per product and time step: in-box cells delivered, cells with a value, valid fraction."""
    return grid.product_daily_coverage(_t(spark, data_dir, "chl_tiles"))


def tile_deliveries(spark, data_dir):
    """Per product and day: tiles, deliveries, repeated deliveries and late tiles."""
    return grid.tile_deliveries(_t(spark, data_dir, "chl_tiles"))


def overlapping_sites(spark, data_dir):
    """Pairs of sites whose 0.5-degree catchments overlap, with their distance."""
    return spatial.overlapping_sites(_t(spark, data_dir, "monitoring_sites"))


def cell_climatology(spark, data_dir):
    """Per grid position: valid days, mean, deviation and maximum of daily chlorophyll."""
    return grid.cell_climatology(_t(spark, data_dir, "chl_tiles"))


def chl_anomaly(spark, data_dir):
    """Each daily cell against its position's mean and deviation (anomaly and z-score)."""
    return grid.chl_anomaly(_t(spark, data_dir, "chl_tiles"))


def monthly_daily_agreement(spark, data_dir):
    """Each monthly-product cell against the mean of the daily product in the same cell and month."""
    return grid.monthly_daily_agreement(_t(spark, data_dir, "chl_tiles"),
                                        _t(spark, data_dir, "source_products"))


def monthly_product_bias(spark, data_dir):
    """Per monthly product and month: agreement with the daily record, each cell trusted by its stated uncertainty."""
    return grid.monthly_product_bias(_t(spark, data_dir, "chl_tiles"), _t(spark, data_dir, "source_products"),
                                     _t(spark, data_dir, "monthly_uncertainty_tiles"))


def cloud_gap_fill(spark, data_dir):
    """The daily chlorophyll grid with cloud gaps filled from the nearest clear days before and after."""
    return grid.cloud_gap_fill(_t(spark, data_dir, "chl_tiles"))


def complete_risk_map(spark, data_dir):
    """The daily risk map with holes closed: observed values first, then interpolated, then monthly ones, each cell scored."""
    return risk_map.complete_risk_map(_t(spark, data_dir, "chl_tiles"), _t(spark, data_dir, "source_products"),
                                      _t(spark, data_dir, "monitoring_sites"))


# --- measurement file -----------------------------------------------------

def measurement_refresh(spark, data_dir):
    """The measurement file brought up to date from newly delivered tiles: a new version of the published table."""
    new = build_measurements(spark, data_dir)
    return build.refresh_measurement_table(scratch_path(spark, "measurement-table"), new, first=_m(spark, data_dir))


def curate_measurements(spark, data_dir):
    """The measurement file repaired: names restored, scores recomputed, repeats merged, unusable rows set aside."""
    return curation.curate_measurements(_t(spark, data_dir, "bloom_measurements"), _t(spark, data_dir, "monitoring_sites"),
                                        scratch_path(spark, "curated")).clean


def satellite_buoy_matchup(spark, data_dir):
    """Each buoy observation against the satellite cells around it on the same day."""
    return curation.satellite_buoy_matchup(_t(spark, data_dir, "bloom_measurements"))


def load_measurements(spark, data_dir):
    """The measurement file in typed form: strict timestamps, NaN as missing, sst renamed."""
    return _m(spark, data_dir)


def dataset_summary(spark, data_dir):
    """One-row profile of the measurement file: rows, cells, named sites, time extent, chlorophyll statistics."""
    return measurements.dataset_summary(_m(spark, data_dir))


def site_coverage(spark, data_dir):
    """Per site name: first and last measured date and its rank, for site discovery."""
    return measurements.site_coverage(_m(spark, data_dir))


def measurement_rule_audit(spark, data_dir):
    """Rows whose stored probability, level or label disagrees with the scoring rule."""
    return measurements.measurement_rule_audit(_t(spark, data_dir, "bloom_measurements"))


def measurement_dedup(spark, data_dir):
    """Groups of measurement rows repeated in every column but their file position."""
    return measurements.measurement_dedup(_t(spark, data_dir, "bloom_measurements"))


def risk_distribution(spark, data_dir):
    """Rows, share and rank per risk level, empty levels included."""
    return measurements.risk_distribution(_m(spark, data_dir))


def latest_site_reading(spark, data_dir):
    """Per site name, its last row in file order."""
    return measurements.latest_site_reading(_m(spark, data_dir))


def measurement_preview(spark, data_dir):
    """The first ten rows of the measurement file."""
    return measurements.measurement_preview(_m(spark, data_dir))


def site_risk_counts(spark, data_dir):
    """Rows per stored site name and risk level."""
    return measurements.site_risk_counts(_m(spark, data_dir))


def daily_site_stats(spark, data_dir):
    """Per site and day: rows, mean and maximum chlorophyll, critical rows."""
    return measurements.daily_site_stats(_m(spark, data_dir))


def bloom_episodes(spark, data_dir):
    """Runs of consecutive bloom days per site."""
    return measurements.bloom_episodes(_m(spark, data_dir))


def fill_covariates(spark, data_dir):
    """Temperature, turbidity and salinity with missing values drawn repeatably, flagged."""
    raw = _t(spark, data_dir, "bloom_measurements")
    return measurements.fill_covariates(raw).select(
        "obs_seq", "sst", "turbidity", "salinity", "covariates_synthetic")


def late_measurement_rows(spark, data_dir):
    """Rows appended out of time order, with how far behind the file they are."""
    return measurements.late_measurement_rows(_m(spark, data_dir))


def summary_report(spark, data_dir):
    """The printed risk summary as numbered text lines."""
    return measurements.summary_report(_m(spark, data_dir))


def site_chl_trend(spark, data_dir):
    """Seven-day moving mean of daily chlorophyll per site, with the change from the previous day."""
    return measurements.site_chl_trend(_m(spark, data_dir))


def site_coverage_gaps(spark, data_dir):
    """Days inside each site's measured span with no observation."""
    return measurements.site_coverage_gaps(_m(spark, data_dir))


# --- incidents ------------------------------------------------------------

def load_incidents(spark, data_dir):
    """The incident export in typed form: text intact, report dates parsed."""
    return _typed(spark, data_dir)


def distinct_locations(spark, data_dir):
    """Distinct incident location texts with their report counts."""
    return incidents.distinct_locations(_inc(spark, data_dir))


def name_similarity(spark, data_dir):
    """Site and location-text pairs whose gestalt similarity reaches 0.6."""
    return incidents.name_similarity(_t(spark, data_dir, "monitoring_sites"), _inc(spark, data_dir))


def fuzzy_location_match(spark, data_dir):
    """Per site: best-matching location text, its score and the incidents filed under it."""
    return incidents.fuzzy_location_match(_t(spark, data_dir, "monitoring_sites"),
                                          _inc(spark, data_dir))


def incident_date_quality(spark, data_dir):
    """Report dates counted by the form they were written in."""
    return incidents.incident_date_quality(_inc(spark, data_dir))


def incident_dedup(spark, data_dir):
    """Incident reports filed more than once under different ids."""
    return incidents.incident_dedup(_inc(spark, data_dir))


def incident_yearly_counts(spark, data_dir):
    """Per site and year: incidents under the site's matched location text."""
    return incidents.incident_yearly_counts(_t(spark, data_dir, "monitoring_sites"),
                                            _inc(spark, data_dir), _typed(spark, data_dir))


def top_incident_locations(spark, data_dir):
    """The twenty location texts with the most reports."""
    return incidents.top_incident_locations(_inc(spark, data_dir))


def bloom_warning_skill(spark, data_dir):
    """Per matched site, how well bloom days warned of incidents in the week that followed."""
    return incidents.bloom_warning_skill(_t(spark, data_dir, "monitoring_sites"), _inc(spark, data_dir),
                                         _typed(spark, data_dir), _m(spark, data_dir))


def site_incident_summary(spark, data_dir):
    """Per matched site: reports, dated reports, first and last report and syndromes."""
    return incidents.site_incident_summary(_t(spark, data_dir, "monitoring_sites"),
                                           _inc(spark, data_dir), _typed(spark, data_dir))


def incident_monthly_syndromes(spark, data_dir):
    """Reports and distinct locations per month and syndrome."""
    return incidents.incident_monthly_syndromes(_typed(spark, data_dir))


def incident_site_links(spark, data_dir):
    """Every incident report with the monitoring site its location text means, in any spelling."""
    return outbreaks.incident_site_links(_inc(spark, data_dir), _t(spark, data_dir, "monitoring_sites"))


def outbreak_history(spark, data_dir):
    """Outbreaks per monitoring site: reports in any spelling that follow each other within a week."""
    return outbreaks.outbreak_history(_inc(spark, data_dir), _t(spark, data_dir, "monitoring_sites"))


# --- requests -------------------------------------------------------------

def _req(spark, data_dir):
    return _t(spark, data_dir, "risk_requests")


def validate_requests(spark, data_dir):
    """Per request: missing fields, parsed bounds, unparseable or reversed bounds."""
    return requests.validate_requests(_req(spark, data_dir))


def default_request_range(spark, data_dir):
    """Requests without a period get their site's measured coverage."""
    return requests.default_request_range(_req(spark, data_dir), _m(spark, data_dir))


def repair_request_range(spark, data_dir):
    """Request periods clamped into their site's coverage, crossed bounds fixed."""
    return requests.repair_request_range(_req(spark, data_dir), _m(spark, data_dir))


def repaired_request_readings(spark, data_dir):
    """Every request for a measured site with its period repaired, the rows in it and the last reading."""
    return requests.repaired_request_readings(_req(spark, data_dir), _m(spark, data_dir))


def request_measurements(spark, data_dir):
    """All measurement rows of each valid request's exact site and period."""
    return requests.request_measurements(_req(spark, data_dir), _m(spark, data_dir))


def request_incident_counts(spark, data_dir):
    """Per request: best fuzzy location for its site and incidents there in the period."""
    return requests.request_incident_counts(_req(spark, data_dir), _inc(spark, data_dir),
                                            _typed(spark, data_dir))


def risk_context(spark, data_dir):
    """One context row per request with a status: latest reading, incident count and question."""
    return context.risk_context(_req(spark, data_dir), _m(spark, data_dir), _inc(spark, data_dir),
                                _typed(spark, data_dir))


def request_newest_reading(spark, data_dir):
    """Per answerable request, the newest reading at its site in the period."""
    return requests.request_newest_reading(_req(spark, data_dir), _m(spark, data_dir))


def site_period_averages(spark, data_dir):
    """Per answerable request, averages over all its site-period measurements."""
    return requests.site_period_averages(_req(spark, data_dir), _m(spark, data_dir))


def request_site_resolution(spark, data_dir):
    """Why requests find no measurements: site known exactly, loosely or not at all."""
    return requests.request_site_resolution(_req(spark, data_dir), _m(spark, data_dir))


def request_daily_volume(spark, data_dir):
    """Requests per day and how many fail each check."""
    return requests.request_daily_volume(_req(spark, data_dir))


# --- explanation and the reply log -----------------------------------------

def render_prompts(spark, data_dir):
    """The explanation prompt of every request whose context is ok."""
    return explain.render_prompts(risk_context(spark, data_dir))


def model_request_payloads(spark, data_dir, model: str | None = None):
    """The JSON request body per ok request, for the language model that the caller or spark.tidewatch.model names."""
    return explain.model_request_payloads(render_prompts(spark, data_dir), model or spark.conf.get(MODEL_SETTING))


def model_answers(spark, data_dir):
    """Final answer per request from the reply log, tolerating retries, errors and repeats."""
    return replies.model_answers(_t(spark, data_dir, "model_replies"))


def reply_status_daily(spark, data_dir):
    """Model call health per day and status: replies, requests, successes after retry."""
    return replies.reply_status_daily(_t(spark, data_dir, "model_replies"))


def resume_model_requests(spark, data_dir):
    """Requests that still need a model call after a stop."""
    return replies.resume_model_requests(risk_context(spark, data_dir),
                                         _t(spark, data_dir, "model_replies"))


def answer_report(spark, data_dir):
    """Final outcome per request: why it was not answered, or the logged answer."""
    return replies.answer_report(risk_context(spark, data_dir), _t(spark, data_dir, "model_replies"))


def shared_model_answers(spark, data_dir):
    """Per ok request the logged answer to an identical prompt, and which requests still need a model call."""
    return replies.shared_model_answers(risk_context(spark, data_dir), _t(spark, data_dir, "model_replies"))


# --- groups, sketches and models -------------------------------------------

def bloom_patches(spark, data_dir):
    """Connected areas of adjacent bloom-level cells on the same day, with size and peak."""
    return graph.bloom_patches(grid.daily_cells(_t(spark, data_dir, "chl_tiles")))


def bloom_tracks(spark, data_dir):
    """Blooms followed from day to day: span, patches, size and peak of each event."""
    return graph.bloom_tracks(grid.daily_cells(_t(spark, data_dir, "chl_tiles")))


def bloom_landfalls(spark, data_dir):
    """The monitoring sites each bloom reached: when, how strongly and how long after it was first seen."""
    return graph.bloom_landfalls(grid.daily_cells(_t(spark, data_dir, "chl_tiles")), _t(spark, data_dir, "monitoring_sites"))


def incident_location_groups(spark, data_dir):
    """Spelling variants of incident locations grouped by transitive similarity."""
    return graph.incident_location_groups(_inc(spark, data_dir))


def approx_top_locations(spark, data_dir):
    """Approximate heavy-hitter location texts with over-estimated counts."""
    return approx.approx_top_locations(_inc(spark, data_dir))


def approx_site_quantiles(spark, data_dir):
    """Approximate chlorophyll median, 90th and 99th percentiles per site."""
    return approx.approx_site_quantiles(_m(spark, data_dir))


def approx_daily_cells(spark, data_dir):
    """Approximate distinct grid positions observed per day."""
    return approx.approx_daily_cells(_m(spark, data_dir))


def period_cell_counts(spark, data_dir):
    """Per request, about how many grid positions were observed at its site in its period, from stored daily summaries."""
    summaries = stored(approx.daily_cell_summaries(_m(spark, data_dir)), "cell-summaries")
    return approx.period_cell_counts(_req(spark, data_dir), summaries)


def bloom_label_classifier(spark, data_dir):
    """Bloom-label predictions for later rows from covariates, position and season."""
    return ml.bloom_label_classifier(_m(spark, data_dir))


def next_day_bloom_forecast(spark, data_dir):
    """Per site and day, the chance of bloom-labelled observations the next day."""
    return ml.next_day_bloom_forecast(_m(spark, data_dir), _t(spark, data_dir, "monitoring_sites"))


# --- dashboard views -------------------------------------------------------

def request_answer_latency(spark, data_dir):
    """Per request with model log rows: attempts and time from arrival to answer."""
    return overview.request_answer_latency(_req(spark, data_dir), _t(spark, data_dir, "model_replies"))


def coast_daily_risk(spark, data_dir):
    """Per coast and day: rows, critical rows, mean chlorophyll and sites observed."""
    return overview.coast_daily_risk(_m(spark, data_dir), _t(spark, data_dir, "monitoring_sites"))


def site_risk_overview(spark, data_dir):
    """One dashboard row per catalog site: coverage, critical days, episodes, latest level, incidents."""
    return overview.site_risk_overview(_m(spark, data_dir), _t(spark, data_dir, "monitoring_sites"),
                                       _inc(spark, data_dir))


def critical_to_report_lag(spark, data_dir):
    """Per site: first critical day, next incident report at its matched location, and the lag."""
    return overview.critical_to_report_lag(_m(spark, data_dir), _t(spark, data_dir, "monitoring_sites"),
                                           _inc(spark, data_dir), _typed(spark, data_dir))
