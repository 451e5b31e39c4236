"""Per-site incident histories against plain Python over the export."""

import datetime as dt
import os

import pyarrow.parquet as pq

from tests.test_fuzzy import parse_report
from tidewatch.plans import jobs
from tidewatch.sources.measurements import load_measurements


def test_yearly_counts_and_summary(spark, data_root):
    d = os.path.join(data_root, "odd")
    inc = pq.read_table(os.path.join(d, "hab_incidents.parquet")).to_pylist()
    match = {r["site_name"]: r["matched_location"] for r in jobs.fuzzy_location_match(spark, d).collect()
             if r["matched_location"] is not None}
    want_years, want_summary = {}, {}
    for site, loc in match.items():
        mine = [i for i in inc if i["locationText"] == loc]
        dates = [p for i in mine if (p := parse_report(i["initialDate"])) is not None]
        for p in dates:
            want_years[(site, p.year)] = want_years.get((site, p.year), 0) + 1
        want_summary[site] = (loc, len(mine), len(dates), min(dates) if dates else None,
                              max(dates) if dates else None,
                              sorted({i["syndrome"] for i in mine if i["syndrome"] is not None}))
    got_years = {(r[0], r[1]): r[2] for r in jobs.incident_yearly_counts(spark, d).collect()}
    assert got_years == want_years
    got_summary = {r[0]: (r[1], r[2], r[3], r[4], r[5], list(r[6]))
                   for r in jobs.site_incident_summary(spark, d).collect()}
    assert got_summary == want_summary


def test_warning_skill(spark, data_root):
    d = os.path.join(data_root, "odd")
    inc = pq.read_table(os.path.join(d, "hab_incidents.parquet")).to_pylist()
    match = {r["site_name"]: r["matched_location"] for r in jobs.fuzzy_location_match(spark, d).collect()}
    observed = {}
    for r in load_measurements(spark.read.parquet(f"{d}/bloom_measurements.parquet")).collect():
        if match.get(r["site_name"]) is not None and r["timestamp"] is not None:
            days = observed.setdefault(r["site_name"], {})
            day = r["timestamp"].date()
            days[day] = days.get(day, False) or r["bloom_label"] == 1
    want = {}
    for site, days in observed.items():
        reports = {p.date() for i in inc if i["locationText"] == match[site] and (p := parse_report(i["initialDate"])) is not None}
        pairs = [(warned, any(day + dt.timedelta(k) in reports for k in range(7))) for day, warned in days.items()]
        want[site] = tuple(pairs.count(p) for p in ((True, True), (True, False), (False, True), (False, False)))
    assert {r[0]: tuple(r)[1:] for r in jobs.bloom_warning_skill(spark, d).collect()} == want and want
