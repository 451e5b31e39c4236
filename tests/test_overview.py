"""The per-site overview agrees with the jobs it is built from."""

import os

from tidewatch.plans import jobs


def test_site_risk_overview_consistent(spark, data_root):
    d = os.path.join(data_root, "odd")
    ov = {r["site_name"]: r for r in jobs.site_risk_overview(spark, d).collect()}
    sites = {r["site_name"] for r in spark.read.parquet(f"{d}/monitoring_sites.parquet").collect()}
    assert set(ov) == sites
    match = {r["site_name"]: r for r in jobs.fuzzy_location_match(spark, d).collect()}
    latest = {r["site_name"]: r["risk_level"] for r in jobs.latest_site_reading(spark, d).collect()}
    counts = {}
    for r in jobs.site_risk_counts(spark, d).collect():
        counts[r["site_name"]] = counts.get(r["site_name"], 0) + r["n"]
    episodes = {}
    for r in jobs.bloom_episodes(spark, d).collect():
        episodes[r["site_name"]] = episodes.get(r["site_name"], 0) + 1
    for name, r in ov.items():
        assert r["matched_location"] == match[name]["matched_location"]
        assert r["incident_count"] == match[name]["incident_count"]
        assert r["latest_level"] == latest.get(name)
        assert r["rows"] == counts.get(name, 0)
        assert r["episodes"] == episodes.get(name, 0)


def test_critical_to_report_lag(spark, data_root):
    import pyarrow.parquet as pq

    from tests.test_fuzzy import parse_iso, parse_report
    d = os.path.join(data_root, "odd")
    meas = pq.read_table(f"{d}/bloom_measurements.parquet").to_pylist()
    inc = pq.read_table(f"{d}/hab_incidents.parquet").to_pylist()
    match = {r["site_name"]: r["matched_location"] for r in jobs.fuzzy_location_match(spark, d).collect()
             if r["matched_location"] is not None}
    want = {}
    for site, loc in match.items():
        days = [t.date() for r in meas if r["site_name"] == site and r["risk_level"] == "critical"
                and (t := parse_iso(r["timestamp"])) is not None]
        if not days:
            continue
        first = min(days)
        later = [p.date() for i in inc if i["locationText"] == loc
                 and (p := parse_report(i["initialDate"])) is not None and p.date() >= first]
        nxt = min(later) if later else None
        want[site] = (loc, first, nxt, (nxt - first).days if nxt else None)
    got = {r[0]: tuple(r[1:]) for r in jobs.critical_to_report_lag(spark, d).collect()}
    assert got == want and want
