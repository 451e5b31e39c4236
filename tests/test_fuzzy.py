"""Fuzzy matching jobs against brute force over every pair."""

import datetime as dt
import os
from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest

from tidewatch.plans import jobs

CUTOFF = 0.6


def score(a, b):
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def site_list(data_dir):
    return sorted({r["site_name"] for r in table(data_dir, "monitoring_sites")} | {"Open Water"})


def best(site, locations):
    scored = [(score(loc, site), loc) for loc in locations]
    scored = [x for x in scored if x[0] >= CUTOFF]
    return max(scored) if scored else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_similarity_and_best_match(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    inc = table(d, "hab_incidents")
    locs = sorted({r["locationText"] for r in inc if r["locationText"] is not None})
    sites = site_list(d)
    want = {(s, loc): score(loc, s) for s in sites for loc in locs if score(loc, s) >= CUTOFF}
    got = {(r[0], r[1]): r[2] for r in jobs.name_similarity(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)

    counts = {}
    for r in inc:
        counts[r["locationText"]] = counts.get(r["locationText"], 0) + 1
    match = {r[0]: (r[1], r[2], r[3]) for r in jobs.fuzzy_location_match(spark, d).collect()}
    assert set(match) == set(sites)
    for s in sites:
        b = best(s, locs)
        if b is None:
            assert match[s] == (None, None, 0)
        else:
            assert match[s][0] == b[1] and abs(match[s][1] - b[0]) < 1e-12
            assert match[s][2] == counts[b[1]]


def parse_iso(t):
    if t is None:
        return None
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            if len(t) == (10 if fmt == "%Y-%m-%d" else 19):
                return dt.datetime.strptime(t, fmt)
        except ValueError:
            return None
    return None


def parse_report(t):
    if t is None:
        return None
    t = t.strip()
    for fmt, n in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19), ("%d/%m/%Y", 10), ("%Y", 4)):
        if len(t) == n and all(c.isdigit() or c in "-: /" for c in t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_incident_counts_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    inc = table(d, "hab_incidents")
    locs = sorted({r["locationText"] for r in inc if r["locationText"] is not None})
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.request_incident_counts(spark, d).collect()}
    reqs = table(d, "risk_requests")
    assert set(got) == {r["request_id"] for r in reqs}
    for r in reqs:
        site = r["site"]
        b = best(site, locs) if site else None
        s, e = parse_iso(r["start_date"]), parse_iso(r["end_date"])
        if s is None or e is None:
            n = None
        elif b is None:
            n = 0
        else:
            n = sum(1 for i in inc if i["locationText"] == b[1]
                    and (p := parse_report(i["initialDate"])) is not None and s <= p <= e)
        assert got[r["request_id"]][0] == (b[1] if b else None)
        assert got[r["request_id"]][2] == n, r
