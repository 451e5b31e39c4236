"""Reports linked to sites, and outbreaks, against plain Python over all pairs."""

import os
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest

from tidewatch.operators.outbreaks import incident_site_links
from tidewatch.plans import jobs


def plain(text):
    return re.sub(r"[ \t\r\n]+", " ", (text or "").lower()).strip(" ")


def meant_site(text, sites):
    text = plain(text)
    named = [(len(n), -o, s) for o, s, n in sites if n and n in text]
    if named or not text:
        return (max(named)[2], 1.0) if named else (None, None)
    score, _, site = max((SequenceMatcher(None, text, n, autojunk=False).ratio(), -o, s) for o, s, n in sites)
    return (site, score) if score >= 0.6 else (None, None)


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def brute_links(spark, data):
    sites = [(r["site_ord"], r["site_id"], plain(r["site_name"])) for r in spark.read.parquet(f"{data}/monitoring_sites.parquet").collect()]
    texts = {r["incident_id"]: r["locationText"] for r in spark.read.parquet(f"{data}/hab_incidents.parquet").collect()}
    known = {t: meant_site(t, sites) for t in set(texts.values())}
    return {k: known[t] for k, t in texts.items()}


def test_links_and_outbreaks(spark, data):
    links = brute_links(spark, data)
    got = jobs.incident_site_links(spark, data).collect()
    assert {r["incident_id"]: (r["site_id"], r["score"]) for r in got} == links and len(got) == len(links)
    assert any(score == 1 for _, score in links.values()) and any(score and score < 1 for _, score in links.values())

    day = {r["incident_id"]: r["initial_date"] for r in jobs.load_incidents(spark, data).collect()}
    reports, seen = defaultdict(list), set()
    for r in sorted(spark.read.parquet(f"{data}/hab_incidents.parquet").collect(), key=lambda r: r["incident_id"]):
        copy = tuple(v for c, v in r.asDict().items() if c != "incident_id")
        site, when = links[r["incident_id"]][0], day[r["incident_id"]]
        if copy not in seen and site and when and not re.fullmatch(r"\s*\d{4}\s*", r["initialDate"]):
            reports[site].append((when.date(), r["syndrome"], r["cells_per_litre"]))
        seen.add(copy)
    want = []
    for site, rows in reports.items():
        outbreak = []
        for row in sorted(rows, key=lambda r: r[0]) + [None]:
            if outbreak and (row is None or (row[0] - outbreak[-1][0]).days > 7):
                want.append((site, outbreak[0][0], outbreak[-1][0], len(outbreak), sorted({s for _, s, _ in outbreak if s is not None}),
                             max((c for *_, c in outbreak if c is not None), default=None)))
                outbreak = []
            outbreak.append(row)
    got = [tuple(r) for r in jobs.outbreak_history(spark, data).collect()]
    order = lambda r: r[:2]
    assert sorted(got, key=order) == sorted(want, key=order) and max(r[3] for r in want) > 1


def test_unusual_locations(spark):
    # made-up names and reports
    sites = spark.createDataFrame([(2, "B", "Bay"), (1, "A", "Ox"), (3, "C", "Upper  Bay"), (4, "D", "upper bay")], "site_ord int, site_id string, site_name string")
    texts = ["the UPPER\n bay, north", "ox", "Bey", " \t", None, "zzzz", "bay of ox"]
    found = incident_site_links(spark.createDataFrame(list(enumerate(texts)), "incident_id long, locationText string"), sites)
    assert {r[0]: r[1] for r in found.collect()} == {0: "C", 1: "A", 2: "B", 3: None, 4: None, 5: None, 6: "B"}
    assert incident_site_links(spark.createDataFrame([], "incident_id long, locationText string"), sites).count() == 0
