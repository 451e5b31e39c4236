"""Nearest-site assignment against a brute-force search."""

import math

from tidewatch.operators.spatial import (OPEN_WATER_ID, assign_nearest_site,
                                         nearest_site_positions, overlapping_sites)

SITES = [(1, "S001", "A", 53.0, -9.0, ), (2, "S002", "B", 53.0, -8.0),
         (3, "S003", "C", 53.5, -8.5), (4, "S004", "D", 53.5, -8.5)]  # C and D share a position


def brute(lat, lon, sites, radius=0.5):
    if lat is None or lon is None:
        return OPEN_WATER_ID, None
    best = min(sites, key=lambda s: (math.sqrt((lat - s[3]) ** 2 + (lon - s[4]) ** 2), s[0]))
    d = math.sqrt((lat - best[3]) ** 2 + (lon - best[4]) ** 2)
    return (best[1] if d < radius else OPEN_WATER_ID), d


def test_assign_matches_brute_force(spark):
    sites = spark.createDataFrame(SITES, "site_ord int, site_id string, site_name string, "
                                         "site_lat double, site_lon double")
    pts = [(53.0, -8.5), (53.5, -8.5), (53.0, -9.5), (53.0, -8.49), (52.0, -9.0),
           (None, -9.0), (53.25, -8.75), (53.0, -10.0)]
    grid = [(50.5 + i * 0.07, -11.0 + j * 0.09) for i in range(70) for j in range(70)]
    rows = [(k, a, b) for k, (a, b) in enumerate(pts + grid)]
    df = spark.createDataFrame(rows, "k int, latitude double, longitude double")
    got = {r["k"]: r["site_id"] for r in assign_nearest_site(df, sites).collect()}
    assert len(got) == len(rows)
    for k, a, b in rows:
        assert got[k] == brute(a, b, SITES)[0], (a, b)
    assert got[0] == OPEN_WATER_ID   # exactly 0.5 from both: the radius is strict
    assert got[1] == "S003"          # shared position: lower site_ord wins


def test_positions_and_overlaps(spark):
    sites = spark.createDataFrame(SITES, "site_ord int, site_id string, site_name string, "
                                         "site_lat double, site_lon double")
    cells = spark.createDataFrame([(53.1, -8.9), (53.1, -8.9), (40.0, 0.0)], "latitude double, longitude double")
    got = {(r[0], r[1]): (r[2], r[4]) for r in nearest_site_positions(cells, sites).collect()}
    assert len(got) == 2
    assert got[(53.1, -8.9)][0] == "S001"
    assert math.isclose(got[(40.0, 0.0)][1], brute(40.0, 0.0, SITES)[1])
    pairs = {(r[0], r[1]) for r in overlapping_sites(sites).collect()}
    want = {(a[1], b[1]) for a in SITES for b in SITES
            if a[0] < b[0] and math.dist(a[3:], b[3:]) < 1.0}
    assert pairs == want


def test_positions_exact_over_wide_grid(spark):
    import random
    rng = random.Random(7)
    sites = [(i + 1, f"S{i + 1:03d}", f"N{i + 1}", round(rng.uniform(51, 55.5), 2), round(rng.uniform(-11, -5.5), 2))
             for i in range(60)]
    sites.append((61, "S061", "N61", sites[3][3], sites[3][4]))  # shares a position with S004
    sdf = spark.createDataFrame(sites, "site_ord int, site_id string, site_name string, "
                                       "site_lat double, site_lon double")
    pts = [(40.0 + i * 0.37, -20.0 + j * 0.41) for i in range(70) for j in range(60)]
    pts += [(s[3] + 0.25, s[4]) for s in sites[:10]] + [(s[3], s[4] - 0.5) for s in sites[10:20]]
    cells = spark.createDataFrame(pts, "latitude double, longitude double")
    got = {(r[0], r[1]): (r[2], r[4]) for r in nearest_site_positions(cells, sdf).collect()}
    assert len(got) == len(set(pts))
    for p in set(pts):
        sid, d = brute(p[0], p[1], sites)
        assert got[p][0] == sid, p
        assert math.isclose(got[p][1], d, rel_tol=0, abs_tol=1e-12), p
