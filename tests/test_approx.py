"""Approximate jobs stay within their stated bounds of the exact answers."""

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import pytest

from tidewatch.operators import approx
from tidewatch.plans import jobs


def test_top_locations_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        exact = dict(duckdb.sql(f"SELECT locationText, count(*) FROM '{d}/hab_incidents.parquet' "
                                "WHERE locationText IS NOT NULL GROUP BY 1").fetchall())
        n = sum(exact.values())
        got = {r[0]: r[1] for r in jobs.approx_top_locations(spark, d).collect()}
        for text, c in exact.items():
            if c >= 0.01 * n:
                assert text in got
            if c < 0.005 * n:
                assert text not in got
        for text, est in got.items():
            assert exact[text] <= est <= exact[text] + 0.005 * n


def test_top_locations_many_partitions(spark, data_root):
    from tidewatch.operators.approx import approx_top_locations
    d = os.path.join(data_root, "sf0.1")
    inc = spark.read.parquet(f"{d}/hab_incidents.parquet").repartition(16)
    exact = dict(duckdb.sql(f"SELECT locationText, count(*) FROM '{d}/hab_incidents.parquet' "
                            "WHERE locationText IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx_top_locations(inc).collect()}
    assert got == {t: c for t, c in exact.items() if c >= 0.01 * n}


def test_top_locations_among_many_rare_ones(spark):
    from tidewatch.operators.approx import approx_top_locations
    rows = [("Bay",)] * 100 + [(f"Pier {k}",) for k in range(5000)] + [(None,)] * 9000
    found = approx_top_locations(spark.createDataFrame(rows, "locationText string").repartitionByRange(4, "locationText"))
    assert [tuple(r) for r in found.collect()] == [("Bay", 100)]


def test_site_quantiles_rank_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = duckdb.sql(f"SELECT site_name, chlorophyll_a FROM '{d}/bloom_measurements.parquet' "
                      "WHERE site_name IS NOT NULL AND chlorophyll_a IS NOT NULL AND NOT isnan(chlorophyll_a)").fetchall()
    vals = {}
    for s, v in rows:
        vals.setdefault(s, []).append(v)
    got = {r[0]: r for r in jobs.approx_site_quantiles(spark, d).collect()}
    assert set(got) == set(vals)
    for s, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[s]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[s][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_daily_cells_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = dict(duckdb.sql(
        f"""SELECT CAST(try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) d,
                   count(DISTINCT (latitude, longitude))
            FROM '{d}/bloom_measurements.parquet'
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL
              AND regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:[0-5]\\d)?')
              AND try_strptime("timestamp", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL
            GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_daily_cells(spark, d).collect()}
    assert set(got) == set(exact)
    for day, c in exact.items():
        assert abs(got[day] - c) <= (2 if c < 40 else 0.05 * c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_cell_counts(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    places = defaultdict(list)
    for r in jobs.load_measurements(spark, data).where("timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").collect():
        places[r["site_name"]].append((r["timestamp"].date(), (r["latitude"], r["longitude"])))
    sites = {r["request_id"]: r["site"] for r in spark.read.parquet(f"{data}/risk_requests.parquet").collect()}
    want = {r["request_id"]: len({at for day, at in places.get(sites[r["request_id"]], []) if r["start_ts"].date() <= day <= r["end_ts"].date()})
            for r in jobs.validate_requests(spark, data).collect() if sites[r["request_id"]] and r["start_ts"] and r["end_ts"]}
    got = {r["request_id"]: r["est_cells"] for r in jobs.period_cell_counts(spark, data).collect()}
    assert got.keys() == want.keys() and 0 in want.values() and max(want.values()) > 40
    for key, n in want.items():
        assert abs(got[key] - n) <= (0 if n == 0 else 2 if n < 40 else 0.05 * n)


def test_any_period_merges_two_runs_of_days(spark):
    # made-up days of one site, some without observations
    days = [0, 1, 2, 4, 5, 9, 10, 11, 12, 20, 21]
    start, seen = dt.date(2024, 3, 1), {d: {(d % 4, k) for k in range(d % 3 + 1)} for d in days}
    rows = [("A", dt.datetime.combine(start + dt.timedelta(d), dt.time(7)), float(x), float(y)) for d in days for x, y in seen[d]]
    summaries = approx.daily_cell_summaries(spark.createDataFrame(rows, "site_name string, timestamp timestamp_ntz, latitude double, longitude double"))
    periods = [(a, b) for a in range(-1, 23) for b in range(-1, 23)]
    asked = [(k, "A", str(start + dt.timedelta(a)), str(start + dt.timedelta(b)), "?") for k, (a, b) in enumerate(periods)]
    found = approx.period_cell_counts(spark.createDataFrame(asked, "request_id long, site string, start_date string, end_date string, user_question string"), summaries)
    assert "hll_union_agg" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r[0]: r[1] for r in found.collect()} == {
        k: len(set().union(*[seen[d] for d in days if a <= d <= b])) for k, (a, b) in enumerate(periods)}
