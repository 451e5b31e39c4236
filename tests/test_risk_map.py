"""The complete risk map and the sites that blooms reach, against plain Python."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewatch.functions import scoring
from tidewatch.operators.graph import event_cells
from tidewatch.operators.grid import DAILY_PRODUCT, cloud_gap_fill, daily_cells, grid_subset
from tidewatch.operators.risk_map import complete_risk_map
from tidewatch.plans import jobs


def with_monthly_tiles(tiles, names):
    """``tiles`` and some daily ones again as made-up tiles of monthly products."""
    copies = tiles.where((F.col("product_id") == DAILY_PRODUCT) & (F.dayofmonth("time") < 9))
    name = F.element_at(F.array(*map(F.lit, names)), (F.dayofmonth("time") % len(names) + 1).cast("int"))
    return tiles.unionByName(copies.withColumns({"product_id": name, "seq_base": F.col("seq_base") + 10**9, "tile_id": F.concat(F.lit("m"), "tile_id")}))


@pytest.mark.parametrize("folder, longest_gap", [("sf0.01", 30), ("odd", 30), ("sf0.01", 3)])
def test_complete_risk_map(spark, data_root, folder, longest_gap):
    data = os.path.join(data_root, folder)
    tiles, products, sites = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("chl_tiles", "source_products", "monitoring_sites"))
    priority = {r["product_id"]: r["priority"] for r in products.collect() if r["cadence"] == "P1M"}
    tiles = with_monthly_tiles(tiles, sorted(priority))
    at = lambda r: (r["latitude"], r["longitude"])
    monthly = defaultdict(list)
    for r in grid_subset(tiles).where("chl IS NOT NULL").collect():
        if r["product_id"] in priority:
            monthly[(*at(r), r["time"].year, r["time"].month)].append((priority[r["product_id"]], r["obs_seq"], r["chl"], r["product_id"]))
    site = {at(r): r["site_id"] for r in jobs.nearest_site(spark, data).collect()}
    want = {}
    for r in cloud_gap_fill(tiles).collect():
        value = (None, None)
        if r["chl"] is not None and (not r["filled"] or r["gap_days"] <= longest_gap):
            value = r["chl"], "interpolated" if r["filled"] else "observed"
        elif found := monthly.get((*at(r), r["time"].year, r["time"].month)):
            value = min(found)[2:]
        want[r["obs_seq"]] = (*value, site[at(r)])
    got = complete_risk_map(tiles, products, sites, longest_gap=longest_gap).collect()
    assert {r["obs_seq"]: (r["chlorophyll_a"], r["source"], r["site_id"]) for r in got} == want and len(got) == len(want)
    sources = {source for _, source, _ in want.values()}
    assert {"observed", None} < sources and sources & priority.keys() and ("interpolated" in sources or longest_gap < 30)
    for r in got:
        chl = r["chlorophyll_a"]
        assert (chl is None) == (r["bloom_label"] is None) == (r["risk_level"] is None)
        assert chl is None or r["bloom_label"] == (chl > scoring.BLOOM_THRESHOLD)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bloom_landfalls(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    sites = spark.read.parquet(f"{data}/monitoring_sites.parquet").collect()
    begun, reached = {}, defaultdict(list)
    for r in event_cells(daily_cells(spark.read.parquet(f"{data}/chl_tiles.parquet"))).collect():
        begun[r["event_key"]] = min(r["day"], begun.get(r["event_key"], r["day"]))
        for s in sites:
            if math.sqrt((r["latitude"] - s["site_lat"]) ** 2 + (r["longitude"] - s["site_lon"]) ** 2) < 0.5:
                reached[r["event_key"], s["site_id"]].append((r["day"], r["chl"]))
    want = {}
    for key, cells in reached.items():
        days = {d for d, _ in cells}
        want[key] = (min(days), max(days), len(days), max(c for _, c in cells), (min(days) - begun[key[0]]).days)
    got = jobs.bloom_landfalls(spark, data).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want) > 0
