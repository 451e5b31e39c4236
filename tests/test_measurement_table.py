"""The measurement table refreshed from new tiles, and repaired."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.curation import curate_measurements
from tidewatch.plans import build, jobs
from tidewatch.sources.measurements import load_measurements
from tidewatch.sources.published import current_folder, read_published, write_version

COVARIATES = ["sea_surface_temperature", "turbidity", "salinity"]


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def by_place(df):
    return [tuple(r) for r in df.orderBy("obs_seq").drop(*COVARIATES).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh(spark, data_root, path, folder):
    data = os.path.join(data_root, folder)
    old, new = jobs.load_measurements(spark, data), jobs.build_measurements(spark, data)
    got = build.refresh_measurement_table(path, new, old)
    fresh = sorted(new.drop("sst", "turbidity", "salinity").collect())
    cell = lambda r: (r["timestamp"].date(), round(r["latitude"], 6), round(r["longitude"], 6))
    replaced = {cell(r) for r in fresh}
    stays = [r for r in sorted(old.drop(*COVARIATES).collect(), key=lambda r: r["obs_seq"])
             if r["data_source"] not in ("satellite_l4", "copernicus_satellite") or None in (r["timestamp"], r["latitude"], r["longitude"])
             or cell(r) not in replaced]
    assert by_place(got) == [(k, *r[1:]) for k, r in enumerate([*stays, *fresh])]
    assert len(stays) < old.count()
    first = current_folder(spark, path)
    again = build.refresh_measurement_table(path, new, old)
    assert by_place(again) == by_place(got) and current_folder(spark, path) != first


def test_stopped_refresh_leaves_the_table(spark, small, path):
    old, new = jobs.load_measurements(spark, small), jobs.build_measurements(spark, small)
    build.write_measurement_table(old, path)
    before = current_folder(spark, path)
    broken = new.withColumn("site_name", F.when(F.col("obs_seq") > 0, F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(Exception, match="made-up failure"):
        build.refresh_measurement_table(path, broken, old)
    write_version(build.refreshed_measurements(old, new), path)  # complete, but stopped before the switch
    assert current_folder(spark, path) == before and read_published(spark, path).count() == old.count()


def test_curated_measurements(spark, data_root, path):
    data = os.path.join(data_root, "odd")
    raw, sites = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("bloom_measurements", "monitoring_sites"))
    found = curate_measurements(raw, sites, path)
    report = found.report.first().asDict()
    assert report["read"] == raw.count() == report["kept"] + report["merged"] + report["set_aside"]
    assert min(report.values()) > 0
    for r in found.quarantine.collect():
        assert r["lacking"] == [c for c in ("timestamp", "latitude", "longitude", "chlorophyll_a") if r[c] is None] != []
    names = {r["site_name"] for r in sites.collect()} | {"Open Water"}
    assert {r["site_name"] for r in found.clean.select("site_name").distinct().collect()} <= names
    assert read_published(spark, f"{path}/clean").count() == report["kept"]
    assert load_measurements(raw).where("timestamp IS NULL").count() > found.quarantine.where("timestamp IS NULL").count()  # 31/03/2024


def test_curation_merges_misspelt_copies(spark, path):
    # made-up rows: the second and third differ from the first in what is repaired only
    rows = [(5, "2024-03-01", 52.0, -9.0, 12.0, "S001", "Bay One", 0.1, "low", 0, "x", None, float("nan"), 1.0),
            (2, "2024-03-01 00:00:00", 52.0, -9.0, 12.0, "S001", "bay one ", 0.46, "Medium", 1, "x", None, None, 1.0),
            (9, "01/03/2024", 52.0, -9.0, 12.0, "S001", None, None, None, 1, "x", None, None, 1.0),
            (7, "2024-03-01", 52.0, -9.0, 12.0, "S777", "Elsewhere", 0.1, "low", 0, "x", None, None, 1.0)]
    raw = spark.createDataFrame(rows, "obs_seq long, timestamp string, latitude double, longitude double, chlorophyll_a double, "
                                "site_id string, site_name string, bloom_probability double, risk_level string, bloom_label int, "
                                "data_source string, sst double, turbidity double, salinity double")
    sites = spark.createDataFrame([("S001", 1, "Bay One")], "site_id string, site_ord int, site_name string")
    clean = curate_measurements(raw, sites, path).clean.orderBy("obs_seq").collect()
    assert [(r["obs_seq"], r["site_name"], r["risk_level"], r["bloom_label"]) for r in clean] == [
        (2, "Bay One", "medium", 1), (7, "Elsewhere", "medium", 1)]
