"""The single-request filter returns what the table-wide join returns."""

import os

from pyspark.sql import functions as F

from tidewatch.operators.requests import repair_request_range, request_measurements, site_period_filter
from tidewatch.sources.measurements import load_measurements


def test_single_request_equals_table_join(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = load_measurements(spark.read.parquet(f"{d}/bloom_measurements.parquet"))
    site = m.where(F.col("site_name").isNotNull()).groupBy("site_name").count() \
        .orderBy(F.desc("count")).first()["site_name"]
    req = spark.createDataFrame([(1, site, "2024-04-01", "2024-04-20 12:00:00", "q")],
                                "request_id long, site string, start_date string, end_date string, "
                                "user_question string")
    one = sorted(r["obs_seq"] for r in site_period_filter(m, site, "2024-04-01", "2024-04-20 12:00:00").collect())
    many = sorted(r["obs_seq"] for r in request_measurements(req, m).collect())
    assert one == many and one


def test_whole_end_day_and_end_anchor(spark):
    # measurements and requests made up for the test
    names = ["obs_seq", "timestamp", "latitude", "longitude", "chlorophyll_a", "site_id", "site_name",
             "bloom_probability", "risk_level", "bloom_label", "data_source", "sst", "turbidity", "salinity"]
    rows = [(k, t, *[None] * 4, "A", *[None] * 7) for k, t in
            enumerate(["2024-03-01", "2024-03-05 00:00:00", "2024-03-05 13:00:00", "2024-03-09"])]
    types = ["long", "string", "double", "double", "double", "string", "string", "double", "string", "int", "string", "double", "double", "double"]
    m = load_measurements(spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types))))
    assert [r[0] for r in site_period_filter(m, "A", "2024-03-02", "2024-03-05").collect()] == [1]
    assert [r[0] for r in site_period_filter(m, "A", "2024-03-02", "2024-03-05", whole_end_day=True).collect()] == [1, 2]
    asked = spark.createDataFrame([(1, "A", "2024-03-08", "2024-03-03")], "request_id long, site string, start_date string, end_date string")
    assert tuple(repair_request_range(asked, m).first())[1:3] == ("2024-03-08", "2024-03-08")
    assert tuple(repair_request_range(asked, m, anchor="end").first())[1:3] == ("2024-03-03", "2024-03-03")
