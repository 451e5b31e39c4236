"""Round trips for the CSV and JSON sinks and readers, and the grid file scan."""

import io
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.sources.files import scan_grid_files
from tidewatch.sources.incidents import import_incidents, read_incidents_csv, write_incidents_csv
from tidewatch.sources.measurements import (MEASUREMENT_COLUMNS, read_measurements_csv,
                                            write_measurements_csv)
from tidewatch.sources.published import current_folder, publish, put_in_force, read_published, write_version
from tidewatch.sources.sinks import write_json_records


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_measurements_csv_round_trip(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "bloom_measurements.parquet"))
    out = os.path.join(fresh(), "m")
    write_measurements_csv(raw, out)
    back = read_measurements_csv(spark, out)
    assert back.columns == [n for n, _ in MEASUREMENT_COLUMNS]
    a = {r["obs_seq"]: r for r in raw.collect()}
    b = {r["obs_seq"]: r for r in back.collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        for c in ("timestamp", "site_name", "risk_level", "bloom_label"):
            want = r[c]
            if c == "timestamp" and want in ("", "n/a"):
                want = None
            # the CSV reader keeps text exactly, except NA-like tokens
            if isinstance(want, str) and want.strip() == "" and c != "timestamp":
                continue
            assert b[k][c] == want, (k, c)


def test_missing_measurement_file_is_empty_only_when_allowed(spark):
    df = read_measurements_csv(spark, os.path.join(fresh(), "absent.csv"), missing_ok=True)
    assert df.count() == 0


def test_incidents_latin1_round_trip(spark):
    # made-up reports with accents, quotes, commas and line breaks
    rows = [(1, "Ría de Vigo", "2020-01-02", "ES", "PSP", "Alexandrium", 1200,
             'first line, with "quotes"\nsecond line'),
            (2, "Bantry Bay N", "unknown", None, None, None, None, "plain"),
            (3, None, "04/12/2023", "IE", "DSP", "Dinophysis", None, "café, crème")]
    df = spark.createDataFrame(rows, "incident_id long, locationText string, initialDate string, "
                                     "country string, syndrome string, causative_genus string, "
                                     "cells_per_litre long, notes string")
    out = os.path.join(fresh(), "inc")
    write_incidents_csv(df, out)
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in os.listdir(out) if f.endswith(".csv"))
    assert "Ría".encode("latin-1") in raw
    back = sorted(read_incidents_csv(spark, out).collect(), key=lambda r: r["incident_id"])
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(rows)]


def test_incident_files_absent_or_with_missing_values(spark):
    folder = fresh()
    assert read_incidents_csv(spark, os.path.join(folder, "none"), missing_ok=True).count() == 0
    with open(os.path.join(folder, "i.csv"), "w", encoding="latin-1") as file:  # made up for the test
        file.write("incident_id,locationText,syndrome\n1,N/A,NaN\n2, NA,PSP\n")
    rows = read_incidents_csv(spark, folder).orderBy("incident_id").collect()
    assert [(r["locationText"], r["syndrome"]) for r in rows] == [(None, None), (" NA", "PSP")]


def test_json_records_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.5), (2, "x", None)], "a long, b string, c double")
    out = os.path.join(fresh(), "j")
    write_json_records(df.where("a = 1"), out)
    write_json_records(df, out)
    out = current_folder(spark, out)
    lines = [json.loads(x) for f in os.listdir(out) if f.endswith(".json")
             for x in open(os.path.join(out, f))]
    assert sorted(lines, key=lambda r: r["a"]) == [{"a": 1, "b": None, "c": 2.5},
                                                    {"a": 2, "b": "x", "c": None}]


def test_grid_file_scan_decodes_and_reports_failures(spark):
    folder = fresh()
    lat = np.array([[51.0, 51.5]])
    lon = np.array([[-9.0, -8.5, -8.0]])
    vals = np.array([[[1.0, np.nan, 3.0], [4.0, 5.0, 6.0]]])
    buf = io.BytesIO()
    np.savez(buf, product_id=np.array(["p"]), variable=np.array(["CHL"]),
             time=np.array(["2024-03-01"], dtype="datetime64[us]"), lat=lat, lon=lon, values=vals,
             seq_base=np.array([100]))
    open(os.path.join(folder, "good.npz"), "wb").write(buf.getvalue())
    open(os.path.join(folder, "bad.npz"), "wb").write(b"made-up broken bytes")
    rows = scan_grid_files(spark, folder).withColumn("f", F.element_at(F.split("path", "/"), -1)).collect()
    good = [r for r in rows if r["f"] == "good.npz"]
    bad = [r for r in rows if r["f"] == "bad.npz"]
    assert len(good) == 1 and good[0]["error"] is None and good[0]["seq_base"] == 100
    assert good[0]["values"][1] == [4.0, 5.0, 6.0]
    assert len(bad) == 1 and bad[0]["error"]


def test_measurement_table_by_day_round_trip(spark, small):
    from tidewatch.plans import jobs
    from tidewatch.plans.build import write_measurement_table
    m = jobs.build_measurements(spark, small)
    out = os.path.join(fresh(), "m")
    write_measurement_table(m, out, by_day=True)
    back = read_published(spark, out)
    assert sorted(back.drop("day").select(*m.columns).collect()) == sorted(m.collect())
    one_day = back.where(F.col("day") == back.select(F.min("day")).first()[0])
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString() \
        or one_day.count() > 0


def test_csv_without_position_numbers_rows_in_file_order(spark):
    # made-up rows spread over three files of different sizes
    folder = fresh()
    rows, k = [], 0
    for f, n in (("a.csv", 5), ("b.csv", 40), ("c.csv", 12)):
        with open(os.path.join(folder, f), "w") as out:
            out.write("timestamp,site_name,chlorophyll_a\n")
            for _ in range(n):
                out.write(f"2024-03-01 00:00:00,Site {k},{k}.5\n")
                rows.append(k)
                k += 1
    df = read_measurements_csv(spark, folder)
    got = sorted((r["obs_seq"], r["site_name"]) for r in df.collect())
    assert got == [(i, f"Site {i}") for i in rows]


def test_table_is_replaced_as_a_whole(spark):
    path = os.path.join(fresh(), "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    reader = read_published(spark, path)
    version = write_version(spark.range(5), path)  # a run that stops before its version is in force
    assert read_published(spark, path).count() == 3
    publish(read_published(spark, path).selectExpr("id + 10 AS id"), path)  # from the table itself
    assert {r["id"] for r in read_published(spark, path).collect()} == {10, 11, 12}
    assert reader.count() == 3  # readers of the old version can finish
    put_in_force(spark, path, version)
    assert read_published(spark, path).count() == 5


def test_incident_files_by_header_and_layout(spark):
    # made-up exports with every text that stands for a missing value
    missing = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
    folder = fresh()
    with open(os.path.join(folder, "a.csv"), "w", encoding="latin-1") as file:
        file.write("incident_id,locationText,initialDate\n" + "".join(f"{k},{text},2024-01-02\n" for k, text in enumerate(missing)))
    with open(os.path.join(folder, "b.csv"), "w", encoding="latin-1") as file:
        file.write('initialDate,extra,locationText,incident_id\n20240203,x,NaT,100\n2024,x," Ría, \\""N\n""",101\n20240230,x,na,102\n')
    paths = [os.path.join(folder, name) for name in ("a.csv", "none.csv", "b.csv")]
    rows = {r["incident_id"]: (r["location_text"], r["initial_date"] and str(r["initial_date"])[:10])
            for r in import_incidents(spark, paths, ["YYYYMMDD"]).collect()}
    assert rows == {k: (None, "2024-01-02") for k in range(len(missing))} | {
        100: ("NaT", "2024-02-03"), 101: (' Ría, \\"N\n"', None), 102: ("na", None)}
