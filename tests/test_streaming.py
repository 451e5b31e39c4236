"""Streaming jobs over files that arrive in two rounds, with a restart from
the checkpoint in between: nothing is lost and nothing is repeated."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.operators.grid import chlorophyll_cells
from tidewatch.plans.build import measurements_from_cells
from tidewatch.streaming import jobs as sjobs
from tidewatch.streaming.keyed import current


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def two_rounds(spark, df, order_col, start):
    """Write the earlier half, run, write the later half, run again."""
    folder = os.path.join(fresh(), "in")
    ordered = df.withColumn("_r", F.percent_rank().over(Window.orderBy(order_col)))
    for half in (F.col("_r") <= 0.5, F.col("_r") > 0.5):
        ordered.where(half).drop("_r").coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        start(stream).awaitTermination()


def test_tile_stream_matches_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    tiles = spark.read.parquet(f"{d}/chl_tiles.parquet")
    sites = spark.read.parquet(f"{d}/monitoring_sites.parquet")
    out, ck = os.path.join(fresh(), "out"), os.path.join(fresh(), "ck")
    two_rounds(spark, tiles, "ingested_at",
               lambda s: sjobs.tile_measurements_stream(s, sites, out, ck))
    got = spark.read.parquet(out).drop("day")
    want = measurements_from_cells(chlorophyll_cells(tiles, products=["oc_chl_nrt_daily_4km"]), sites)
    assert got.count() == got.select("obs_seq").distinct().count()
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_alert_stream_matches_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{d}/bloom_measurements.parquet")
    log, ck, alerts = os.path.join(fresh(), "log"), os.path.join(fresh(), "ck"), os.path.join(fresh(), "al")
    two_rounds(spark, raw, "obs_seq", lambda s: sjobs.critical_alerts_stream(s, log, ck, alerts))
    got = current(spark.read.parquet(log), ["site_name", "day"]).select(
        "site_name", "day", "first_obs_seq", "critical_rows")
    from tidewatch.sources.measurements import load_measurements
    m = load_measurements(raw)
    want = (m.where((F.col("risk_level") == "critical") & F.col("site_name").isNotNull()
                    & F.col("timestamp").isNotNull())
            .groupBy("site_name", F.to_date("timestamp").alias("day"))
            .agg(F.min("obs_seq").alias("first_obs_seq"), F.count(F.lit(1)).alias("critical_rows")))
    assert sorted(got.collect()) == sorted(want.collect())
    raised = spark.read.parquet(alerts).select("site_name", "day")
    assert raised.count() == raised.distinct().count() == want.count()


def test_alert_stream_with_bounded_state(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{d}/bloom_measurements.parquet")
    a_log, a_ck = os.path.join(fresh(), "log"), os.path.join(fresh(), "ck")
    b_log, b_ck = os.path.join(fresh(), "log"), os.path.join(fresh(), "ck")
    two_rounds(spark, raw, "obs_seq", lambda s: sjobs.critical_alerts_stream(s, a_log, a_ck))
    two_rounds(spark, raw, "obs_seq", lambda s: sjobs.critical_alerts_stream(s, b_log, b_ck, state_days=400))
    keys = ["site_name", "day"]
    a = current(spark.read.parquet(a_log), keys).select(*keys, "first_obs_seq", "critical_rows")
    b = current(spark.read.parquet(b_log), keys).select(*keys, "first_obs_seq", "critical_rows")
    assert sorted(a.collect()) == sorted(b.collect())


def test_streams_continue_after_an_empty_first_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tiles = spark.read.parquet(f"{d}/chl_tiles.parquet")
    sites = spark.read.parquet(f"{d}/monitoring_sites.parquet")
    raw = spark.read.parquet(f"{d}/bloom_measurements.parquet")

    def replayed(df, keeps_rows, start):
        folder = os.path.join(fresh(), "in")
        for part in (df.where(~keeps_rows), df.where(keeps_rows)):
            part.coalesce(1).write.mode("append").parquet(folder)
            start(spark.readStream.schema(df.schema).parquet(folder)).awaitTermination()

    out, ck = os.path.join(fresh(), "out"), os.path.join(fresh(), "ck")
    replayed(tiles, F.col("product_id") == sjobs.DAILY_PRODUCT,
             lambda s: sjobs.tile_measurements_stream(s, sites, out, ck))
    want = chlorophyll_cells(tiles, products=[sjobs.DAILY_PRODUCT])
    assert spark.read.parquet(out).count() == want.count() > 0
    log, ck, alerts = os.path.join(fresh(), "log"), os.path.join(fresh(), "ck"), os.path.join(fresh(), "al")
    replayed(raw, F.coalesce(F.col("risk_level") == "critical", F.lit(False)),
             lambda s: sjobs.critical_alerts_stream(s, log, ck, alerts))
    assert spark.read.parquet(alerts).count() > 0


def digest_by_hand(alerts, coasts):
    """Sites and new sites per coast and day from all (site_name, day)."""
    known = {(coasts[n.strip().lower()], n.strip().title(), d) for n, d in alerts if n.strip().lower() in coasts}
    first = {}
    for _, site, day in known:
        first[site] = min(day, first.get(site, day))
    return {(c, d): (sorted(s for c2, s, d2 in known if (c, d) == (c2, d2)),
                     sorted(s for c2, s, d2 in known if (c, d) == (c2, d2) and first[s] == d)) for c, _, d in known}


def test_alert_digest_is_revised_by_late_alerts_and_survives_a_restart(spark):
    # made-up sites and alerts; the second round holds a late alert, a repeat and unknown sites
    sites = spark.createDataFrame([(1, "Abba", "west"), (2, "Bell", "west"), (3, "Cove", "east"), (4, "abba ", "east")],
                                  "site_ord int, site_name string, coast string")
    day = lambda k: dt.date(2024, 3, k)
    rounds = [[("Abba", day(5)), ("Bell", day(5)), ("Cove", day(7)), ("Open Water", day(5))],
              [(" abba ", day(3)), ("Abba", day(5)), ("Bell", day(9)), ("Nowhere", day(1))],
              [("Cove", day(7)), ("BELL", day(4))]]
    source, out, ck = os.path.join(fresh(), "in"), os.path.join(fresh(), "out"), os.path.join(fresh(), "ck")
    told, coasts = [], {"abba": "west", "bell": "west", "cove": "east"}
    for rows in rounds:  # each round is a new start from the checkpoint
        spark.createDataFrame(rows, "site_name string, day date").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("site_name string, day date").parquet(source)
        sjobs.alert_digest_stream(stream, sites, out, ck).awaitTermination()
        told += rows
        got = current(spark.read.schema(sjobs.DIGEST_LOG).parquet(f"{out}/digest"), ["coast", "day"]).collect()
        assert {(r["coast"], r["day"]): (r["sites"], r["new_sites"]) for r in got} == digest_by_hand(told, coasts)
        assert len(got) == len(digest_by_hand(told, coasts))
