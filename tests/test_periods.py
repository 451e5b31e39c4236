"""Totals over periods against adding up every point, and how many rows they take."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewatch.operators.periods import _blocks, period_parts

START = dt.datetime(2023, 12, 1)


def test_totals_equal_those_of_all_points(spark):
    rng = random.Random(8)
    hours = lambda most: START + dt.timedelta(hours=rng.randint(-50, most))
    points = sorted({(rng.choice("ab"), hours(9000)) for _ in range(600)})
    periods = [(k, rng.choice("abc"), a, a + dt.timedelta(hours=rng.choice([-5, 0, 1, 30, 2000, 99_999]))) for k in range(300) for a in [hours(9000)]]
    table = spark.createDataFrame([(*p, k) for k, p in enumerate(points)], "name string, ts timestamp_ntz, n long")
    asked = spark.createDataFrame(periods, "request_id long, name string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    parts = period_parts(table, asked, [F.sum("n").alias("n")], "ts")
    found = {r["request_id"]: r["n"] for r in parts.groupBy("request_id").agg(F.sum("n").alias("n")).collect()}
    want = {k: [n for n, (own, ts) in enumerate(points) if own == name and a <= ts <= b] for k, name, a, b in periods}
    assert found == {k: sum(n) for k, n in want.items() if n}


def test_long_periods_take_few_rows(spark):
    periods = spark.createDataFrame([(1, "a", 19_001, 22_652, list(range(13)))], "request_id long, name string, first int, last int, levels array<int>")
    blocks = _blocks(periods).collect()
    days = [day for r in blocks for day in range(r["block"] << r["level"], r["block"] + 1 << r["level"])]
    assert sorted(days) == list(range(19_001, 22_653)) and len(blocks) <= 24
