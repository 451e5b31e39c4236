"""Column functions: scoring edges, strict date parsing, similarity, noise."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidewatch.functions.noise import normal_draw
from tidewatch.functions.scoring import score
from tidewatch.functions.similarity import character_places, common_subsequence, gestalt_ratio, gestalt_score
from tidewatch.functions.timeparse import parse_iso_timestamp, parse_report_date, report_date_form


def test_scoring_edges_and_missing(spark):
    vals = [9.5, 10.0, 14.0, 17.0, 10.0000001, 5.0, 0.0, 100.0, float("nan"), None, -3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, c double")
    got = {r["i"]: (r["bloom_probability"], r["risk_level"], r["bloom_label"])
           for r in score(df, "c").collect()}
    assert got[0][1:] == ("low", 0)          # 9.5 -> p = 0.3 exactly, right-closed
    assert got[1][1:] == ("medium", 0)       # 10 is not above the label threshold
    assert got[2][1:] == ("medium", 1)       # 14 -> p = 0.6
    assert got[3][1:] == ("high", 1)         # 17 -> p = 0.8
    assert got[4][2] == 1
    assert got[6] == (0.05, "low", 0)
    assert got[7] == (0.95, "critical", 1)
    assert got[8] == (None, None, None)      # NaN stays missing
    assert got[9] == (None, None, None)
    assert got[10] == (0.05, "low", 0)


def test_measurement_timestamp_rule(spark):
    texts = ["2024-03-01", "2024-03-01 12:30:00", "2024-04-31", "31/03/2024", "NaT", "n/a", "",
             None, " 2024-03-01", "2024-3-1", "2024-03-01T00:00:00", "2024-02-29 23:59:59",
             "2023-02-29", "2024-03-01 24:00:00", "2024-03-01 12:00:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1)
    assert got[1] == dt.datetime(2024, 3, 1, 12, 30)
    assert got[11] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert all(g is None for i, g in enumerate(got) if i not in (0, 1, 11))


def test_report_date_forms(spark):
    texts = [("2019-02-30", "invalid", None), (" 2020-12-12 ", "iso_date", dt.datetime(2020, 12, 12)),
             ("04/12/2023", "day_month_year", dt.datetime(2023, 12, 4)),
             ("2018", "year", dt.datetime(2018, 1, 1)), ("unknown", "invalid", None),
             ("NA", "invalid", None), ("", "missing", None), (None, "missing", None),
             ("2024-05-05 02:12:00", "iso_datetime", dt.datetime(2024, 5, 5, 2, 12)),
             ("31/02/2024", "invalid", None)]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    got = df.select(report_date_form("t"), parse_report_date("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(f, d) for _, f, d in texts]


def test_gestalt_is_asymmetric_and_exact(spark):
    # location first, site second
    assert gestalt_ratio("diet", "tide") == 0.5
    assert gestalt_ratio("tide", "diet") == 0.25
    pairs = [("Lough Carlingford", "Carlingford Lough"), ("Killary Harbor", "Cork Harbour"),
             ("diet", "tide"), ("", "x"), ("Ría de Vigo", "Ria de Vigo")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(gestalt_score(F.col("a"), F.col("b"))).collect()]
    assert got == [gestalt_ratio(a, b) for a, b in pairs]
    cut = [r[0] for r in df.select(gestalt_score(F.col("a"), F.col("b"), 0.6)).collect()]
    assert cut == [s if s >= 0.6 else None for s in got]


def test_noise_is_repeatable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "obs_seq")
    draw = normal_draw(42, "sst", "obs_seq", 14.0, 2.0).alias("v")
    a = {r[0]: r[1] for r in df.select("obs_seq", draw).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("obs_seq", draw).collect()}
    assert a == b
    vals = list(a.values())
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
    assert abs(mean - 14.0) < 0.15 * 2.0
    assert abs(sd - 2.0) < 0.2


def test_covariate_draws_moments_and_independence(spark):
    from tidewatch.functions.noise import COVARIATE_NORMALS, covariate_draws
    df = spark.range(20000).withColumnRenamed("id", "obs_seq")
    draws = covariate_draws(42, "obs_seq")
    cols = [c.alias(n) for n, c in draws.items()]
    a = df.select("obs_seq", *cols)
    b = df.repartition(5).select("obs_seq", *cols)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(*[F.avg(n).alias(f"m_{n}") for n in draws], *[F.stddev(n).alias(f"s_{n}") for n in draws],
                  F.corr("sst", "turbidity").alias("c12"), F.corr("sst", "salinity").alias("c13")).first()
    for name, (mean, sd) in COVARIATE_NORMALS.items():
        assert abs(stats[f"m_{name}"] - mean) < 0.15 * sd
        assert abs(stats[f"s_{name}"] - sd) < 0.1 * sd
    assert abs(stats["c12"]) < 0.03 and abs(stats["c13"]) < 0.03


def test_text_after_a_date_gives_null(spark):
    row = spark.range(1).select(parse_iso_timestamp(F.lit("2024-03-01 10:00:00\n")).alias("a"),
                                parse_iso_timestamp(F.lit("2024-03-01\n")).alias("b")).first()
    assert row["a"] is None and row["b"] is None


def test_common_subsequence_bounds_the_matched_characters():
    texts = ["", "a", "abcabba", "cbabac", "Cork Harbour", "Harbour of Cork", "aaaa", "é" * 70 + "b"]
    for a in texts:
        for b in texts:
            rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
            found = common_subsequence(character_places(b), len(b), a)
            assert found == rows[-1][-1]
            assert gestalt_ratio(a, b) * (len(a) + len(b)) <= 2 * found + 1e-9 or not a + b
