"""Distributed ranking equals a plain sort."""

from pyspark.sql import functions as F

from tidewatch.operators.ranking import rank_rows


def test_rank_matches_sort(spark):
    df = spark.range(0, 5000, 1, 7).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    ranked = rank_rows(df, ["k"], "rank")
    assert dict(ranked.dtypes)["rank"] == "bigint"
    got = {r["k"]: r["rank"] for r in ranked.collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(got))}
