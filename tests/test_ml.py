"""Models: held-out quality and repeatability."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidewatch.plans import jobs
from tidewatch.session import dealt
from tidewatch.sources.measurements import load_measurements


def test_bloom_label_classifier_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = jobs.bloom_label_classifier(spark, d)
    m = load_measurements(spark.read.parquet(f"{d}/bloom_measurements.parquet"))
    j = scored.join(m.select("obs_seq", F.col("bloom_label").cast("double").alias("label")), "obs_seq")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(j)
    assert auc >= 0.75, auc
    assert j.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert j.where(F.col("timestamp") < "2024-05-16").count() == 0 if "timestamp" in j.columns else True
    again = {r[0]: r[1] for r in jobs.bloom_label_classifier(spark, d).collect()}
    first = {r[0]: r[1] for r in scored.collect()}
    assert again == first


def test_next_day_forecast_shape(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    f = jobs.next_day_bloom_forecast(spark, d)
    rows = f.collect()
    assert rows
    assert all(0.0 <= r["bloom_probability"] <= 1.0 for r in rows)
    assert all(r["predicted_bloom"] in (0, 1) for r in rows)
    keys = [(r["site_name"], r["forecast_day"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_training_rows_are_dealt_out(spark):
    one = spark.range(0, 1000, 1, 1).withColumnRenamed("id", "obs_seq")
    assert dealt(one, "obs_seq", 1000).rdd.getNumPartitions() == 1
    parts = dealt(one, "obs_seq", 100).rdd.glom().collect()
    assert len(parts) == max(10, spark.sparkContext.defaultParallelism) and max(map(len, parts)) < 200 and all(p == sorted(p) for p in parts)
