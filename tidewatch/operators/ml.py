"""Learning from the measurement file with Spark ML.

Both models train on a time split (earlier rows train, later rows are
scored), use a fixed seed, and read only columns known at prediction time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import dealt

COVARIATE_FEATURES = ["sea_surface_temperature", "turbidity", "salinity", "latitude", "longitude",
                      "day_of_year"]
DEFAULT_SPLIT = "2024-05-16"
#: Training rows that one task keeps in memory, on average.
TASK_ROWS = 250_000


def bloom_label_classifier(m: DataFrame, split_day: str = DEFAULT_SPLIT, seed: int = 42,
                           max_iter: int = 20, max_depth: int = 5, task_rows: int = TASK_ROWS) -> DataFrame:
    """Gradient-boosted trees predicting the bloom label from water
    covariates, position and season (never from chlorophyll or its scores).
    Trains on rows before ``split_day`` and scores every row from it on:
    obs_seq, score (chance of label 1) and predicted_label."""
    rows = (m.where(F.col("timestamp").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & F.col("sea_surface_temperature").isNotNull()
                    & F.col("turbidity").isNotNull() & F.col("salinity").isNotNull())
            .withColumn("day_of_year", F.dayofyear("timestamp").cast("double"))
            .withColumn("label", F.col("bloom_label").cast("double")))
    split = F.lit(split_day).cast("timestamp_ntz")
    train = rows.where(F.col("timestamp") < split)
    test = rows.where(F.col("timestamp") >= split)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=COVARIATE_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                      maxDepth=max_depth, seed=seed)])
    model = pipe.fit(dealt(train.select("obs_seq", "label", *COVARIATE_FEATURES), "obs_seq", task_rows))
    scored = model.transform(test)
    p1 = vector_to_array("probability")[1]
    return scored.select("obs_seq", p1.alias("score"),
                         (p1 >= F.lit(0.5)).cast("int").alias("predicted_label"))


def site_day_history(m: DataFrame) -> DataFrame:
    """One row per site and day with observations: rows, bloom rows and
    chlorophyll statistics, plus lagged features over the site's previous
    days (the window runs over the daily table, one row per site-day)."""
    d = (m.where(F.col("site_name").isNotNull() & F.col("timestamp").isNotNull())
         .groupBy("site_name", F.to_date("timestamp").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), F.sum("bloom_label").alias("bloom_rows"),
              F.avg("chlorophyll_a").alias("chl_mean"), F.max("chlorophyll_a").alias("chl_max")))
    dn = F.unix_date("day")
    w3 = Window.partitionBy("site_name").orderBy(dn).rangeBetween(-2, 0)
    w7 = Window.partitionBy("site_name").orderBy(dn).rangeBetween(-6, 0)
    nxt = Window.partitionBy("site_name").orderBy(dn).rangeBetween(1, 1)
    return d.select(
        "site_name", "day",
        (F.col("bloom_rows") > 0).cast("double").alias("bloom_today"),
        F.try_divide(F.sum("bloom_rows").over(w3), F.sum("n").over(w3)).alias("bloom_share_3d"),
        F.try_divide(F.sum("bloom_rows").over(w7), F.sum("n").over(w7)).alias("bloom_share_7d"),
        F.coalesce(F.col("chl_mean"), F.lit(0.0)).alias("chl_mean"),
        F.coalesce(F.col("chl_max"), F.lit(0.0)).alias("chl_max"),
        F.dayofyear("day").cast("double").alias("day_of_year"),
        F.max((F.col("bloom_rows") > 0).cast("int")).over(nxt).alias("next_day_bloom"),
        F.count(F.lit(1)).over(nxt).alias("next_day_seen"))


FORECAST_FEATURES = ["bloom_today", "bloom_share_3d", "bloom_share_7d", "chl_mean", "chl_max",
                     "day_of_year"]


def next_day_bloom_forecast(m: DataFrame, sites: DataFrame, split_day: str = DEFAULT_SPLIT,
                            seed: int = 42) -> DataFrame:
    """Per catalog site and day with observations: the chance that the site
    has bloom-labelled observations the next day.  A logistic model is
    trained on site-days before ``split_day`` whose next day was observed
    and applied to every site-day from ``split_day`` on, including each
    site's last day (a true forecast).  observed_bloom is filled where the
    next day is already in the file."""
    names = sites.select("site_name")
    h = site_day_history(m).join(names, "site_name", "left_semi")
    split = F.lit(split_day).cast("date")
    train = (h.where((F.col("day") < split) & (F.col("next_day_seen") > 0))
             .withColumn("label", F.col("next_day_bloom").cast("double")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(h.where(F.col("day") >= split))
    p1 = vector_to_array("probability")[1]
    return scored.select(
        "site_name", F.date_add("day", 1).alias("forecast_day"), p1.alias("bloom_probability"),
        (p1 >= F.lit(0.5)).cast("int").alias("predicted_bloom"),
        F.when(F.col("next_day_seen") > 0, F.col("next_day_bloom")).alias("observed_bloom"))
