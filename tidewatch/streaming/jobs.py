"""Streaming jobs.  Each takes a streaming DataFrame and folders for its
output and checkpoint, runs until the available input is consumed (or keeps
running when ``available_now`` is off) and returns the StreamingQuery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.timeparse import parse_iso_timestamp
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.operators.context import prepare_context_inputs, risk_context_from
from tidewatch.functions.timeparse import micros
from tidewatch.operators.replies import reply_text
from tidewatch.plans.build import measurements_from_cells
from tidewatch.session import checkpoint_root
from tidewatch.sources.published import path_exists
from tidewatch.streaming.keyed import write_batch

DAILY_PRODUCT = "oc_chl_nrt_daily_4km"
# Stated because a folder to which only empty batches were written holds no schema.
ALERT_LOG = "site_name string, day date, first_obs_seq bigint, critical_rows bigint, batch_id bigint"
ALERTS = "site_name string, day date, first_obs_seq bigint, critical_rows bigint, raised_in_batch bigint, batch_id bigint"
ALERTED_SITES = "coast string, site string, day date, batch_id bigint"
DIGEST_LOG = "coast string, day date, sites array<string>, new_sites array<string>, batch_id bigint"


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str,
           mode: str = "append") -> StreamingQuery:
    w = (stream.writeStream.foreachBatch(fn).outputMode(mode)
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def tile_measurements_stream(tiles: DataFrame, sites: DataFrame, output: str, checkpoint: str,
                             product: str = DAILY_PRODUCT, variable: str = "CHL",
                             as_of: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append scored measurement rows as tiles arrive.

    Each micro-batch keeps the tiles of ``product`` and ``variable`` inside
    box and period, flattens them, drops cells already in the output (a
    re-delivery, possibly in an earlier batch) with an anti-join restricted
    to the days the batch touches, and appends the rest partitioned by day.
    Late tiles are simply new cells, so none is dropped."""
    from tidewatch.operators.grid import subset_cells
    from tidewatch.sources.grid import DEFAULT_AS_OF
    as_of = as_of or DEFAULT_AS_OF

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        cells = (subset_cells(df, as_of, variables=[variable], products=[product], keep_missing=False)
                 .dropDuplicates(["obs_seq"]))
        rows = measurements_from_cells(cells, sites).withColumn("day", F.to_date("timestamp"))
        rows = rows.persist()
        if path_exists(spark, output):
            # the semi-join on the partition column lets dynamic partition
            # pruning read only the days this batch touches
            days = F.broadcast(rows.select("day").distinct())
            seen = spark.read.schema(rows.schema).parquet(output).join(days, "day", "left_semi").select("obs_seq")
            fresh = rows.join(seen, "obs_seq", "left_anti")
        else:
            fresh = rows
        fresh.write.mode("append").partitionBy("day").parquet(output)
        rows.unpersist()

    return _start(tiles, batch, checkpoint, available_now, "tile_measurements")


def critical_alerts_stream(measurements: DataFrame, log: str, checkpoint: str,
                           alerts: str | None = None, available_now: bool = True,
                           state_days: int | None = None) -> StreamingQuery:
    """Stateful count of critical rows per exact site name and day.

    The aggregation state (site, day -> first obs_seq, count) lives in the
    checkpoint; every batch writes the updated groups to its own partition
    of the log, so the newest row per key is the current value.  When
    ``alerts`` is given, site-days seen for the first time in a batch are
    written there as alerts, once: a replayed batch overwrites its own
    partition and earlier batches are excluded by key.

    By default no watermark is set, so rows appended long after their day
    still count and state holds one entry per site and day.  ``state_days``
    bounds the state with a watermark instead: site-days older than that
    behind the newest timestamp seen are finalised and later rows for them
    are ignored."""
    rows = (measurements.where((F.col("risk_level") == "critical") & F.col("site_name").isNotNull())
            .withColumn("ts", parse_iso_timestamp("timestamp"))
            .where(F.col("ts").isNotNull()))
    stats = [F.min("obs_seq").alias("first_obs_seq"), F.count(F.lit(1)).alias("critical_rows")]
    if state_days is None:
        agg = rows.groupBy("site_name", F.to_date("ts").alias("day")).agg(*stats)
    else:
        # event time as an instant whose UTC wall clock is the zoneless time,
        # so day windows and dates do not depend on the session time zone
        day_us = F.lit(86_400_000_000)
        agg = (rows.withColumn("_et", F.timestamp_micros(micros("ts")))
               .withWatermark("_et", f"{state_days} days")
               .groupBy("site_name", F.window("_et", "1 day").alias("_w")).agg(*stats)
               .select("site_name",
                       F.date_from_unix_date(F.floor(F.unix_micros(F.col("_w.start")) / day_us)
                                             .cast("int")).alias("day"),
                       "first_obs_seq", "critical_rows"))

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if alerts is not None:
            fresh = df
            if path_exists(spark, alerts):
                # one row for each site-day already raised, however often it was updated since
                earlier = (spark.read.schema(ALERTS).parquet(alerts).where(F.col("batch_id") < batch_id)
                           .select("site_name", "day"))
                fresh = df.join(earlier, ["site_name", "day"], "left_anti")
            write_batch(fresh.withColumn("raised_in_batch", F.lit(batch_id).cast("bigint")), alerts, batch_id)
        write_batch(df, log, batch_id)

    return _start(agg, batch, checkpoint, available_now, "critical_alerts", mode="update")


def alert_digest_stream(alerts: DataFrame, sites: DataFrame, folder: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per coast and day the catalog sites with an alert, and those alerted for
    the first time, as an upsert log at ``folder``/digest.

    ``alerts`` (site_name, day) is read as a stream; one may come again.  A late
    alert can make a site new on an earlier day, so besides the days of a batch's
    alerts those are revised on which its sites counted as new before.  The
    site-days known so far are kept at ``folder``/alerted, by batch, so a batch
    that is run again finds exactly what it found the first time."""
    key = lambda name: F.lower(F.trim(name))
    catalog = maybe_broadcast(sites.groupBy(key("site_name").alias("_key")).agg(
        F.min_by(F.struct("coast", F.col("site_name").alias("site")), "site_ord").alias("_site")))

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        known = df.withColumn("_key", key("site_name")).join(catalog, "_key").select("_site.coast", "_site.site", "day").distinct()
        write_batch(known, f"{folder}/alerted", batch_id)
        seen = spark.read.schema(ALERTED_SITES).parquet(f"{folder}/alerted")
        fresh, before = seen.where(F.col("batch_id") == batch_id), seen.where(F.col("batch_id") < batch_id)
        was_new = before.join(fresh.select("coast", "site").distinct(), ["coast", "site"], "left_semi").groupBy("coast", "site").agg(F.min("day").alias("day"))
        revised = fresh.select("coast", "day").unionByName(was_new.select("coast", "day")).distinct()
        upto = seen.where(F.col("batch_id") <= batch_id)
        first = upto.groupBy("coast", "site").agg(F.min("day").alias("_first"))
        names = lambda c: F.sort_array(F.collect_set(c))
        digest = upto.join(revised, ["coast", "day"], "left_semi").join(first, ["coast", "site"]).groupBy("coast", "day").agg(
            names("site").alias("sites"), names(F.when(F.col("day") == F.col("_first"), F.col("site"))).alias("new_sites"))
        write_batch(digest, f"{folder}/digest", batch_id)

    return _start(alerts, batch, checkpoint, available_now, "alert_digest")


def request_contexts_stream(requests: DataFrame, m: DataFrame, incidents: DataFrame,
                            typed: DataFrame, log: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Risk context for each arriving request; each batch writes its
    contexts once to its own log partition.

    The static side (readings per site and timestamp, location texts,
    incident points) is reduced once when the stream starts and
    checkpointed to the shared folder, so a micro-batch costs work in
    proportion to its requests, not a scan of the full tables.  Restart the
    stream to pick up a rewritten measurement file."""
    checkpoint_root(requests.sparkSession)
    inputs = prepare_context_inputs(m, incidents, typed).checkpoint()

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(risk_context_from(df, inputs), log, batch_id)

    return _start(requests, batch, checkpoint, available_now, "request_contexts")


def answers_stream(replies: DataFrame, log: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Best answer per request from the reply log as it grows.

    State per request keeps the set of attempts and the usable reply with
    the greatest attempt; repeated log rows change neither.  Updated
    requests are written to the batch's log partition (an upsert log)."""
    usable_attempt = F.when(F.col("_text").isNotNull(), F.col("attempt"))
    agg = (replies.withColumn("_text", F.when(F.col("http_status") == 200, reply_text("body")))
           .groupBy("request_id")
           .agg(F.collect_set("attempt").alias("_attempts"),
                F.max_by(F.struct(F.col("_text").alias("answer"),
                                  F.col("replied_at").cast("timestamp_ntz").alias("answered_at")),
                         usable_attempt).alias("_a"))
           .select("request_id", F.size("_attempts").cast("int").alias("attempts"),
                   F.col("_a.answer").alias("answer"), F.col("_a.answered_at").alias("answered_at")))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, log, batch_id)

    return _start(agg, batch, checkpoint, available_now, "answers", mode="update")
