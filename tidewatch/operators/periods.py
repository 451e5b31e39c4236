"""Totals over many overlapping periods, without a row for each of their days.

What is known of a name is added up once for blocks of 1, 2, 4, 8 ... days.  A
period then consists of its first and last day, on which exact times decide, and
of at most two blocks of each size in between: about ``2 * log2(days)`` rows,
however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _day(ts) -> Column:
    return F.unix_date(F.to_date(ts))


def _blocks(periods: DataFrame) -> DataFrame:
    """For each period (request_id, name, first, last, levels) the blocks (level,
    block) that together hold each day from ``first`` to ``last`` once; block b of
    level k starts on day ``b * 2**k``."""
    size = F.pow(F.lit(2.0), F.col("level"))
    low, high = F.ceil(F.col("first") / size), F.floor((F.col("last") + 1) / size)
    block = lambda odd, number: F.when((low < high) & (F.pmod(odd, F.lit(2)) == 1), number)
    return periods.withColumn("level", F.explode("levels")).select(
        "request_id", "name", "level", F.explode(F.array_compact(F.array(block(low, low), block(high, high - 1)))).alias("block"))


def period_parts(points: DataFrame, periods: DataFrame, merge: list[Column], ts: str) -> DataFrame:
    """For each of the ``periods`` (request_id, name, start_ts, end_ts) rows that
    together stand for all ``points`` (name, ``ts``, totals) of its name within it.

    ``merge`` combines totals of several points under the same column names; so
    does the caller with what is returned: request_id and the totals."""
    extent = points.agg(F.struct(F.min(_day(ts)).alias("first"), F.max(_day(ts)).alias("last"))).scalar()
    levels = F.sequence(F.lit(0), F.floor(F.log2(extent["last"] - extent["first"] + 1)).cast("int"))
    days = points.groupBy("name", _day(ts).alias("day")).agg(*merge)
    totals = [c for c in days.columns if c not in ("name", "day")]
    blocks = days.withColumn("level", F.explode(levels)).groupBy(
        "name", "level", F.floor(F.col("day") / F.pow(F.lit(2.0), F.col("level"))).alias("block")).agg(*merge)

    whole = _blocks(periods.select("request_id", "name", F.greatest(_day("start_ts") + 1, extent["first"]).alias("first"),
                                   F.least(_day("end_ts") - 1, extent["last"]).alias("last"), levels.alias("levels")))
    edges = periods.withColumn("day", F.explode(F.array_distinct(F.array(_day("start_ts"), _day("end_ts")))))
    exact = points.withColumn("day", _day(ts)).join(edges, ["name", "day"]).where(F.col(ts).between(F.col("start_ts"), F.col("end_ts")))
    return exact.select("request_id", *totals).unionByName(blocks.join(whole, ["name", "level", "block"]).select("request_id", *totals))
