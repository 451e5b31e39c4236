"""Bloom-risk scoring of chlorophyll values.

The probability is a clamped linear ramp of chlorophyll; the level bins the
probability with right-closed intervals; the label is an independent
threshold on chlorophyll.  Missing (NULL or NaN) chlorophyll scores NULL in
all three, so a missing value is never mistaken for a low or a critical one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.timeparse import present

# Probability ramp: (chlorophyll - 5) / 15, held within [0.05, 0.95].
RAMP_OFFSET = 5.0
RAMP_SCALE = 15.0
PROB_FLOOR = 0.05
PROB_CEIL = 0.95

# Risk levels in rising order with the right-closed upper edge of each bin:
# low (0, 0.3], medium (0.3, 0.6], high (0.6, 0.8], critical (0.8, 1].
RISK_LEVELS = ["low", "medium", "high", "critical"]
RISK_EDGES = [0.0, 0.3, 0.6, 0.8, 1.0]

# Chlorophyll strictly above this value (mg/m3) is labelled a bloom.
BLOOM_THRESHOLD = 10.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bloom_probability(chl) -> Column:
    x = _col(chl)
    ramp = (x - F.lit(RAMP_OFFSET)) / F.lit(RAMP_SCALE)
    return F.when(present(x), F.least(F.lit(PROB_CEIL), F.greatest(F.lit(PROB_FLOOR), ramp)))


def risk_level(prob) -> Column:
    """Bin a probability; NULL/NaN or outside (0, 1] gives NULL."""
    p = _col(prob)
    expr = None
    for lo, hi, name in zip(RISK_EDGES[:-1], RISK_EDGES[1:], RISK_LEVELS):
        cond = (p > F.lit(lo)) & (p <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(present(p), expr)


def bloom_label(chl) -> Column:
    x = _col(chl)
    return F.when(present(x), (x > F.lit(BLOOM_THRESHOLD)).cast("int"))


def level_rank(level) -> Column:
    """1-based order of a level name (low = 1 .. critical = 4), NULL otherwise."""
    lv = _col(level)
    expr = None
    for i, name in enumerate(RISK_LEVELS, start=1):
        expr = F.when(lv == name, F.lit(i)) if expr is None else expr.when(lv == name, F.lit(i))
    return expr


def score(df: DataFrame, value: str = "chlorophyll_a") -> DataFrame:
    """Add ``bloom_probability``, ``risk_level`` and ``bloom_label``."""
    prob = bloom_probability(value)
    return df.withColumns({
        "bloom_probability": prob,
        "risk_level": risk_level(prob),
        "bloom_label": bloom_label(value),
    })


def level_table(spark: SparkSession) -> DataFrame:
    """The four levels with their order, for reports that list empty levels."""
    return spark.createDataFrame(
        [(name, i) for i, name in enumerate(RISK_LEVELS, start=1)],
        "risk_level string, level_ord int")
