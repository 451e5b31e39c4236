"""Repeatable normal draws keyed by row, independent of partitioning.

Values come from Box-Muller over uniforms read from an md5 digest of the
seed and the row key; the same seed, column and key always give the same
draw, on any cluster layout and on every retry of a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Covariate names with the (mean, standard deviation) of their synthetic fill.
COVARIATE_NORMALS = {
    "sst": (14.0, 2.0),
    "turbidity": (3.0, 1.0),
    "salinity": (34.0, 1.0),
}


def _uniform(seed: int, column: str, k: int, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.lit(str(k)), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 32))


def normal_draw(seed: int, column: str, key, mean: float, sd: float) -> Column:
    """A N(mean, sd) draw determined by (seed, column, key), rounded to 6 places."""
    k = F.col(key) if isinstance(key, str) else key
    u1 = _uniform(seed, column, 1, k)
    u2 = _uniform(seed, column, 2, k)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.round(F.lit(mean) + F.lit(sd) * z, 6)


def _digest_uniform(digest: Column, k: int) -> Column:
    h = F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 32))


def covariate_draws(seed: int, key) -> dict[str, Column]:
    """One draw per covariate of ``COVARIATE_NORMALS`` for the row ``key``.

    A single md5 of ``seed:key`` gives four 32-bit uniforms; Box-Muller turns
    each pair into two independent standard normals (cosine and sine), so
    three covariates cost one digest per row instead of one per uniform.
    Draws are rounded to 6 places."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), k.cast("string")))
    u = [_digest_uniform(digest, i) for i in range(4)]
    r1 = F.sqrt(F.lit(-2.0) * F.log(u[0]))
    r2 = F.sqrt(F.lit(-2.0) * F.log(u[2]))
    t1 = F.lit(2.0 * math.pi) * u[1]
    t2 = F.lit(2.0 * math.pi) * u[3]
    z = [r1 * F.cos(t1), r1 * F.sin(t1), r2 * F.cos(t2), r2 * F.sin(t2)]
    return {name: F.round(F.lit(mean) + F.lit(sd) * z[i], 6)
            for i, (name, (mean, sd)) in enumerate(COVARIATE_NORMALS.items())}
