"""Nearest-site assignment and site-catalog geometry.

Sites are compared by planar distance in raw degrees.  A cell goes to the
nearest catalog site if that site is strictly closer than the radius (ties to
the lower ``site_ord``), otherwise to open water.  Missing coordinates give
open water.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import bucket_of, bucket_width, planar_distance
from tidewatch.operators.catalog import MAX_BROADCAST_ROWS, fits_broadcast

DEFAULT_RADIUS = 0.5
OPEN_WATER_ID = "S999"
OPEN_WATER_NAME = "Open Water"

SITE_FIELDS = ["site_ord", "site_id", "site_name", "site_lat", "site_lon"]

# Square size (degrees, a power of two) for the exact nearest-site search of
# ``nearest_site_positions``: small squares keep few candidates per square.
NEAREST_BUCKET = 0.25


def site_candidates(sites: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Bucket the plane into squares at least ``radius`` wide and list, per
    bucket and in ``site_ord`` order, every site whose own bucket is one of
    its 3 x 3 neighbours.  Any site strictly within ``radius`` of a point is
    among the candidates of the point's bucket, so the nearest site within
    the radius is found exactly.  Rows: at most nine per site."""
    w = bucket_width(radius)
    offsets = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    return (sites.select(*SITE_FIELDS,
                         bucket_of(F.col("site_lat"), w).alias("_bi"),
                         bucket_of(F.col("site_lon"), w).alias("_bj"),
                         F.explode(offsets).alias("_di"))
            .select("*", F.explode(offsets).alias("_dj"))
            .select(*SITE_FIELDS, (F.col("_bi") + F.col("_di")).alias("_cbi"),
                    (F.col("_bj") + F.col("_dj")).alias("_cbj"))
            .groupBy("_cbi", "_cbj")
            .agg(F.array_sort(F.collect_list(F.struct(*SITE_FIELDS))).alias("_cands")))


def _best(cands: Column, lat: Column, lon: Column) -> Column:
    """The nearest candidate of an array sorted by ``site_ord``, with its
    distance.  Only a plain array of distances is built per row; the first
    position holding the least distance is the nearest site with the lowest
    ``site_ord`` (distances are compared exactly, as computed)."""
    dists = F.transform(cands, lambda s: planar_distance(lat, lon, s["site_lat"], s["site_lon"]))
    least = F.array_min(dists)
    site = F.element_at(cands, F.array_position(dists, least).cast("int"))
    return F.struct(least.alias("distance"), site["site_id"].alias("site_id"),
                    site["site_name"].alias("site_name"))


def assign_nearest_site(df: DataFrame, sites: DataFrame, radius: float = DEFAULT_RADIUS,
                        lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``site_id`` and ``site_name`` to every row of ``df``.

    The candidate table (at most nine rows per site) is broadcast after a
    size check, so the big side is never shuffled and each row measures only
    the few sites near it; a catalog too large to broadcast is joined by
    bucket with a shuffle instead.  Every input row is kept."""
    w = bucket_width(radius)
    cands = site_candidates(sites, radius)
    if fits_broadcast(sites, MAX_BROADCAST_ROWS // 9):
        cands = F.broadcast(cands)
    keyed = df.withColumns({"_cbi": bucket_of(F.col(lat), w), "_cbj": bucket_of(F.col(lon), w)})
    joined = keyed.join(cands, ["_cbi", "_cbj"], "left")
    best = _best(F.col("_cands"), F.col(lat), F.col(lon))
    near = best["distance"] < F.lit(radius)
    return (joined.withColumn("_best", best)
            .withColumns({
                "site_id": F.when(near, F.col("_best.site_id")).otherwise(F.lit(OPEN_WATER_ID)),
                "site_name": F.when(near, F.col("_best.site_name")).otherwise(F.lit(OPEN_WATER_NAME)),
            })
            .drop("_cbi", "_cbj", "_cands", "_best"))


def sites_in_reach(df: DataFrame, sites: DataFrame, radius: float = DEFAULT_RADIUS,
                   lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Each row of ``df`` once for every site closer than ``radius``, with its
    ``site_id``.  Rows meet only the sites of the squares around them."""
    w = bucket_width(radius)
    cands = site_candidates(sites, radius)
    if fits_broadcast(sites, MAX_BROADCAST_ROWS // 9):
        cands = F.broadcast(cands)
    keyed = df.withColumns({"_cbi": bucket_of(F.col(lat), w), "_cbj": bucket_of(F.col(lon), w)})
    near = F.filter("_cands", lambda s: planar_distance(F.col(lat), F.col(lon), s["site_lat"], s["site_lon"]) < F.lit(radius))
    return keyed.join(cands, ["_cbi", "_cbj"]).select(*[F.col(c) for c in df.columns], F.explode(near["site_id"]).alias("site_id"))


def site_array(sites: DataFrame) -> Column:
    """The whole catalog as one array value, evaluated once as a scalar
    subquery and shipped with the plan.  A catalog of monitoring sites does not
    grow with the measurements."""
    return sites.agg(F.array_sort(F.collect_list(F.struct(*SITE_FIELDS)))).scalar()


def _bucket_candidates(buckets: DataFrame, sites: DataFrame, width: float) -> DataFrame:
    """Per square bucket, the sites that can be nearest to some point in it.

    With ``D`` the least, over all sites, of a site's farthest distance to the
    square, any point's nearest site lies within ``D`` of it, so only sites
    whose closest distance to the square is at most ``D`` can win.  The test
    keeps a small margin, which only ever adds candidates; the exact choice is
    made per point afterwards.  Work is buckets x sites, independent of the
    number of points."""
    lo_i, lo_j = F.col("_bi") * F.lit(width), F.col("_bj") * F.lit(width)
    hi_i, hi_j = lo_i + F.lit(width), lo_j + F.lit(width)

    def far(s):
        dlat = F.greatest(F.abs(s["site_lat"] - lo_i), F.abs(s["site_lat"] - hi_i))
        dlon = F.greatest(F.abs(s["site_lon"] - lo_j), F.abs(s["site_lon"] - hi_j))
        return F.sqrt(dlat * dlat + dlon * dlon)

    def near(s):
        dlat = F.greatest(lo_i - s["site_lat"], F.lit(0.0), s["site_lat"] - hi_i)
        dlon = F.greatest(lo_j - s["site_lon"], F.lit(0.0), s["site_lon"] - hi_j)
        return F.sqrt(dlat * dlat + dlon * dlon)

    every = F.col("_sites")
    bound = F.array_min(F.transform(every, far)) + F.lit(1e-9)
    # the one-element transform binds the bound once per bucket; written as
    # a separate column, the optimizer would inline it into the filter and
    # recompute it for every site
    cands = F.transform(F.array(bound), lambda b: F.filter(every, lambda s: near(s) <= b))[0]
    return (buckets.withColumn("_sites", site_array(sites))
            .select("_bi", "_bj", cands.alias("_cands")))


def nearest_site_positions(cells: DataFrame, sites: DataFrame,
                           radius: float = DEFAULT_RADIUS) -> DataFrame:
    """One row per distinct (latitude, longitude) with the nearest catalog
    site and the least distance to any site, active or not.

    Positions are de-duplicated first (partial aggregation before the
    shuffle); their number is set by the grid geometry, not by time.  Each
    position is then compared only with the candidates of its bucket (see
    ``_bucket_candidates``), which are exact for the nearest site and its
    distance."""
    w = NEAREST_BUCKET
    pos = (cells.select("latitude", "longitude").distinct()
           .withColumns({"_bi": bucket_of(F.col("latitude"), w), "_bj": bucket_of(F.col("longitude"), w)}))
    cands = _bucket_candidates(pos.select("_bi", "_bj").distinct()
                               .where(F.col("_bi").isNotNull() & F.col("_bj").isNotNull()), sites, w)
    best = _best(F.col("_cands"), F.col("latitude"), F.col("longitude"))
    near = F.coalesce(best["distance"] < F.lit(radius), F.lit(False))
    return pos.join(cands, ["_bi", "_bj"], "left").withColumn("_best", best).select(
        "latitude", "longitude",
        F.when(near, F.col("_best.site_id")).otherwise(F.lit(OPEN_WATER_ID)).alias("site_id"),
        F.when(near, F.col("_best.site_name")).otherwise(F.lit(OPEN_WATER_NAME)).alias("site_name"),
        F.col("_best.distance").alias("distance"))


def overlapping_sites(sites: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Pairs of sites closer than twice the radius (their catchments overlap),
    each pair once with ``site_a`` the lower ``site_ord``.  A bucket self-join
    on squares of the pair distance replaces an all-pairs comparison."""
    reach = 2 * radius
    w = bucket_width(reach)
    offsets = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    a = sites.select(F.col("site_ord").alias("ord_a"), F.col("site_id").alias("site_a"),
                     F.col("site_lat").alias("lat_a"), F.col("site_lon").alias("lon_a"),
                     bucket_of(F.col("site_lat"), w).alias("bi"),
                     bucket_of(F.col("site_lon"), w).alias("bj"))
    b = (sites.select(F.col("site_ord").alias("ord_b"), F.col("site_id").alias("site_b"),
                      F.col("site_lat").alias("lat_b"), F.col("site_lon").alias("lon_b"),
                      bucket_of(F.col("site_lat"), w).alias("bi0"),
                      bucket_of(F.col("site_lon"), w).alias("bj0"),
                      F.explode(offsets).alias("di"))
         .select("*", F.explode(offsets).alias("dj"))
         .withColumns({"bi": F.col("bi0") + F.col("di"), "bj": F.col("bj0") + F.col("dj")})
         .drop("bi0", "bj0", "di", "dj"))
    pairs = a.join(b, ["bi", "bj"]).where(F.col("ord_a") < F.col("ord_b"))
    dist = planar_distance(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (pairs.withColumn("distance", dist).where(F.col("distance") < F.lit(reach))
            .select("site_a", "site_b", "distance"))
