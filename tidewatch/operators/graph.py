"""Connected components over an edge table, and the two grouping jobs that
use them (bloom patches on the grid, spelling groups of locations).

Components are found by turning every component into a star.  Two steps take
turns: each node links its larger neighbours to the least node it knows, then
each node links its smaller neighbours and itself to the least of them.  Whole
trees are hooked together at once, so long chains shrink quickly whatever
their numbering, and the loop ends only when no edge changes.  Each step is an
aggregation and a join on the node; its result is written to the shared
checkpoint folder, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.geo import bucket_of, bucket_width
from tidewatch.operators.fuzzy import linked_texts
from tidewatch.operators.spatial import DEFAULT_RADIUS, sites_in_reach
from tidewatch.session import dealt, stored

#: Bloom cells that one task sends to the squares around them, on average.
TASK_CELLS = 100_000


def _least(edges: DataFrame) -> DataFrame:
    """Every edge with ``least``, the least neighbour of its ``src``."""
    return edges.join(edges.groupBy("src").agg(F.min("dst").alias("least")), "src")


def _to_larger(edges: DataFrame) -> DataFrame:
    """Edges (src > dst): each node links its larger neighbours to the least
    node among itself and all its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_least(both).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Edges (src > dst): each node links its smaller neighbours and itself to
    the least of them."""
    found = _least(edges)
    return (found.where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(found.select("src", F.col("least").alias("dst"))).distinct())


def component_stars(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(src, dst)`` to ``(id, label)`` for every node that is
    not itself the least of its component; ``label`` is that least node."""
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
        before = state
        edges = stored(_to_smaller(_to_larger(edges)), "edges")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and undirected ``edges(src, dst)`` to ``(id, label)``,
    where label is the least id of the node's component."""
    return (nodes.select("id").distinct().join(component_stars(edges), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def patch_cells(cells: DataFrame, threshold: float = 10.0, reach: float = 0.05) -> DataFrame:
    """The cells above ``threshold`` with the ``patch_key`` of the connected area
    they are in: cells of the same time step are adjacent when within ``reach``
    degrees in both latitude and longitude (diagonals included).  Candidate neighbours come from an equi-join on
    (time, bucket) with buckets at least ``reach`` wide, never all pairs."""
    hot = stored(cells.where(F.col("chl") > F.lit(threshold)).select(
        "obs_seq", "time", "latitude", "longitude", "chl"), "hot-cells")
    w = bucket_width(reach)
    square = [bucket_of(F.col("latitude"), w), bucket_of(F.col("longitude"), w)]
    a = hot.select(F.col("obs_seq").alias("src"), "time", F.col("latitude").alias("la"),
                   F.col("longitude").alias("lo"), square[0].alias("bi"), square[1].alias("bj"))
    # half of the squares around, as the other half would find the same pairs again
    ahead = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))]))
    b = dealt(hot, "obs_seq", TASK_CELLS).select("*", ahead.alias("step")).select(
        F.col("obs_seq").alias("dst"), "time", F.col("latitude").alias("lb"), F.col("longitude").alias("lob"),
        (square[0] + F.col("step.i")).alias("bi"), (square[1] + F.col("step.j")).alias("bj"),
        ((F.col("step.i") == 0) & (F.col("step.j") == 0)).alias("same"))
    edges = (a.join(b, ["time", "bi", "bj"])
             .where((~F.col("same") | (F.col("src") < F.col("dst"))) & (F.abs(F.col("la") - F.col("lb")) <= F.lit(reach))
                    & (F.abs(F.col("lo") - F.col("lob")) <= F.lit(reach)))
             .select("src", "dst"))
    comp = connected_components(hot.select(F.col("obs_seq").alias("id")), edges)
    return hot.join(comp.withColumnsRenamed({"id": "obs_seq", "label": "patch_key"}), "obs_seq")


def bloom_patches(cells: DataFrame, threshold: float = 10.0, reach: float = 0.05) -> DataFrame:
    """One row per connected area of ``patch_cells``."""
    return (patch_cells(cells, threshold, reach).groupBy("patch_key")
            .agg(F.first("time").alias("time"), F.count(F.lit(1)).alias("cells"),
                 F.max("chl").alias("chl_max"), F.avg("latitude").alias("centre_lat"),
                 F.avg("longitude").alias("centre_lon")))


def event_cells(cells: DataFrame, threshold: float = 10.0, reach: float = 0.05) -> DataFrame:
    """The cells of blooms followed through time, with their ``day`` and
    ``event_key``.  Patches of consecutive dates that share a cell position belong
    to one event, through merges and splits; a date without a patch ends it.  An
    event is named by its least ``patch_key``."""
    hot = stored(patch_cells(cells, threshold, reach).withColumn("day", F.to_date("time")), "patches")
    here = hot.select("latitude", "longitude", "day", F.col("patch_key").alias("src")).distinct()
    next_day = here.select("latitude", "longitude", F.date_sub("day", 1).alias("day"), F.col("src").alias("dst"))
    links = here.join(next_day, ["latitude", "longitude", "day"]).select("src", "dst")
    events = connected_components(hot.select(F.col("patch_key").alias("id")), links)
    return hot.join(events.withColumnsRenamed({"id": "patch_key", "label": "event_key"}), "patch_key")


def bloom_tracks(cells: DataFrame, threshold: float = 10.0, reach: float = 0.05) -> DataFrame:
    """One row per event of ``event_cells``: its span, patches, size and peak."""
    patches = event_cells(cells, threshold, reach).groupBy("event_key", "patch_key", "day").agg(
        F.count(F.lit(1)).alias("cells"), F.max("chl").alias("chl_max"))
    days = (patches.groupBy("event_key", "day").agg(F.count(F.lit(1)).alias("patches"), F.sum("cells").alias("cells"), F.max("chl_max").alias("chl_max")))
    return days.groupBy("event_key").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("patches").alias("patches"),
        F.sum("cells").alias("cell_days"), F.max("cells").alias("max_cells"), F.max("chl_max").alias("chl_max"))


def bloom_landfalls(cells: DataFrame, sites: DataFrame, radius: float = DEFAULT_RADIUS,
                    threshold: float = 10.0, reach: float = 0.05) -> DataFrame:
    """Which sites each event of ``event_cells`` came within ``radius`` degrees of:
    when, on how many days, how strongly, and how long after it was first seen."""
    blooms = stored(event_cells(cells, threshold, reach).select("event_key", "day", "latitude", "longitude", "chl"), "events")
    begun = blooms.groupBy("event_key").agg(F.min("day").alias("begun"))
    landed = sites_in_reach(blooms, sites, radius).groupBy("event_key", "site_id", "day").agg(F.max("chl").alias("chl")).groupBy(
        "event_key", "site_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                    F.count(F.lit(1)).alias("days"), F.max("chl").alias("chl_max"))
    return landed.join(begun, "event_key").withColumn("lead_days", F.date_diff("first_day", "begun")).drop("begun")


def incident_location_groups(incidents: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Spelling groups: distinct location texts linked when either direction
    of their similarity reaches ``cutoff``, grouped transitively.  group_key
    is the least text of the group."""
    texts = (incidents.select(F.col("locationText").alias("location_text"))
             .where(F.col("location_text").isNotNull()).distinct())
    texts = stored(texts, "texts")
    comp = connected_components(texts.select(F.col("location_text").alias("id")), linked_texts(texts, cutoff))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "label")
            .select(F.col("id").alias("location_text"), F.col("label").alias("group_key"), "group_size"))
