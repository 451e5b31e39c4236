"""A daily map of bloom risk with as few holes as the deliveries allow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.scoring import score
from tidewatch.operators.catalog import maybe_broadcast
from tidewatch.operators.grid import DAILY_PRODUCT, cloud_gap_fill, subset_cells
from tidewatch.operators.spatial import assign_nearest_site
from tidewatch.sources.grid import DEFAULT_AS_OF


def complete_risk_map(tiles: DataFrame, products: DataFrame, sites: DataFrame, product: str = DAILY_PRODUCT,
                      as_of: str = DEFAULT_AS_OF, longest_gap: float = 30.0) -> DataFrame:
    """Every cell of the daily product, scored by the best value there is for it;
    ``source`` tells which: the observed one, one interpolated between clear days at
    most ``longest_gap`` apart, or that of the most preferred monthly product with
    a value at the same position in the same month.  Land has none.

    Monthly values are brought down to one per position and month before they
    are joined."""
    monthly_ids = maybe_broadcast(products.where(F.col("cadence") == "P1M").select("product_id", "priority"))
    at = ["latitude", "longitude", "month"]
    month = F.trunc(F.to_date("time"), "month")
    monthly = (subset_cells(tiles, as_of, keep_missing=False).join(monthly_ids, "product_id").withColumn("month", month)
               .groupBy(*at).agg(F.min_by(F.struct("chl", "product_id"), F.struct("priority", "obs_seq")).alias("monthly")))
    daily = cloud_gap_fill(tiles, product, as_of).withColumn("month", month)
    own = F.col("chl").isNotNull() & (~F.col("filled") | (F.col("gap_days") <= longest_gap))
    valued = daily.join(monthly, at, "left").select(
        "obs_seq", "time", "latitude", "longitude", F.when(own, F.col("chl")).otherwise(F.col("monthly.chl")).alias("chlorophyll_a"),
        F.when(own, F.when(F.col("filled"), "interpolated").otherwise("observed")).otherwise(F.col("monthly.product_id")).alias("source"))
    return score(assign_nearest_site(valued, sites)).drop("site_name")
