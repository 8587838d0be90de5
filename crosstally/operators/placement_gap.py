"""The minimum reconciliation: platform requests against ad-server impressions.

Per ad-server placement of the crosswalk and day, the requested impressions of
its creatives against the placement's own impressions, without rich media.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions import discrepancy_pct


def ads_placement_gaps(mapping: DataFrame, dsp_daily: DataFrame, ads_daily: DataFrame) -> DataFrame:
    """One row per crosswalk ads placement and day with a line in either feed.

    A creative mapped under two placements counts in both; a missing side is 0.
    """
    bridge = (
        mapping.where(F.col("ads_id").isNotNull() & F.col("creative_id").isNotNull())
        .select("ads_id", "creative_id")
        .distinct()
    )
    placements = mapping.where(F.col("ads_id").isNotNull()).select("ads_id").distinct()
    dsp = dsp_daily.join(bridge, "creative_id").select("ads_id", "date", "dsp_requested")
    ads = ads_daily.join(placements, "ads_id", "left_semi").select("ads_id", "date", "ads_imps")
    both = dsp.unionByName(ads, allowMissingColumns=True)
    summed = both.groupBy("ads_id", "date").agg(
        F.coalesce(F.sum("dsp_requested"), F.lit(0.0)).alias("dsp_requested"),
        F.coalesce(F.sum("ads_imps"), F.lit(0.0)).alias("ads_imps"),
    )
    return summed.select(
        "ads_id",
        "date",
        "dsp_requested",
        "ads_imps",
        discrepancy_pct("dsp_requested", "ads_imps").alias("requested_vs_ads_pct"),
    )
