"""Daily feed aggregates: one row per normalized ID and day.

This is the first and biggest reduction of the pipeline. It runs as a partial
(map-side) hash aggregate before the shuffle, so a hot ID that holds a large
share of the lines still ends up as one row per day before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import FEEDS, FeedSpec


def feed_daily(
    conformed: DataFrame, spec: FeedSpec, with_lineage: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Sum each counter per (key, date); repeated lines add up, nothing is deduplicated.

    Lines with a NULL key or no parsed day are left out. With ``with_lineage``
    the result also has ``n_lines`` and ``last_loaded_at``; ``by`` names more columns to
    keep apart.
    """
    sums = [F.sum(m).alias(m) for m in spec.output_metrics]
    extra = [F.count(F.lit(1)).alias("n_lines"), F.max("loaded_at").alias("last_loaded_at")] if with_lineage else []
    return (
        conformed.where(F.col("date").isNotNull() & F.col(spec.key).isNotNull())
        .groupBy(spec.key, "date", *by)
        .agg(*sums, *extra)
    )


def dsp_daily(conformed: DataFrame, with_lineage: bool = False) -> DataFrame:
    return feed_daily(conformed, FEEDS["dsp"], with_lineage)


def ads_daily(conformed: DataFrame, with_lineage: bool = False) -> DataFrame:
    return feed_daily(conformed, FEEDS["ads"], with_lineage)


def rm_daily(conformed: DataFrame, with_lineage: bool = False) -> DataFrame:
    return feed_daily(conformed, FEEDS["rm"], with_lineage)
