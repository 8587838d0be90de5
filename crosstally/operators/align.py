"""Aligning the three feeds per slice and day.

The reference design left-joins each feed onto a per-group date spine. Here all
groups go through one plan: each feed's daily rows join their bridge, the three
results are stacked, and one aggregate per (slice, day) both builds the spine
and zero-fills the feeds that sent nothing. That is one shuffle for the
alignment instead of a chain of full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import ALL_METRICS, FEEDS
from crosstally.operators.groups import SLICE_ID, ads_bridge, dsp_bridge, rm_bridge

LINE_COUNTS = ("dsp_lines", "ads_lines", "rm_lines")


def attach_feed(daily: DataFrame, bridge: DataFrame, feed: str) -> DataFrame:
    """Each slice's daily rows of one feed (an inner equi-join on the feed's ID)."""
    spec = FEEDS[feed]
    return daily.join(bridge, spec.key).select(
        *SLICE_ID,
        "date",
        *spec.output_metrics,
        F.col("n_lines").alias(f"{feed}_lines"),
    )


def attached_rows(slices: DataFrame, dsp: DataFrame, ads: DataFrame, rm: DataFrame) -> DataFrame:
    """All feeds' daily rows attached to slices, stacked with NULL for other feeds."""
    parts = [
        attach_feed(dsp, dsp_bridge(slices), "dsp"),
        attach_feed(ads, ads_bridge(slices), "ads"),
        attach_feed(rm, rm_bridge(slices), "rm"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked


def align(slices: DataFrame, dsp: DataFrame, ads: DataFrame, rm: DataFrame) -> DataFrame:
    """One row per slice and day on which any feed has a line for the slice.

    Each metric is the slice's sum that day, 0 where the feed sent nothing;
    ``*_lines`` count the attached feed lines. Inputs are daily aggregates with
    ``n_lines`` (see :func:`crosstally.operators.daily.feed_daily`).
    """
    stacked = attached_rows(slices, dsp, ads, rm)
    sums = [F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in ALL_METRICS]
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LINE_COUNTS]
    return stacked.groupBy(*SLICE_ID, "date").agg(*sums, *counts)


def slice_date_spine(aligned: DataFrame) -> DataFrame:
    """The days each slice reports: those seen in any of its feeds, not a calendar."""
    return aligned.select(*SLICE_ID, "date")
