"""Gaps between feeds, group totals, block masking and the report rows.

A block is the set of columns of one feed. It shows for a group when the group
has an ID of that kind (creatives, ads ID, rm placements), even with no data.
Hidden blocks are NULL in the detail; gaps need both of their blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.config import (
    ALL_METRICS,
    BLOCK_OF_METRIC,
    COMPARISONS,
    FEEDS,
    SUMMARY_GAPS,
    SUMMARY_TOTALS,
)
from crosstally.functions import discrepancy_pct_sql, id_label, rounded_pct_sql
from crosstally.operators.groups import GROUP_ID, SLICE_ID

DETAIL_COLUMNS = (
    "group_kind",
    "group_key",
    "is_total",
    "date",
    "creative_ids",
    "ads_id",
    "rm_id",
    *ALL_METRICS,
    *(c.name for c in COMPARISONS),
)

SUMMARY_COLUMNS = (
    "group_kind",
    "group_key",
    "is_empty",
    "ads_present",
    "rm_present",
    "dsp_present",
    *SUMMARY_TOTALS,
    *SUMMARY_GAPS,
)

ALL_OPTIONAL = frozenset(m for spec in FEEDS.values() for m in spec.optional)


def _gap_columns(rounded: bool) -> list[Column]:
    pct = rounded_pct_sql if rounded else discrepancy_pct_sql
    return [F.expr(f"{pct(c.base, c.other)} AS {c.name}") for c in COMPARISONS]


def daily_gaps(df: DataFrame) -> list[Column]:
    """The ten unrounded gaps on daily rows; NULL where the base is 0."""
    return _gap_columns(rounded=False)


def daily_comparisons(aligned: DataFrame) -> DataFrame:
    return aligned.select(*SLICE_ID, "date", *daily_gaps(aligned))


def _show(metric: str, optional_present: frozenset[str]) -> str:
    """SQL condition under which ``metric`` shows: its block shows and, for an
    optional counter, the input carried its column."""
    if metric in ALL_OPTIONAL and metric not in optional_present:
        return "false"
    return f"show_{BLOCK_OF_METRIC[metric]}"


def masked(optional_present: frozenset[str]) -> list[Column]:
    """Metrics and gaps with hidden blocks set to NULL."""
    metrics = [F.expr(f"CASE WHEN {_show(m, optional_present)} THEN {m} END AS {m}") for m in ALL_METRICS]
    gaps = [
        F.expr(f"CASE WHEN show_{a} AND show_{b} THEN {c.name} END AS {c.name}")
        for c in COMPARISONS
        for a, b in [c.blocks]
    ]
    return metrics + gaps


def any_shown_nonzero(optional_present: frozenset[str]) -> Column:
    """True when some shown metric of the row is not 0 (negatives count)."""
    return F.expr(" OR ".join(f"({_show(m, optional_present)} AND {m} <> 0)" for m in ALL_METRICS))


def group_totals(aligned_slices: DataFrame, by: tuple[str, ...] = GROUP_ID) -> DataFrame:
    """Per group, or per ``by``: dsp and rm summed over all slices, ads counted once.

    Every slice of an ads group repeats the ads figures, so they are taken from
    the primary slice only: a plain sum over slices would count them once per
    slice. Gaps are ratios of these sums, rounded to 2 places (ties to even).
    Input is the aligned frame with the slice attributes of ``expand_slices``.
    """
    sums = [
        F.expr(
            f"coalesce(sum(CASE WHEN is_primary THEN {m} END), 0D) AS {m}"
            if BLOCK_OF_METRIC[m] == "ads"
            else f"coalesce(sum({m}), 0D) AS {m}"
        )
        for m in ALL_METRICS
    ]
    totals = aligned_slices.groupBy(*by).agg(*sums, F.expr("sum(ads_lines) > 0 AS ads_present"))
    return totals.select(*by, *ALL_METRICS, *_gap_columns(rounded=True), "ads_present")


def detail_daily_rows(aligned_slices: DataFrame, optional_present: frozenset[str]) -> DataFrame:
    """Daily detail rows: gaps, masking, and the all-zero rows dropped."""
    with_gaps = aligned_slices.select("*", *daily_gaps(aligned_slices))
    return with_gaps.where(any_shown_nonzero(optional_present)).select(
        *GROUP_ID,
        F.lit(False).alias("is_total"),
        "date",
        F.col("creative_label").alias("creative_ids"),
        "ads_id",
        "rm_id",
        *masked(optional_present),
    )


def detail_total_rows(totals: DataFrame, groups: DataFrame, optional_present: frozenset[str]) -> DataFrame:
    """One total row per group that has data, masked like its daily rows.

    Its label lists the group's creatives; its rm placement is NULL for a
    fanned-out ads group and the single slice's placement otherwise.
    """
    attrs = groups.select(
        *GROUP_ID,
        "ads_id",
        id_label("creative_ids").alias("creative_ids"),
        F.when(F.col("group_kind") == "ads", F.lit(None).cast("string"))
        .otherwise(F.try_element_at("rm_ids", F.lit(1)))
        .alias("rm_id"),
        (F.size("creative_ids") > 0).alias("show_dsp"),
        F.col("ads_id").isNotNull().alias("show_ads"),
        (F.size("rm_ids") > 0).alias("show_rm"),
    )
    return totals.drop("ads_present").join(attrs, list(GROUP_ID)).select(
        *GROUP_ID,
        F.lit(True).alias("is_total"),
        F.lit(None).cast("date").alias("date"),
        "creative_ids",
        "ads_id",
        "rm_id",
        *masked(optional_present),
    )


def summary(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per group, empty groups included, with unmasked totals and 8 gaps.

    A group has totals exactly when it has at least one slice-day, so a missing
    totals row marks an empty group, which shows zeros and NULL gaps.
    """
    joined = groups.join(totals.withColumn("has_rows", F.lit(True)), list(GROUP_ID), "left")
    return joined.select(
        *GROUP_ID,
        F.col("has_rows").isNull().alias("is_empty"),
        F.coalesce("ads_present", F.lit(False)).alias("ads_present"),
        (F.size("rm_ids") > 0).alias("rm_present"),
        (F.size("creative_ids") > 0).alias("dsp_present"),
        *[F.expr(f"coalesce({m}, 0D) AS {m}") for m in SUMMARY_TOTALS],
        *SUMMARY_GAPS,
    )


def source_presence(groups: DataFrame, ads_daily: DataFrame) -> DataFrame:
    """Per group: ads feed has dated lines for its ads ID; it has rm placements; creatives."""
    ads_ids = ads_daily.select(F.col("ads_id").alias("present_ads_id")).distinct()
    return groups.join(ads_ids, F.col("ads_id") == F.col("present_ads_id"), "left").select(
        *GROUP_ID,
        F.col("present_ads_id").isNotNull().alias("ads_present"),
        (F.size("rm_ids") > 0).alias("rm_present"),
        (F.size("creative_ids") > 0).alias("dsp_present"),
    )
