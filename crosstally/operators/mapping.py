"""Crosswalk lookups: member lists, first-line parents, group keys and conflicts.

The crosswalk grows with the number of campaigns and need not be small, so
every lookup is a distributed aggregate or join; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions import group_key, group_kind

def _blank():
    """Normalized IDs are never empty, so the empty string stands for a blank
    wherever blanks must count as a value of their own."""
    return F.lit("")


def sorted_set(col: str):
    """Distinct non-NULL values in plain string order (``10`` before ``9``)."""
    return F.array_sort(F.collect_set(col))


def member_lists(mapping: DataFrame, parent: str, child: str, alias: str | None = None) -> DataFrame:
    """For each non-NULL ``parent``, the distinct non-NULL ``child`` values of its lines."""
    return mapping.where(F.col(parent).isNotNull()).groupBy(parent).agg(sorted_set(child).alias(alias or f"{child}s"))


def ads_rm_members(mapping: DataFrame) -> DataFrame:
    return member_lists(mapping, "ads_id", "rm_id", "rm_ids")


def ads_creative_members(mapping: DataFrame) -> DataFrame:
    return member_lists(mapping, "ads_id", "creative_id", "creative_ids")


def rm_creative_members(mapping: DataFrame) -> DataFrame:
    return member_lists(mapping, "rm_id", "creative_id", "creative_ids")


def creative_first_placement(mapping: DataFrame) -> DataFrame:
    """Each creative's placements as written on its first line (least ``row_no``).

    A blank on that line stays NULL even when a later line has a value.
    """
    first = F.min_by(F.struct("rm_id", "ads_id"), "row_no")
    return (
        mapping.where(F.col("creative_id").isNotNull())
        .groupBy("creative_id")
        .agg(F.min("row_no").alias("first_row_no"), first.alias("first"))
        .select("creative_id", "first_row_no", "first.rm_id", "first.ads_id")
    )


def rm_first_ads(mapping: DataFrame) -> DataFrame:
    """Each rich-media placement's ad-server placement on its first line."""
    first = F.min_by(F.struct("ads_id"), "row_no")
    return (
        mapping.where(F.col("rm_id").isNotNull())
        .groupBy("rm_id")
        .agg(F.min("row_no").alias("first_row_no"), first.alias("first"))
        .select("rm_id", "first_row_no", "first.ads_id")
    )


def mapping_group_keys(mapping: DataFrame) -> DataFrame:
    """Every line's reporting group: kind and key, NULL on all-blank lines."""
    return mapping.select(
        "row_no",
        group_kind("ads_id", "rm_id", "creative_id").alias("group_kind"),
        group_key("ads_id", "rm_id", "creative_id").alias("group_key"),
    )


def mapping_warnings(mapping: DataFrame) -> DataFrame:
    """Creatives mapped to more than one rm or ads value, a blank counting as one."""
    return (
        mapping.where(F.col("creative_id").isNotNull())
        .groupBy("creative_id")
        .agg(
            F.count_distinct(F.coalesce("rm_id", _blank())).alias("rm_count"),
            F.count_distinct(F.coalesce("ads_id", _blank())).alias("ads_count"),
        )
        .where((F.col("rm_count") > 1) | (F.col("ads_count") > 1))
    )


def shared_rm_placements(mapping: DataFrame) -> DataFrame:
    """Rich-media placements whose lines carry more than one ads value (blank included)."""
    return (
        mapping.where(F.col("rm_id").isNotNull())
        .groupBy("rm_id")
        .agg(
            F.count_distinct(F.coalesce("ads_id", _blank())).alias("n_ads_values"),
            sorted_set("ads_id").alias("ads_ids"),
            F.max(F.col("ads_id").isNull()).alias("has_blank_ads"),
        )
        .where(F.col("n_ads_values") > 1)
    )
