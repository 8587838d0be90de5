"""Reporting groups, their slices, and the bridge rows that attach feed lines.

A group is ``(group_kind, group_key)``: the kind says which crosswalk column
supplied the key, so an ads group ``900`` and a creative group ``900`` differ.
A slice is one daily series of a group, ``(group_kind, group_key, rm_id)``; an
ads group with rich-media placements fans out into one slice per placement.

Feeds are attached through flat bridge rows (slice, ID) and equi-joins, never
through list membership tests, so the join can shuffle and rebalance at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions import group_kind
from crosstally.operators.mapping import sorted_set

GROUP_ID = ("group_kind", "group_key")
SLICE_ID = ("group_kind", "group_key", "rm_id")


def _empty():
    return F.array().cast("array<string>")


def id_index(mapping: DataFrame) -> DataFrame:
    """One row per crosswalk ID and kind, from a single aggregation over the lines.

    Every line emits one row per non-NULL ID it carries, so one shuffle yields,
    per ``(kind, id)``: the distinct rm placements and creatives on its lines,
    the placements on its first line (least ``row_no``, blanks kept), and
    whether some line reports under it (``keys_group``: the ID is the line's
    group key and the kind its group kind).
    """
    line_kind = group_kind("ads_id", "rm_id", "creative_id")
    emitted = F.filter(
        F.array(
            *[
                F.when(F.col(column).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")))
                for kind, column in (("ads", "ads_id"), ("rm", "rm_id"), ("creative", "creative_id"))
            ]
        ),
        lambda x: x.isNotNull(),
    )
    rows = mapping.select(
        "row_no", "creative_id", "rm_id", "ads_id", line_kind.alias("line_kind"), F.explode(emitted).alias("e")
    )
    return rows.groupBy(F.col("e.kind").alias("kind"), F.col("e.id").alias("id")).agg(
        sorted_set("rm_id").alias("rm_ids"),
        sorted_set("creative_id").alias("creative_ids"),
        F.min_by(F.struct("rm_id", "ads_id"), "row_no").alias("first"),
        F.max(F.col("line_kind") == F.col("e.kind")).alias("keys_group"),
    )


def resolve_groups(mapping: DataFrame, rm_enabled: bool = True, index: DataFrame | None = None) -> DataFrame:
    """Every reporting group with its ads ID, rm placements and creatives.

    * ads group: ``ads_id`` is the key; rm placements and creatives from its lines.
    * rm group (lines without ads ID): ``ads_id`` from the rm placement's first
      line, possibly NULL; creatives from every line with that rm placement.
    * creative group (lines with only a creative): ads and rm placement from the
      creative's first line.

    With ``rm_enabled`` false (no rich-media feed) every rm list is empty, but rm
    groups still exist.
    """
    idx = index if index is not None else id_index(mapping)
    kind = F.col("kind")
    first_rm = F.when(F.col("first.rm_id").isNotNull(), F.array("first.rm_id")).otherwise(_empty())
    rm_ids = (
        F.when(kind == "ads", F.col("rm_ids")).when(kind == "rm", F.array("id")).otherwise(first_rm)
    )
    groups = idx.where("keys_group").select(
        kind.alias("group_kind"),
        F.col("id").alias("group_key"),
        F.when(kind == "ads", F.col("id")).otherwise(F.col("first.ads_id")).alias("ads_id"),
        (rm_ids if rm_enabled else _empty()).alias("rm_ids"),
        F.when(kind == "creative", F.array("id")).otherwise(F.col("creative_ids")).alias("creative_ids"),
    )
    return groups


def expand_slices(groups: DataFrame, mapping: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Fan groups out into slices.

    An ads group with rm placements gets one slice per placement, whose creatives
    are every creative mapped to that placement anywhere in the crosswalk. Every
    other group has one slice, with its single rm placement or NULL and the
    group's creatives. ``is_primary`` marks the first slice in rm string order,
    so that ads figures repeated on every slice can be counted once.

    The group's three block flags ride along.
    """
    idx = index if index is not None else id_index(mapping)
    fans_out = (F.col("group_kind") == "ads") & (F.size("rm_ids") > 0)
    flags = [
        (F.size("creative_ids") > 0).alias("show_dsp"),
        F.col("ads_id").isNotNull().alias("show_ads"),
        (F.size("rm_ids") > 0).alias("show_rm"),
    ]
    rm_creatives = idx.where(F.col("kind") == "rm").select(
        F.col("id").alias("rm_id"), F.col("creative_ids").alias("slice_creative_ids")
    )
    fanned = (
        groups.where(fans_out)
        .select(
            *GROUP_ID,
            "ads_id",
            F.posexplode("rm_ids").alias("pos", "rm_id"),
            *flags,
        )
        .join(rm_creatives, "rm_id")
        .select(
            *SLICE_ID,
            "ads_id",
            (F.col("pos") == 0).alias("is_primary"),
            F.col("slice_creative_ids").alias("creative_ids"),
            "show_dsp",
            "show_ads",
            "show_rm",
        )
    )
    single = groups.where(~fans_out).select(
        *GROUP_ID,
        F.try_element_at("rm_ids", F.lit(1)).alias("rm_id"),
        "ads_id",
        F.lit(True).alias("is_primary"),
        "creative_ids",
        *flags,
    )
    return fanned.unionByName(single)


def dsp_bridge(slices: DataFrame) -> DataFrame:
    """(slice, creative) rows: which platform lines each slice counts."""
    return slices.select(*SLICE_ID, F.explode("creative_ids").alias("creative_id"))


def ads_bridge(slices: DataFrame) -> DataFrame:
    """(slice, ads placement) rows; every slice of an ads group repeats its figures."""
    return slices.where(F.col("ads_id").isNotNull()).select(*SLICE_ID, "ads_id")


def rm_bridge(slices: DataFrame) -> DataFrame:
    """(slice, rm placement) rows."""
    return slices.where(F.col("rm_id").isNotNull()).select(*SLICE_ID, "rm_id")
