"""Why the feeds' figures differ: shifted days, missing crosswalk lines, new levels, shared creatives, changing IDs.

Each job takes a session and the folder of input tables, like those of :mod:`crosstally.plans.queries`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.config import FEEDS
from crosstally.functions import discrepancy_pct, group_kind
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators.apportion import apportion
from crosstally.operators.compare import group_totals
from crosstally.operators.outages import overlapping_outages, silent_periods
from crosstally.operators.placement_gap import ads_placement_gaps
from crosstally.operators.series import day_shifts, level_shifts, similar_series
from crosstally.operators.sketches import daily_summaries, estimate, in_period
from crosstally.plans.inputs import load_inputs
from crosstally.plans.reconcile import join_slices, reconcile
from crosstally.sources import sinks
from crosstally.sources.conform import dated

GROUP = gr.GROUP_ID
#: How alike the daily volumes of a creative and of a placement's surplus must be.
MIN_SIMILARITY = 0.9


def feed_day_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad-server placement, by how many days its figures follow the platform's.

    A feed that books impressions on another day, for instance in another time zone, makes gaps on every
    day that cancel out in the total.
    """
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report", "ads_report"))
    gaps = ads_placement_gaps(inputs.mapping, dl.dsp_daily(inputs.feed(spark, "dsp")), dl.ads_daily(inputs.feed(spark, "ads")))
    rows = sinks.written(gaps.select("ads_id", "date", "dsp_requested", "ads_imps"), sinks.new_run_folder(spark, "feed_day_shift"))
    return day_shifts(rows, "ads_id", "dsp_requested", "ads_imps")


def suggest_crosswalk_lines(mapping: DataFrame, dsp_daily: DataFrame, ads_daily: DataFrame, folder: str) -> DataFrame:
    """Creatives that the crosswalk lacks, with the ad-server placements that seem to count them.

    A placement's surplus is what it counts beyond the requests of its own creatives. Where a missing
    creative's days match it, a crosswalk line between the two is probably missing. The daily series are
    written to ``folder``.
    """
    known = mapping.where("creative_id IS NOT NULL").select("creative_id").distinct()
    missing = dsp_daily.join(known, "creative_id", "left_anti").select("creative_id", "date", F.col("dsp_requested").alias("volume"))
    lines = mapping.where("creative_id IS NOT NULL AND ads_id IS NOT NULL").select("creative_id", "ads_id").distinct()
    counted = dsp_daily.join(lines, "creative_id").select("ads_id", "date", (-F.col("dsp_requested")).alias("volume"))
    surplus = ads_daily.select("ads_id", "date", F.col("ads_imps").alias("volume")).unionByName(counted)
    surplus = surplus.groupBy("ads_id", "date").agg(F.sum("volume").alias("volume"))
    series = sinks.written(missing, f"{folder}/missing"), sinks.written(surplus, f"{folder}/surplus")
    return similar_series(*series, "creative_id", "ads_id", MIN_SIMILARITY)


def gap_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a group's gap between platform and ad server moved to a lasting new level."""
    report = reconcile(spark, load_inputs(spark, tables_dir))
    days = group_totals(join_slices(report.aligned, report.slices).where("show_dsp AND show_ads"), by=(*GROUP, "date"))
    gaps = days.select(*GROUP, "date", discrepancy_pct("dsp_requested", "ads_imps").alias("gap"))
    return level_shifts(gaps, GROUP, "gap")


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silent periods of each feed per slice, with those of other feeds that they overlap.

    A campaign that was paused is silent in all feeds, lost data in one.
    """
    aligned = reconcile(spark, load_inputs(spark, tables_dir)).aligned
    return overlapping_outages(sinks.written(silent_periods(aligned), sinks.new_run_folder(spark, "feed_outages")))


def apportioned_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's platform volume, and its share when volume that several groups count is split.

    Shares follow what the ad server counts for the groups. One more row, without a group, holds the volume
    that no group counts, so the shares add up to the feed's total.
    """
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report", "ads_report"))
    folder = sinks.new_run_folder(spark, "apportioned_volume")
    index = gr.id_index(inputs.mapping)
    groups = sinks.written(gr.resolve_groups(inputs.mapping, index=index), f"{folder}/groups")
    counted = gr.dsp_bridge(gr.expand_slices(groups, inputs.mapping, index=index)).select(*GROUP, "creative_id").distinct()
    members = sinks.written(counted, f"{folder}/counted")
    volumes = sinks.written(
        dated(inputs.feed(spark, "dsp")).groupBy("creative_id").agg(F.sum("dsp_requested").alias("volume")), f"{folder}/volumes"
    )
    imps = dated(inputs.feed(spark, "ads")).groupBy("ads_id").agg(F.sum("ads_imps").alias("target"))
    targets = groups.select(*GROUP, "ads_id").join(imps, "ads_id")
    shares = apportion(members, volumes, targets, GROUP, "creative_id", folder)
    every = groups.select(*GROUP).join(shares, list(GROUP), "left")
    uncounted = volumes.join(members.select("creative_id").distinct(), "creative_id", "left_anti").agg(F.sum("volume").alias("counted"))
    nowhere = uncounted.select(*[F.lit(None).cast("string").alias(c) for c in GROUP], "counted", F.col("counted").alias("apportioned"))
    return every.unionByName(nowhere).select(
        *GROUP,
        F.coalesce("counted", F.lit(0.0)).alias("counted_requested"),
        F.coalesce("apportioned", F.lit(0.0)).alias("apportioned_requested"),
    )


def store_daily_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary of the IDs of every feed and day, written to a new run folder: feed, date, n_lines, ids."""
    inputs = load_inputs(spark, tables_dir)
    parts = [daily_summaries(inputs.feed(spark, name), spec.key).withColumn("feed", F.lit(name)) for name, spec in FEEDS.items()]
    return sinks.written(reduce(DataFrame.unionByName, parts), sinks.new_run_folder(spark, "daily_ids"))


def distinct_ids_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and week, about how many IDs were active, stayed from the week before, joined or left."""
    weeks = in_period(store_daily_ids(spark, tables_dir), F.date_trunc("week", "date").cast("date"), "feed")
    weeks = weeks.withColumnRenamed("period", "week_start")
    before = weeks.select("feed", F.date_add("week_start", 7).alias("week_start"), F.col("ids").alias("before"))
    both = weeks.join(before, ["feed", "week_start"], "left")
    seen = lambda known, otherwise: F.when(F.col("before").isNotNull(), known).otherwise(otherwise)
    return both.select(
        "feed",
        "week_start",
        "n_lines",
        estimate(F.col("ids")).alias("active_ids"),
        seen(estimate(F.theta_intersection("ids", "before")), 0.0).alias("kept_ids"),
        seen(estimate(F.theta_difference("ids", "before")), estimate(F.col("ids"))).alias("new_ids"),
        seen(estimate(F.theta_difference("before", "ids")), 0.0).alias("gone_ids"),
    )


def volume_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform volume by exchange, week and group kind, with all subtotals; NULL stands for all.

    A line counts once, under the kind of group that its creative's first crosswalk line reports to.
    """
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report",), keep={"dsp": ("exchange",)})
    kind = group_kind("ads_id", "rm_id", "creative_id")
    kinds = inputs.mapping.where("creative_id IS NOT NULL").groupBy("creative_id").agg(F.min_by(kind, "row_no").alias("group_kind"))
    sums = ("dsp_requested", "dsp_shown", "dsp_clicks")
    weekly = (
        dated(inputs.feed(spark, "dsp"))
        .groupBy("exchange", F.date_trunc("week", "date").cast("date").alias("week_start"), "creative_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    by_kind = weekly.join(kinds, "creative_id", "left").na.fill("unmapped", ["group_kind"])
    return by_kind.cube("exchange", "week_start", "group_kind").agg(
        *[F.sum(c).alias(c) for c in sums], F.count_distinct("creative_id").alias("n_creatives")
    )
