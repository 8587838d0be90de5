"""What lies behind the groups' figures: crosswalk conflicts, late lines, repeats and trends.

Each job takes a session and the folder of input tables, like those of
:mod:`crosstally.plans.queries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstally.config import FEEDS
from crosstally.functions import rounded_pct
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators.compare import group_totals
from crosstally.operators.mapping import creative_first_placement, mapping_warnings
from crosstally.plans.inputs import load_inputs
from crosstally.plans.reconcile import join_slices, reconcile_daily, written_report
from crosstally.sources import sinks
from crosstally.sources.conform import dated

GROUP = list(gr.GROUP_ID)
JULY_2026 = ("2026-07-01", "2026-07-31")
JULY_CLOSE = "2026-08-03 00:00:00"


def mended_crosswalk(mapping: DataFrame) -> DataFrame:
    """The crosswalk in which every creative with conflicting placements keeps its first line only."""
    first = creative_first_placement(mapping).select("creative_id", "first_row_no")
    conflicting = first.join(mapping_warnings(mapping), "creative_id", "left_semi")
    lines = mapping.join(conflicting, "creative_id", "left")
    return lines.where("first_row_no IS NULL OR row_no <= first_row_no").select(mapping.columns)


def _slices(mapping: DataFrame) -> DataFrame:
    index = gr.id_index(mapping)
    return gr.expand_slices(gr.resolve_groups(mapping, index=index), mapping, index=index)


def _named(totals: DataFrame, prefix: str, sums: tuple[str, ...], gaps: tuple[str, ...]) -> DataFrame:
    return totals.select(*GROUP, *[F.col(c).alias(f"{prefix}_{c}") for c in sums + gaps])


def _side_by_side(before: str, after: str, columns: tuple[str, ...]) -> list[str]:
    return [f"{side}_{c}" for c in columns for side in (before, after)]


def crosswalk_fix_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's totals and gaps now, and with every conflicting creative on its first line only."""
    inputs = load_inputs(spark, tables_dir)
    folder = sinks.new_run_folder(spark, "crosswalk_fix_impact")
    daily = {
        name: sinks.written(dl.feed_daily(inputs.feed(spark, name), spec, with_lineage=True), f"{folder}/{name}")
        for name, spec in FEEDS.items()
    }
    sums, gaps = ("dsp_requested", "ads_imps", "rm_loaded"), ("requested_vs_ads_pct", "requested_vs_rm_pct")
    rm_enabled = inputs.rm is not None
    now = reconcile_daily(inputs.mapping, daily, rm_enabled, inputs.optional_present)
    mended = reconcile_daily(mended_crosswalk(inputs.mapping), daily, rm_enabled, inputs.optional_present)
    kept = mended.groups.select(*GROUP, F.lit(True).alias("kept"))
    joined = (
        now.groups.select(*GROUP)
        .join(_named(now.totals, "before", sums, gaps), GROUP, "left")
        .join(kept, GROUP, "left")
        .join(_named(mended.totals, "after", sums, gaps), GROUP, "left")
    )
    zeros = {f"before_{c}": F.coalesce(f"before_{c}", F.lit(0.0)) for c in sums}
    zeros |= {f"after_{c}": F.when(F.col("kept"), F.coalesce(f"after_{c}", F.lit(0.0))) for c in sums}
    return joined.withColumns(zeros).select(
        *GROUP, F.col("kept").isNotNull().alias("is_kept"), *_side_by_side("before", "after", sums + gaps)
    )


def conflicting_creative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative with conflicting placements, the platform volume that the conflicts count again."""
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report",))

    def slice_counts(mapping: DataFrame, name: str) -> DataFrame:
        return gr.dsp_bridge(_slices(mapping)).groupBy("creative_id").agg(F.count(F.lit(1)).alias(name))

    volume = inputs.feed(spark, "dsp").groupBy("creative_id").agg(F.sum("dsp_requested").alias("dsp_requested"))
    joined = (
        mapping_warnings(inputs.mapping)
        .select("creative_id")
        .join(slice_counts(inputs.mapping, "n_slices"), "creative_id", "left")
        .join(slice_counts(mended_crosswalk(inputs.mapping), "mended_slices"), "creative_id", "left")
        .join(volume, "creative_id", "left")
        .na.fill(0)
    )
    added = F.greatest(F.col("n_slices") - F.greatest("mended_slices", F.lit(1)), F.lit(0))
    return joined.withColumn("conflict_requested", F.col("dsp_requested") * added)


def gap_trend_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group with creatives and an ads ID, each week's gap and its growth since the week before."""
    report = written_report(spark, load_inputs(spark, tables_dir), sinks.new_run_folder(spark, "gap_trend"))
    days = join_slices(report.aligned, report.slices).where("show_dsp AND show_ads")
    weekly = group_totals(
        days.withColumn("week_start", F.date_trunc("week", "date").cast("date")), by=(*GROUP, "week_start")
    )
    by_week = Window.partitionBy(*GROUP).orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    growth = F.abs("requested_vs_ads_pct") - F.abs(F.lag("requested_vs_ads_pct").over(by_week))
    return weekly.select(
        *GROUP, "week_start", "dsp_requested", "ads_imps", "requested_vs_ads_pct", F.when(follows, growth).alias("gap_growth")
    )


def month_close_restatement(
    spark: SparkSession, tables_dir: str, month: tuple[str, str] = JULY_2026, close: str = JULY_CLOSE
) -> DataFrame:
    """How a month's figures, as known at its close, changed through lines loaded afterwards.

    One row per group that a late line counts in. The daily sums keep late lines apart, so
    each feed is read once for both states.
    """
    inputs = load_inputs(spark, tables_dir).restrict_days(*month)
    folder = sinks.new_run_folder(spark, "month_close")
    late = F.col("loaded_at") >= F.lit(close).cast("timestamp_ntz")
    daily = {}
    for name, spec in FEEDS.items():
        lines = inputs.feed(spark, name).withColumn("is_late", F.coalesce(late, F.lit(False)))
        daily[name] = sinks.written(dl.feed_daily(lines, spec, with_lineage=True, by=("is_late",)), f"{folder}/{name}")

    index = sinks.written(gr.id_index(inputs.mapping), f"{folder}/crosswalk_ids")
    groups = gr.resolve_groups(inputs.mapping, rm_enabled=inputs.rm is not None, index=index)
    slices = sinks.written(gr.expand_slices(groups, inputs.mapping, index=index), f"{folder}/slices")
    bridges = {"dsp": gr.dsp_bridge(slices), "ads": gr.ads_bridge(slices), "rm": gr.rm_bridge(slices)}
    late_lines = None
    for name, spec in FEEDS.items():
        per_id = daily[name].where("is_late").groupBy(spec.key).agg(F.sum("n_lines").alias("n_lines"))
        counted = per_id.join(bridges[name].select(*GROUP, spec.key).distinct(), spec.key).select(*GROUP, "n_lines")
        late_lines = counted if late_lines is None else late_lines.unionByName(counted)

    def totals(rows: dict[str, DataFrame]) -> DataFrame:
        rm_enabled = inputs.rm is not None
        return reconcile_daily(inputs.mapping, rows, rm_enabled, inputs.optional_present, groups=groups, slices=slices).totals

    sums = ("dsp_requested", "dsp_clicks", "ads_imps", "ads_clicks", "rm_loaded")
    gaps = ("requested_vs_ads_pct", "clicks_vs_ads_pct", "requested_vs_rm_pct")
    closed = totals({name: rows.where("NOT is_late") for name, rows in daily.items()})
    return (
        late_lines.groupBy(*GROUP)
        .agg(F.sum("n_lines").alias("late_lines"))
        .join(_named(totals(daily), "current", sums, gaps), GROUP)
        .join(_named(closed, "closed", sums, gaps), GROUP, "left")
        .withColumns({f"closed_{c}": F.coalesce(f"closed_{c}", F.lit(0.0)) for c in sums})
        .select(*GROUP, "late_lines", *_side_by_side("closed", "current", sums + gaps))
    )


def explain_platform_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each group's platform total leaves out, repeats or takes in from other groups.

    ``reported = own - uncounted + foreign + repeated``, where own is the volume of the
    group's own creatives. ``undated_requested`` is on lines without a day, in none of these.
    """
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report", "ads_report"))
    index = gr.id_index(inputs.mapping)
    groups = gr.resolve_groups(inputs.mapping, index=index)
    slices = gr.expand_slices(groups, inputs.mapping, index=index)
    own = groups.select(*GROUP, F.explode("creative_ids").alias("creative_id"), F.lit(1).alias("own"), F.lit(0).alias("n"))
    counted = gr.dsp_bridge(slices).select(*GROUP, "creative_id", F.lit(0).alias("own"), F.lit(1).alias("n"))
    members = own.unionByName(counted).groupBy(*GROUP, "creative_id").agg(F.max("own").alias("own"), F.sum("n").alias("n"))
    requested, has_day = F.col("dsp_requested"), F.col("date").isNotNull()
    no_lines = spark.createDataFrame([], "creative_id string, date date, dsp_requested double")
    volume = (inputs.dsp if inputs.dsp is not None else no_lines).groupBy("creative_id").agg(
        F.sum(F.when(has_day, requested).otherwise(0.0)).alias("volume"),
        F.sum(F.when(has_day, 0.0).otherwise(requested)).alias("undated"),
    )
    parts = {
        "own_requested": "own * volume",
        "uncounted_requested": "CASE WHEN n = 0 THEN volume END",
        "foreign_requested": "CASE WHEN own = 0 THEN volume END",
        "repeated_requested": "CASE WHEN n > 1 THEN (n - 1) * volume END",
        "reported_requested": "n * volume",
        "undated_requested": "own * undated",
    }
    platform = members.join(volume, "creative_id").groupBy(*GROUP).agg(
        *[F.sum(F.expr(sql)).alias(name) for name, sql in parts.items()]
    )
    ads = dated(inputs.feed(spark, "ads")).groupBy("ads_id").agg(F.sum("ads_imps").alias("ads_imps"))
    return (
        groups.select(*GROUP, "ads_id")
        .join(platform, GROUP, "left")
        .join(ads, "ads_id", "left")
        .na.fill(0.0, [*parts, "ads_imps"])
        .select(
            *GROUP,
            *parts,
            "ads_imps",
            rounded_pct("reported_requested", "ads_imps").alias("reported_vs_ads_pct"),
            rounded_pct("own_requested", "ads_imps").alias("own_vs_ads_pct"),
        )
    )
