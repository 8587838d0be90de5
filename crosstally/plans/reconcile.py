"""The whole reconciliation as one lazy plan over all groups.

::

    crosswalk -> normalize -> groups -> slices -> three bridges (slice, ID)
    each feed -> conform -> sum per (ID, day) -> join its bridge
    stack of the three -> sum per (slice, day) = aligned slices (zero-filled)
    aligned -> gaps -> mask blocks -> drop all-zero rows --+--> detail
    aligned -> totals, ads counted once -> gaps -> mask ---+
    groups left join totals (unmasked) ---------------------> summary
    crosswalk -> conflicting creatives ---------------------> warnings

:func:`reconcile` runs no action; :func:`written_report` writes what several outputs share.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.config import RM_SUMMARY_COLUMNS
from crosstally.functions import id_label
from crosstally.operators import align as al
from crosstally.operators import compare as cmp
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators import mapping as mp
from crosstally.sources import sinks
from crosstally.sources.conform import dated, empty_feed


@dataclass(frozen=True)
class Inputs:
    """Normalized crosswalk and conformed feed lines (None: feed not supplied)."""

    mapping: DataFrame
    dsp: DataFrame | None = None
    ads: DataFrame | None = None
    rm: DataFrame | None = None
    optional_present: frozenset[str] = field(default_factory=frozenset)

    def feed(self, spark: SparkSession, name: str) -> DataFrame:
        lines = getattr(self, name)
        return dated(lines) if lines is not None else empty_feed(spark, name)

    def restrict_days(self, start: str, end: str) -> "Inputs":
        """The same inputs with feed lines outside ``[start, end]`` left out."""

        def keep(df: DataFrame | None) -> DataFrame | None:
            if df is None:
                return None
            return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))

        return Inputs(self.mapping, keep(self.dsp), keep(self.ads), keep(self.rm), self.optional_present)

    def loaded(self, before: str | None = None, since: str | None = None) -> "Inputs":
        """The same inputs with only feed lines loaded before ``before`` / at or after ``since``."""

        def keep(df: DataFrame | None) -> DataFrame | None:
            if df is None:
                return None
            cond = F.lit(True)
            if before is not None:
                cond = cond & (F.col("loaded_at") < F.lit(before).cast("timestamp_ntz"))
            if since is not None:
                cond = cond & (F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
            return df.where(cond)

        return Inputs(self.mapping, keep(self.dsp), keep(self.ads), keep(self.rm), self.optional_present)


@dataclass(frozen=True)
class Report:
    """All intermediate and final tables of one reconciliation, as lazy DataFrames."""

    groups: DataFrame
    slices: DataFrame
    aligned: DataFrame
    totals: DataFrame
    detail: DataFrame
    summary: DataFrame
    warnings: DataFrame
    daily: dict[str, DataFrame]
    rm_enabled: bool

    def summary_view(self) -> DataFrame:
        """The summary, without the rich-media columns when that feed takes no part:
        it was not supplied, or no group has a rich-media placement."""
        if self.rm_enabled and not self.summary.where("rm_present").isEmpty():
            return self.summary
        return self.summary.drop(*RM_SUMMARY_COLUMNS)


def slice_attributes(slices: DataFrame) -> DataFrame:
    return slices.select(
        *gr.SLICE_ID,
        "ads_id",
        "is_primary",
        id_label("creative_ids").alias("creative_label"),
        "show_dsp",
        "show_ads",
        "show_rm",
    )


def join_slices(aligned: DataFrame, slices: DataFrame) -> DataFrame:
    """Aligned rows with their slice's attributes; ``rm_id`` may be NULL, so null-safe."""
    attrs = slice_attributes(slices).withColumnsRenamed({c: f"s_{c}" for c in gr.SLICE_ID})
    cond = [aligned[c].eqNullSafe(attrs[f"s_{c}"]) for c in gr.SLICE_ID]
    return aligned.join(attrs, cond).drop(*[f"s_{c}" for c in gr.SLICE_ID])


def reconcile(
    spark: SparkSession, inputs: Inputs, groups: DataFrame | None = None, slices: DataFrame | None = None
) -> Report:
    """Reconcile every group of the crosswalk against the supplied feeds."""
    daily = {
        "dsp": dl.dsp_daily(inputs.feed(spark, "dsp"), with_lineage=True),
        "ads": dl.ads_daily(inputs.feed(spark, "ads"), with_lineage=True),
        "rm": dl.rm_daily(inputs.feed(spark, "rm"), with_lineage=True),
    }
    return reconcile_daily(
        inputs.mapping, daily, inputs.rm is not None, inputs.optional_present, groups=groups, slices=slices
    )


def written_report(spark: SparkSession, inputs: Inputs, folder: str) -> Report:
    """:func:`reconcile` with crosswalk IDs, slices and aligned rows written once under ``folder``.

    The report's tables then share one aggregation of the crosswalk and one scan of each feed.
    """
    index = sinks.written(gr.id_index(inputs.mapping), f"{folder}/crosswalk_ids")
    groups = gr.resolve_groups(inputs.mapping, rm_enabled=inputs.rm is not None, index=index)
    slices = sinks.written(gr.expand_slices(groups, inputs.mapping, index=index), f"{folder}/slices")
    plan = reconcile(spark, inputs, groups, slices)
    aligned = sinks.written(plan.aligned, f"{folder}/aligned")
    totals, detail, summary = report_from_aligned(groups, slices, aligned, inputs.optional_present)
    return replace(plan, aligned=aligned, totals=totals, detail=detail, summary=summary)


def reconcile_daily(
    mapping: DataFrame,
    daily: dict[str, DataFrame],
    rm_enabled: bool,
    optional_present: frozenset[str],
    only_groups: DataFrame | None = None,
    groups: DataFrame | None = None,
    slices: DataFrame | None = None,
) -> Report:
    """The reconciliation from daily feed aggregates (with ``n_lines``) instead of lines.

    This is the entry for callers that keep the daily aggregates themselves,
    such as the streaming jobs; they may also pass ``groups`` and ``slices``
    materialized once, instead of deriving them from the crosswalk each time.
    """
    if groups is None or slices is None:
        index = gr.id_index(mapping)
        groups = gr.resolve_groups(mapping, rm_enabled=rm_enabled, index=index)
        slices = gr.expand_slices(groups, mapping, index=index)
    if only_groups is not None:
        keep = only_groups.select(*gr.GROUP_ID).distinct()
        groups = groups.join(keep, list(gr.GROUP_ID), "left_semi")
        slices = slices.join(keep, list(gr.GROUP_ID), "left_semi")
    aligned = al.align(slices, daily["dsp"], daily["ads"], daily["rm"])
    totals, detail, summary = report_from_aligned(groups, slices, aligned, optional_present)
    return Report(
        groups=groups,
        slices=slices,
        aligned=aligned,
        totals=totals,
        detail=detail,
        summary=summary,
        warnings=mp.mapping_warnings(mapping),
        daily=daily,
        rm_enabled=rm_enabled,
    )


def report_from_aligned(
    groups: DataFrame, slices: DataFrame, aligned: DataFrame, optional_present: frozenset[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Totals, detail and summary from the aligned slice-days.

    Callers that write several outputs materialize ``aligned`` first (a table
    or a checkpoint), so the feeds are aggregated and joined once.
    """
    aligned_full = join_slices(aligned, slices)
    totals = cmp.group_totals(aligned_full)
    detail = cmp.detail_daily_rows(aligned_full, optional_present).unionByName(
        cmp.detail_total_rows(totals, groups, optional_present)
    )
    summary = cmp.summary(groups, totals).select(*cmp.SUMMARY_COLUMNS)
    return totals, detail.select(*cmp.DETAIL_COLUMNS), summary
