"""Job entry points: each takes a session and the folder of input tables.

Every function reads the tables it needs with their declared schemas, runs its
part of the reconciliation as one lazy plan, and returns the result as a
DataFrame. Jobs whose output must be durable (ingest, the reconciliation run,
the quality record, the quarantine) write it under a new run folder in the
session's shared folder and return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.config import ALL_METRICS, FEEDS
from crosstally.operators import audits as au
from crosstally.operators import clusters as cl
from crosstally.operators import compare as cmp
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators import mapping as mp
from crosstally.operators.align import LINE_COUNTS
from crosstally.operators.groups import GROUP_ID, SLICE_ID
from crosstally.operators.order import report_positions
from crosstally.operators.placement_gap import ads_placement_gaps
from crosstally.plans import incremental as inc
from crosstally.plans.inputs import ALL_FEED_TABLES, inputs_from_raw
from crosstally.plans.reconcile import Report, join_slices, reconcile, written_report
from crosstally.sources import sinks
from crosstally.sources.conform import conform_feed, conform_mapping, dated, quarantine_lines
from crosstally.sources.schemas import CONFORMED_SCHEMAS, PLACEMENT_MAP, QUARANTINE
from crosstally.sources.tables import RawTable, find_table, read_bundle, read_table

# Window and thresholds of the parameterized reports.
AUGUST_2026 = ("2026-08-01", "2026-08-31")
GAP_ALERT_THRESHOLD = 10.0


def _raws(spark: SparkSession, tables_dir: str, feeds=ALL_FEED_TABLES) -> dict[str, RawTable | None]:
    return read_bundle(spark, tables_dir, feeds)


def _raw(spark: SparkSession, tables_dir: str, table: str) -> RawTable:
    path = find_table(spark, tables_dir, table)
    if path is None:
        raise FileNotFoundError(f"table {table} not found in {tables_dir}")
    return read_table(spark, path, table)


def _mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_mapping(_raw(spark, tables_dir, "placement_map"))


def _lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    return conform_feed(_raw(spark, tables_dir, spec.table), spec)


def _report(spark: SparkSession, tables_dir: str, feeds=ALL_FEED_TABLES) -> Report:
    """The reconciliation for reports that use its tables several times; these are written once."""
    inputs = inputs_from_raw(_raws(spark, tables_dir, feeds))
    return written_report(spark, inputs, sinks.new_run_folder(spark, "report"))


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned slice-days alone, for reports that read them once."""
    return reconcile(spark, inputs_from_raw(_raws(spark, tables_dir))).aligned


def _aligned_full(report: Report) -> DataFrame:
    return join_slices(report.aligned, report.slices)


# --- ingest ---------------------------------------------------------------


def ingest_placement_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the crosswalk's three IDs and write it as a table of the run."""
    folder = sinks.new_run_folder(spark, "ingest_placement_map")
    path = sinks.write_table(_mapping(spark, tables_dir), f"{folder}/placement_map")
    return sinks.read_table_back(spark, path, PLACEMENT_MAP)


def _ingest(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    raw = _raw(spark, tables_dir, spec.table)
    folder = sinks.new_run_folder(spark, f"ingest_{spec.table}")
    sinks.write_table(quarantine_lines(raw, spec), f"{folder}/quarantine")
    path = sinks.write_table(dated(conform_feed(raw, spec)), f"{folder}/{spec.table}")
    return sinks.read_table_back(spark, path, CONFORMED_SCHEMAS[feed])


def ingest_dsp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed platform lines (undated lines go to the run's quarantine)."""
    return _ingest(spark, tables_dir, "dsp")


def ingest_ads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed ad-server lines with gross totals (undated lines quarantined)."""
    return _ingest(spark, tables_dir, "ads")


def ingest_rm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rich-media lines cut to days (lines without a timestamp quarantined)."""
    return _ingest(spark, tables_dir, "rm")


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line without a usable day, written as the run's quarantine table."""
    raws = _raws(spark, tables_dir)
    parts = [quarantine_lines(raws[s.table], s) for s in FEEDS.values() if raws[s.table] is not None]
    folder = sinks.new_run_folder(spark, "quarantine")
    path = sinks.write_table(au.union_all(parts), f"{folder}/quarantine")
    return sinks.read_table_back(spark, path, QUARANTINE)


# --- daily aggregates -----------------------------------------------------


def dsp_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.dsp_daily(_lines(spark, tables_dir, "dsp"))


def ads_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.ads_daily(_lines(spark, tables_dir, "ads"))


def rm_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.rm_daily(_lines(spark, tables_dir, "rm"))


# --- crosswalk ------------------------------------------------------------


def ads_rm_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.ads_rm_members(_mapping(spark, tables_dir))


def ads_creative_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.ads_creative_members(_mapping(spark, tables_dir))


def rm_creative_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.rm_creative_members(_mapping(spark, tables_dir))


def creative_first_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.creative_first_placement(_mapping(spark, tables_dir))


def rm_first_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.rm_first_ads(_mapping(spark, tables_dir))


def mapping_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.mapping_group_keys(_mapping(spark, tables_dir))


def mapping_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting creatives; the warnings table is written only when there are any."""
    warnings = mp.mapping_warnings(_mapping(spark, tables_dir))
    folder = sinks.new_run_folder(spark, "mapping_warnings")
    if sinks.write_if_any(warnings, f"{folder}/warnings"):
        return spark.read.parquet(f"{folder}/warnings").select("creative_id", "rm_count", "ads_count")
    return warnings


def shared_rm_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.shared_rm_placements(_mapping(spark, tables_dir))


def resolve_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.resolve_groups(_mapping(spark, tables_dir))


def expand_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = _mapping(spark, tables_dir)
    return gr.expand_slices(gr.resolve_groups(mapping), mapping).select(
        *SLICE_ID, "ads_id", "is_primary", "creative_ids"
    )


def creatives_in_several_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creatives counted by two or more slices, so the group totals overlap."""
    mapping = _mapping(spark, tables_dir)
    bridge = gr.dsp_bridge(gr.expand_slices(gr.resolve_groups(mapping), mapping))
    return (
        bridge.groupBy("creative_id")
        .agg(
            F.count(F.lit(1)).alias("n_slices"),
            F.count_distinct("group_kind", "group_key").alias("n_groups"),
        )
        .where(F.col("n_slices") >= 2)
    )


def overlapping_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of groups whose slices count at least one common creative."""
    mapping = _mapping(spark, tables_dir)
    members = gr.dsp_bridge(gr.expand_slices(gr.resolve_groups(mapping), mapping)).select(
        *GROUP_ID, "creative_id"
    ).distinct()
    a = members.select(F.col("group_kind").alias("kind_a"), F.col("group_key").alias("key_a"), "creative_id")
    b = members.select(F.col("group_kind").alias("kind_b"), F.col("group_key").alias("key_b"), "creative_id")
    ordered = (F.col("kind_a") < F.col("kind_b")) | (
        (F.col("kind_a") == F.col("kind_b")) & (F.col("key_a") < F.col("key_b"))
    )
    return (
        a.join(b, "creative_id")
        .where(ordered)
        .groupBy("kind_a", "key_a", "kind_b", "key_b")
        .agg(F.count(F.lit(1)).alias("shared_creatives"))
    )


def mapping_id_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    sinks.ensure_checkpoint_dir(spark)
    return cl.mapping_id_clusters(_mapping(spark, tables_dir))


# --- audits ---------------------------------------------------------------


def normalized_id_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.normalized_id_catalog(_raws(spark, tables_dir))


def report_date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.report_date_parse_audit(_raw(spark, tables_dir, "dsp_report"))


def metric_coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.metric_coercion_audit(_raws(spark, tables_dir))


def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's data-quality record: failing lines per table and check, written with the run."""
    raws = _raws(spark, tables_dir)
    record = au.input_quality_report(raws, conform_mapping(raws["placement_map"]))
    folder = sinks.new_run_folder(spark, "input_quality")
    path = sinks.write_table(record, f"{folder}/quality")
    return spark.read.parquet(path).select("table_name", "check_name", "n_lines")


def duplicate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.duplicate_feed_lines(_raws(spark, tables_dir))


def _all_lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _lines(spark, tables_dir, name) for name in FEEDS}


def unmapped_feed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.unmapped_feed_ids(_mapping(spark, tables_dir), _all_lines(spark, tables_dir)).select(
        "feed", "id", "n_lines", "first_date", "last_date", "impressions"
    )


def mapped_ids_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = {name: dl.feed_daily(lines, FEEDS[name]) for name, lines in _all_lines(spark, tables_dir).items()}
    return au.mapped_ids_without_data(_mapping(spark, tables_dir), daily)


def late_lines_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.late_lines_by_day(_all_lines(spark, tables_dir))


def case_mismatch_rm_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.case_mismatch_rm_ids(_mapping(spark, tables_dir), _lines(spark, tables_dir, "rm"))


# --- the reconciliation ---------------------------------------------------


def ads_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir).detail.where(F.col("group_kind") == "ads")


def rm_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir).detail.where(F.col("group_kind") == "rm")


def creative_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir).detail.where(F.col("group_kind") == "creative")


WITHOUT_RM = ("dsp_report", "ads_report")
WITHOUT_ADS = ("dsp_report", "rm_report")
WITHOUT_DSP = ("ads_report", "rm_report")


def summary_without_rm_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, WITHOUT_RM).summary_view()


def summary_without_ads_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, WITHOUT_ADS).summary


def summary_without_dsp_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, WITHOUT_DSP).summary


def reconcile_for_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary over feed lines whose day falls in August 2026."""
    inputs = inputs_from_raw(_raws(spark, tables_dir)).restrict_days(*AUGUST_2026)
    return reconcile(spark, inputs).summary


def slice_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aligned(spark, tables_dir).select(*SLICE_ID, "date")


def aligned_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _aligned(spark, tables_dir).select(*SLICE_ID, "date", *ALL_METRICS)


def daily_comparisons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cmp.daily_comparisons(_aligned(spark, tables_dir))


def zero_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice-days left out of the detail because every shown metric is 0."""
    inputs = inputs_from_raw(_raws(spark, tables_dir))
    report = reconcile(spark, inputs)
    full = _aligned_full(report)
    return full.where(~cmp.any_shown_nonzero(inputs.optional_present)).select(*SLICE_ID, "date")


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir).totals.drop("ads_present")


def empty_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = _report(spark, tables_dir)
    return report.groups.select(*GROUP_ID).join(report.totals.select(*GROUP_ID), list(GROUP_ID), "left_anti")


def source_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapping = _mapping(spark, tables_dir)
    ads = dl.ads_daily(_lines(spark, tables_dir, "ads"))
    return cmp.source_presence(gr.resolve_groups(mapping), ads)


def fanout_creatives_without_rm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creatives listed by a fanned-out ads group that none of its slices counts."""
    mapping = _mapping(spark, tables_dir)
    groups = gr.resolve_groups(mapping)
    fanned = groups.where((F.col("group_kind") == "ads") & (F.size("rm_ids") > 0))
    listed = fanned.select(*GROUP_ID, F.explode("creative_ids").alias("creative_id"))
    counted = gr.dsp_bridge(gr.expand_slices(fanned, mapping)).select(*GROUP_ID, "creative_id")
    missing = listed.join(counted, [*GROUP_ID, "creative_id"], "left_anti")
    dsp = (
        dated(_lines(spark, tables_dir, "dsp"))
        .groupBy("creative_id")
        .agg(F.sum("dsp_requested").alias("dsp_requested"))
    )
    return missing.join(dsp, "creative_id", "left").select(
        "group_key", "creative_id", F.coalesce("dsp_requested", F.lit(0.0)).alias("dsp_requested")
    )


def feed_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _aligned(spark, tables_dir).groupBy(*GROUP_ID, "date").agg(*[F.max(c).alias(c) for c in LINE_COUNTS])
    feed_days = [F.count_if(F.col(c) > 0).alias(c.replace("_lines", "_days")) for c in LINE_COUNTS]
    return days.groupBy(*GROUP_ID).agg(F.count(F.lit(1)).alias("spine_days"), *feed_days)


def missing_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice-days on which a feed the group expects sent no line while another did."""
    full = _aligned_full(_report(spark, tables_dir))
    expected = [
        F.when(F.col(f"show_{feed}") & (F.col(f"{feed}_lines") == 0), F.lit(feed)) for feed in ("dsp", "ads", "rm")
    ]
    return full.select(*SLICE_ID, "date", F.explode(F.array(*expected)).alias("feed")).where(
        F.col("feed").isNotNull()
    )


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_positions(_report(spark, tables_dir).detail)


def gap_alerts(spark: SparkSession, tables_dir: str, threshold: float = GAP_ALERT_THRESHOLD) -> DataFrame:
    """Groups whose total impression or click gap against the ad server exceeds the threshold."""
    s = _report(spark, tables_dir).summary
    over = (F.abs("requested_vs_ads_pct") > threshold) | (F.abs("clicks_vs_ads_pct") > threshold)
    return s.where(~F.col("is_empty") & F.col("ads_present") & F.col("dsp_present") & F.coalesce(over, F.lit(False))).select(
        *GROUP_ID, "dsp_requested", "ads_imps", "requested_vs_ads_pct", "dsp_clicks", "ads_clicks", "clicks_vs_ads_pct"
    )


def daily_gap_by_ads_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crosswalk ads placement and day: its creatives' requested impressions vs its own."""
    mapping = _mapping(spark, tables_dir)
    dsp = dl.dsp_daily(_lines(spark, tables_dir, "dsp"))
    ads = dl.ads_daily(_lines(spark, tables_dir, "ads"))
    return ads_placement_gaps(mapping, dsp, ads)


# --- stored tables kept current --------------------------------------------


def _daily_upsert(spark: SparkSession, tables_dir: str, feed: str, cut: str) -> DataFrame:
    """Build the stored daily table from loads before ``cut``, then merge the later loads.

    The later loads are offered twice, as a rerun after a stop would; the
    ledger applies them once.
    """
    spec = FEEDS[feed]
    lines = _lines(spark, tables_dir, feed)
    root = sinks.new_run_folder(spark, f"{feed}_daily_upsert")
    before = lines.where(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz"))
    since = lines.where(F.col("loaded_at") >= F.lit(cut).cast("timestamp_ntz"))
    inc.upsert_daily(spark, root, before, spec, f"before-{cut}")
    for _ in range(2):
        inc.upsert_daily(spark, root, since, spec, f"since-{cut}")
    return inc.stored_daily(spark, root, spec)


def dsp_daily_upsert(spark: SparkSession, tables_dir: str, cut: str = inc.SEPTEMBER_CUT) -> DataFrame:
    return _daily_upsert(spark, tables_dir, "dsp", cut)


def ads_daily_upsert(spark: SparkSession, tables_dir: str, cut: str = inc.SEPTEMBER_CUT) -> DataFrame:
    return _daily_upsert(spark, tables_dir, "ads", cut)


def rm_daily_upsert(spark: SparkSession, tables_dir: str, cut: str = inc.SEPTEMBER_CUT) -> DataFrame:
    return _daily_upsert(spark, tables_dir, "rm", cut)


def reconcile_incremental(spark: SparkSession, tables_dir: str, cut: str = inc.SEPTEMBER_CUT) -> DataFrame:
    """Store a run over loads before ``cut``, then refresh only the groups later loads touch.

    The refresh is offered twice, as a rerun after a stop would; the ledger
    applies it once.
    """
    inputs = inputs_from_raw(_raws(spark, tables_dir))
    stored = inc.StoredReport(spark, sinks.new_run_folder(spark, "reconcile_incremental"))
    stored.store(inputs.loaded(before=cut), f"before-{cut}")
    for _ in range(2):
        stored.refresh(inputs.loaded(since=cut), f"since-{cut}")
    return stored.read_detail()


# --- statistics -----------------------------------------------------------

