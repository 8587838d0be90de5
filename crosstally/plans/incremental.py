"""Keeping stored results current as new loads arrive, without recomputing everything.

* Daily upserts: the stored daily aggregate of a feed (partitioned by day)
  takes each new load's sums; existing (ID, day) rows add them, new ones are
  inserted, and only the days the load touches are rewritten.
* Incremental reconciliation: a new load touches some groups (those with a
  slice that one of its lines attaches to); only those groups are recomputed,
  from stored daily sums, and their rows replaced in the stored detail and summary, which are
  partitioned by a hash bucket of the group.

Both go through :class:`crosstally.sources.stored.StoredTable`, whose ledger
makes every load apply exactly once, even across a stop and a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS, FeedSpec
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators.align import attached_rows
from crosstally.plans.reconcile import Inputs, reconcile_daily, report_from_aligned
from crosstally.plans.runs import DETAIL_SCHEMA, SUMMARY_SCHEMA
from crosstally.sources import sinks
from crosstally.sources.stored import StoredTable, touched_partitions

# Loads at or after this instant form the increment of the upsert and
# incremental reports.
SEPTEMBER_CUT = "2026-09-01 00:00:00"

# Stored reports are partitioned by a hash bucket of the group, so replacing a
# few groups rewrites a few buckets, and the file count stays bounded.
GROUP_BUCKETS = 32


def daily_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(spec.key, T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(m, T.DoubleType()) for m in spec.output_metrics]
        + [T.StructField("n_lines", T.LongType()), T.StructField("last_loaded_at", T.TimestampNTZType())]
    )


def add_increment(current: DataFrame, increment: DataFrame, spec: FeedSpec) -> DataFrame:
    """New content of the days ``increment`` touches: stored sums plus the increment's."""
    keys = [spec.key, "date"]
    old = touched_partitions(current, increment, "date")
    joined = old.alias("o").join(increment.alias("i"), keys, "full_outer")

    def plus(c: str):
        return F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"i.{c}"), F.lit(0))

    return joined.select(
        *keys,
        *[plus(m).cast("double").alias(m) for m in spec.output_metrics],
        plus("n_lines").cast("bigint").alias("n_lines"),
        F.greatest(F.col("o.last_loaded_at"), F.col("i.last_loaded_at")).alias("last_loaded_at"),
    )


def upsert_daily(
    spark: SparkSession, root: str, lines: DataFrame, spec: FeedSpec, load_id: str
) -> bool:
    """Merge the daily sums of ``lines`` (one load) into the stored daily table at ``root``."""
    return merge_daily(spark, root, dl.feed_daily(lines, spec, with_lineage=True), spec, load_id)


def merge_daily(spark: SparkSession, root: str, increment: DataFrame, spec: FeedSpec, load_id: str) -> bool:
    """Merge one load's daily sums into the stored daily table at ``root``."""
    table = StoredTable(spark, root, daily_schema(spec), "date")
    return table.apply(load_id, lambda current: add_increment(current, increment, spec))


def stored_daily(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    return StoredTable(spark, root, daily_schema(spec), "date").read()


def with_bucket(df: DataFrame, buckets: int = GROUP_BUCKETS) -> DataFrame:
    return df.withColumn("group_bucket", F.pmod(F.xxhash64("group_kind", "group_key"), F.lit(buckets)).cast("int"))


def _bucketed(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("group_bucket", T.IntegerType())])


def touched_groups(slices: DataFrame, daily: dict[str, DataFrame]) -> DataFrame:
    """Groups having a slice that a row of ``daily`` attaches to."""
    return attached_rows(slices, daily["dsp"], daily["ads"], daily["rm"]).select(*gr.GROUP_ID).distinct()


def replace_groups(current: DataFrame, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """New content of the buckets of ``touched`` groups: their old rows out, recomputed rows in."""
    touched_b = with_bucket(touched.select(*gr.GROUP_ID))
    old = touched_partitions(current, touched_b, "group_bucket")
    kept = old.join(touched_b.select(*gr.GROUP_ID), list(gr.GROUP_ID), "left_anti")
    return kept.unionByName(recomputed.select(*current.columns))


class StoredReport:
    """The stored detail and summary of a reconciliation, refreshed group by group.

    Beside them it keeps each feed's daily sums, so that a refresh reads the lines of
    its own load only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.detail = StoredTable(spark, f"{root}/detail", _bucketed(DETAIL_SCHEMA), "group_bucket")
        self.summary = StoredTable(spark, f"{root}/summary", _bucketed(SUMMARY_SCHEMA), "group_bucket")

    def _pending(self, load_id: str) -> bool:
        return not (self.detail.is_applied(load_id) and self.summary.is_applied(load_id))

    def _add_lines(self, load: Inputs, load_id: str, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """Merge the load's lines into the daily sums; the load's own sums, and those over all loads so far."""
        new, daily = {}, {}
        for feed, spec in FEEDS.items():
            sums = dl.feed_daily(load.feed(self.spark, feed), spec, with_lineage=True)
            new[feed] = sinks.written(sums.select(*daily_schema(spec).fieldNames()), f"{folder}/new_{feed}")
            merge_daily(self.spark, f"{self.root}/daily_{feed}", new[feed], spec, load_id)
            daily[feed] = stored_daily(self.spark, f"{self.root}/daily_{feed}", spec)
        return new, daily

    def _groups(self, load: Inputs, folder: str) -> tuple[DataFrame, DataFrame]:
        """The crosswalk's groups and slices, written once."""
        index = gr.id_index(load.mapping)
        groups = sinks.written(gr.resolve_groups(load.mapping, rm_enabled=load.rm is not None, index=index), f"{folder}/groups")
        return groups, sinks.written(gr.expand_slices(groups, load.mapping, index=index), f"{folder}/slices")

    def store(self, load: Inputs, load_id: str) -> None:
        """Store a first full run."""
        if not self._pending(load_id):
            return
        folder = sinks.new_run_folder(self.spark, "stored_report")
        _, daily = self._add_lines(load, load_id, folder)
        detail, summary = self._outputs(load, daily, *self._groups(load, folder), folder)
        self.detail.apply(load_id, lambda _: with_bucket(detail))
        self.summary.apply(load_id, lambda _: with_bucket(summary))

    def refresh(self, load: Inputs, load_id: str) -> None:
        """Add a load's lines, and replace the rows of the groups that they touch."""
        if not self._pending(load_id):
            return
        folder = sinks.new_run_folder(self.spark, "stored_report")
        new, daily = self._add_lines(load, load_id, folder)
        groups, slices = self._groups(load, folder)
        touched = sinks.written(touched_groups(slices, new), f"{folder}/touched")
        detail, summary = self._outputs(load, daily, groups, slices, folder, touched)
        self.detail.apply(load_id, lambda cur: replace_groups(cur, with_bucket(detail), touched))
        self.summary.apply(load_id, lambda cur: replace_groups(cur, with_bucket(summary), touched))

    def _outputs(
        self,
        load: Inputs,
        daily: dict[str, DataFrame],
        groups: DataFrame,
        slices: DataFrame,
        folder: str,
        only_groups: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Detail and summary from daily sums; their aligned rows are written once for both."""
        plan = reconcile_daily(load.mapping, daily, load.rm is not None, load.optional_present, only_groups, groups, slices)
        aligned = sinks.written(plan.aligned, f"{folder}/aligned")
        _, detail, summary = report_from_aligned(plan.groups, plan.slices, aligned, load.optional_present)
        return detail, summary

    def read_detail(self) -> DataFrame:
        return self.detail.read().drop("group_bucket")

    def read_summary(self) -> DataFrame:
        return self.summary.read().drop("group_bucket")

