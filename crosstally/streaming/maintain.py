"""Structured Streaming jobs that keep the daily aggregates and the report current.

Feed exports land as files in a landing folder, one or more per load, and a
file stream source reads them in landing order with the declared raw schema.
A micro-batch takes all files that have landed, so a load of many files is one.
Each job but the reconciliation, which adds to its stored daily sums, is a
stateful streaming aggregation with no watermark, because every
line counts however late it arrives: the state holds one running total per
key (ID and day, feed and day, ...), which is the size of the output, not of
the input. In ``update`` mode each micro-batch emits the keys it changed with
their new totals, and ``foreachBatch`` replaces those rows in a stored table
(:class:`crosstally.sources.stored.StoredTable`), rewriting only the touched
partitions.

Progress and state live in the checkpoint folder, so a stopped query restarts
where it left off. A micro-batch that ran but was not committed runs again
with the same ``batch_id``; the stored table's ledger already lists it, or its
staged content is replayed, so no line is lost or counted twice.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crosstally.config import FEEDS, LATENESS_DAYS, FeedSpec
from crosstally.operators import daily as dl
from crosstally.operators import groups as gr
from crosstally.operators.audits import DAY_MICROS, delay_micros, is_late, mapping_ids
from crosstally.plans.incremental import StoredReport, daily_schema, merge_daily, replace_groups, with_bucket
from crosstally.plans.reconcile import reconcile_daily, report_from_aligned
from crosstally.sources import sinks
from crosstally.sources.conform import conform_feed, quarantine_lines
from crosstally.sources.schemas import RAW_SCHEMAS
from crosstally.sources.stored import StoredTable, replace_rows, side_by_side
from crosstally.sources.tables import RawTable


def read_raw_stream(spark: SparkSession, landing: str, spec: FeedSpec, files_per_batch: int | None = None) -> RawTable:
    """A feed's lines as exported, read as a stream from its landing folder in landing order.

    A micro-batch reads all files that have landed, or at most ``files_per_batch``.
    """
    schema = RAW_SCHEMAS[spec.table]
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return RawTable(spec.table, reader.parquet(landing), frozenset(schema.fieldNames()))


def read_feed_stream(spark: SparkSession, landing: str, spec: FeedSpec) -> DataFrame:
    """Conformed lines of a feed, read as a stream from its landing folder in landing order."""
    return conform_feed(read_raw_stream(spark, landing, spec), spec)


def stream_quarantine(spark: SparkSession, landing: str, feed: str, table: str, checkpoint: str) -> StreamingQuery:
    """Add every undated line of ``feed`` to its quarantine at ``table``, once each.

    The file sink records the files of every finished batch beside them, so readers never
    see those of a batch that stopped halfway.
    """
    spec = FEEDS[feed]
    return (
        quarantine_lines(read_raw_stream(spark, landing, spec), spec)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{feed}_quarantine")
        .start()
    )


def _run(spark: SparkSession, agg: DataFrame, checkpoint: str, handle, name: str) -> StreamingQuery:
    """Give every micro-batch's changed rows to ``handle``, written once, so that using them twice reads no state twice."""

    def handle_written(updates: DataFrame, batch_id: int) -> None:
        path = sinks.write_table(updates, sinks.new_run_folder(spark, f"{name}_updates"))
        handle(sinks.read_table_back(spark, path, updates.schema), batch_id)

    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_written)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def stream_daily(
    spark: SparkSession, landing: str, feed: str, table_root: str, checkpoint: str
) -> StreamingQuery:
    """Maintain the stored daily aggregate of ``feed`` (partitioned by day) from its landing folder."""
    spec = FEEDS[feed]
    table = StoredTable(spark, table_root, daily_schema(spec), "date")
    lines = read_feed_stream(spark, landing, spec)
    agg = dl.feed_daily(lines, spec, with_lineage=True)
    keys = [spec.key, "date"]

    def handle(updates: DataFrame, batch_id: int) -> None:
        table.apply(f"{feed}-batch-{batch_id}", lambda current: replace_rows(current, updates, keys, "date"))

    return _run(spark, agg, checkpoint, handle, f"{feed}_daily")


LATE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_days", T.LongType()),
    ]
)


def stream_late_lines(
    spark: SparkSession, landing: str, feed: str, table_root: str, checkpoint: str, days: int = LATENESS_DAYS
) -> StreamingQuery:
    """Maintain per-day line and late-line counts of ``feed`` in a table shared by all feeds."""
    table = StoredTable(spark, table_root, LATE_SCHEMA, "feed")
    lines = read_feed_stream(spark, landing, FEEDS[feed]).where(F.col("date").isNotNull())
    agg = lines.groupBy(F.lit(feed).alias("feed"), "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(is_late(days=days), 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(F.floor(delay_micros("date", "loaded_at") / F.lit(DAY_MICROS))).cast("bigint").alias("max_delay_days"),
    )

    def handle(updates: DataFrame, batch_id: int) -> None:
        table.apply(f"{feed}-batch-{batch_id}", lambda current: replace_rows(current, updates, ["feed", "date"], "feed"))

    return _run(spark, agg, checkpoint, handle, f"{feed}_late_lines")


def late_lines_view(table: DataFrame) -> DataFrame:
    return table.select(
        "feed", "date", "n_lines", "n_late", (F.col("n_late") / F.col("n_lines")).alias("late_share"), "max_delay_days"
    )


UNMAPPED_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("impressions", T.DoubleType()),
    ]
)


def stream_unmapped_ids(
    spark: SparkSession, landing: str, feed: str, mapping: DataFrame, table_root: str, checkpoint: str
) -> StreamingQuery:
    """Maintain the feed's IDs that the (static) crosswalk never mentions, with their volume."""
    spec = FEEDS[feed]
    table = StoredTable(spark, table_root, UNMAPPED_SCHEMA, "feed")
    lines = read_feed_stream(spark, landing, spec).where(F.col(spec.key).isNotNull())
    known = mapping_ids(mapping, spec.key)
    unmapped = lines.join(known, F.col(spec.key) == F.col("mapped_id"), "left_anti")
    agg = unmapped.groupBy(F.lit(feed).alias("feed"), F.col(spec.key).alias("id")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col(spec.impressions))), F.lit(0.0)).alias(
            "impressions"
        ),
    )

    def handle(updates: DataFrame, batch_id: int) -> None:
        table.apply(f"{feed}-batch-{batch_id}", lambda current: replace_rows(current, updates, ["feed", "id"], "feed"))

    return _run(spark, agg, checkpoint, handle, f"{feed}_unmapped_ids")


#: The rows that attach each feed's IDs to slices.
BRIDGES = {"dsp": gr.dsp_bridge, "ads": gr.ads_bridge, "rm": gr.rm_bridge}


class StreamingReconciliation:
    """The reconciliation detail and summary, kept current while feed lines arrive.

    The stream adds each micro-batch's lines to the feeds' stored daily aggregates,
    which are its only state. After a micro-batch updates some (ID, day) rows, the groups with a slice those rows attach to
    are recomputed from the three stored daily tables and their rows replaced
    in the stored detail and summary; other groups are not touched. The stored
    summary starts with every group empty, so groups that never receive a line
    keep their empty row.
    """

    def __init__(self, spark: SparkSession, root: str, mapping: DataFrame, optional_present: frozenset[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mapping = mapping
        self.optional_present = optional_present
        self.report = StoredReport(spark, f"{self.root}/report")
        self.daily = {
            n: StoredTable(spark, f"{self.root}/daily_{n}", daily_schema(s), "date") for n, s in FEEDS.items()
        }
        index = gr.id_index(mapping)
        folder = sinks.new_run_folder(spark, "streaming_reconciliation")
        self.groups = sinks.written(gr.resolve_groups(mapping, index=index), f"{folder}/groups")
        self.slices = sinks.written(gr.expand_slices(self.groups, mapping, index=index), f"{folder}/slices")

    def _daily_tables(self) -> dict[str, DataFrame]:
        return {n: t.read() for n, t in self.daily.items()}

    def start_empty(self) -> None:
        """Store the report of no lines at all: every group present and empty."""
        empty = {n: self.spark.createDataFrame([], daily_schema(s)) for n, s in FEEDS.items()}
        report = reconcile_daily(
            self.mapping, empty, True, self.optional_present, groups=self.groups, slices=self.slices
        )
        side_by_side(
            lambda: self.report.detail.apply("initial", lambda _: with_bucket(report.detail)),
            lambda: self.report.summary.apply("initial", lambda _: with_bucket(report.summary)),
        )

    def stream(self, landings: dict[str, str], checkpoint: str) -> StreamingQuery:
        """Read the feeds from their landing folders in one query, so that a micro-batch refreshes a group once."""
        lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [self._lines(n, at) for n, at in landings.items()])
        metrics = dict.fromkeys(m for feed in landings for m in FEEDS[feed].output_metrics)

        def handle(batch: DataFrame, batch_id: int) -> None:
            load_id = f"batch-{batch_id}"
            folder = sinks.new_run_folder(self.spark, "reconciliation_batch")
            sums = batch.groupBy("feed", "id", "date").agg(
                *[F.sum(m).alias(m) for m in metrics], F.count(F.lit(1)).alias("n_lines"), F.max("loaded_at").alias("last_loaded_at")
            )
            sums = sinks.read_table_back(self.spark, sinks.write_table(sums, f"{folder}/sums"), sums.schema)
            new = {
                feed: sums.where(F.col("feed") == feed).withColumnRenamed("id", spec.key).select(*daily_schema(spec).fieldNames())
                for feed, spec in FEEDS.items()
                if feed in landings
            }
            attached = [BRIDGES[feed](self.slices).join(new[feed], FEEDS[feed].key, "left_semi").select(*gr.GROUP_ID) for feed in new]
            touched, *_ = side_by_side(
                lambda: sinks.written(reduce(DataFrame.unionByName, attached).distinct(), f"{folder}/touched"),
                *[partial(merge_daily, self.spark, self.daily[feed].root, new[feed], FEEDS[feed], load_id) for feed in new],
            )
            plan = reconcile_daily(
                self.mapping,
                self._daily_tables(),
                True,
                self.optional_present,
                only_groups=touched,
                groups=self.groups,
                slices=self.slices,
            )
            aligned = sinks.written(plan.aligned, f"{folder}/aligned")
            _, detail, summary = report_from_aligned(plan.groups, plan.slices, aligned, self.optional_present)
            side_by_side(
                lambda: self.report.detail.apply(load_id, lambda cur: replace_groups(cur, with_bucket(detail), touched)),
                lambda: self.report.summary.apply(load_id, lambda cur: replace_groups(cur, with_bucket(summary), touched)),
            )

        return (
            lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .queryName("reconciliation")
            .start()
        )

    def _lines(self, feed: str, landing: str) -> DataFrame:
        spec = FEEDS[feed]
        lines = read_feed_stream(self.spark, landing, spec).where(F.col("date").isNotNull() & F.col(spec.key).isNotNull())
        return lines.select(F.lit(feed).alias("feed"), F.col(spec.key).alias("id"), "date", "loaded_at", *spec.output_metrics)

    def detail(self) -> DataFrame:
        return self.report.read_detail()

    def summary(self) -> DataFrame:
        return self.report.read_summary()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has read everything that had landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
