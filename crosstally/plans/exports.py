"""The platform's daily totals from numbered exports, whose redeliveries replace one another.

The stored table holds one row per export, creative and day, so replacing an export is
replacing its rows; the daily totals are their sums. An export whose delivery has no usable
line keeps one row without a creative, which records the delivery that is applied. Which
delivery wins depends only on its time, so deliveries may come in any order, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS
from crosstally.sources import sinks
from crosstally.sources.conform import conform_feed, quarantine_lines
from crosstally.sources.stored import StoredTable, touched_partitions
from crosstally.sources.tables import InputError, RawTable, find_table, read_table

DSP = FEEDS["dsp"]
#: Exports of a partition of the stored table; their numbers grow, so new loads touch the last partitions.
EXPORTS_PER_PARTITION = 10_000
EXPORT_DAYS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("creative_id", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in DSP.output_metrics],
        T.StructField("n_lines", T.LongType()),
        T.StructField("export_range", T.LongType()),
    ]
)
DELIVERY = ["load_id", "delivered_at"]


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of each export's latest delivery."""
    latest = rows.groupBy("load_id").agg(F.max("delivered_at").alias("delivered_at"))
    return rows.join(latest, DELIVERY, "left_semi")


def export_days(lines: DataFrame) -> DataFrame:
    """Sums per delivery, creative and day; lines without either count in one row without both."""
    usable = F.col("date").isNotNull() & F.col("creative_id").isNotNull()
    keys = [F.when(usable, F.col(c)).alias(c) for c in ("creative_id", "date")]
    sums = [F.sum(m).alias(m) for m in DSP.output_metrics]
    return (
        lines.groupBy(*DELIVERY, *keys)
        .agg(*sums, F.count(F.lit(1)).alias("n_lines"))
        .withColumn("export_range", F.floor(F.col("load_id") / EXPORTS_PER_PARTITION))
    )


def apply_deliveries(table: StoredTable, lines: DataFrame, load: str) -> bool:
    """Let the deliveries in ``lines``, each given whole, replace the earlier ones of their exports."""
    new = export_days(lines)

    def merged(current: DataFrame) -> DataFrame:
        stored = touched_partitions(current, new, "export_range")
        unseen = new.join(stored.select(*DELIVERY).distinct(), DELIVERY, "left_anti")
        return latest_deliveries(stored.unionByName(unseen.select(stored.columns)))

    return table.apply(load, merged)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per creative and day, the sums over all exports."""
    return (
        rows.where("creative_id IS NOT NULL")
        .groupBy("creative_id", "date")
        .agg(
            *[F.sum(m).alias(m) for m in DSP.output_metrics],
            F.sum("n_lines").alias("n_lines"),
            F.count(F.lit(1)).alias("n_exports"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def as_known(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each day's totals at every moment at which a delivery changed them.

    ``delivered`` has the sums per delivery, creative and day, ``deliveries`` every delivery, also those
    without usable lines. A delivery adds its sums when it arrives, and the next one of its export takes
    them away again, so the figures at any moment are running sums over a day's changes.
    """
    sums = ("dsp_requested", "dsp_shown", "dsp_clicks")
    of_day = delivered.where("creative_id IS NOT NULL").groupBy(*DELIVERY, "date").agg(*[F.sum(m).alias(m) for m in sums])
    following = F.lead("delivered_at").over(Window.partitionBy("load_id").orderBy("delivered_at"))
    replaced = of_day.join(deliveries.select(*DELIVERY).distinct().withColumn("replaced_at", following), DELIVERY)
    arrives = replaced.select("date", F.col("delivered_at").alias("known_at"), *sums, F.lit(1).alias("n_exports"))
    leaves = replaced.where("replaced_at IS NOT NULL").select(
        "date", F.col("replaced_at").alias("known_at"), *[(-F.col(m)).alias(m) for m in sums], F.lit(-1).alias("n_exports")
    )
    changes = arrives.unionByName(leaves).groupBy("date", "known_at").agg(*[F.sum(c).alias(c) for c in (*sums, "n_exports")])
    in_order = Window.partitionBy("date").orderBy("known_at")
    so_far = changes.select("date", "known_at", *[F.sum(c).over(in_order).alias(c) for c in (*sums, "n_exports")])
    known = so_far.withColumns({m: F.when(F.col("n_exports") > 0, F.col(m)).otherwise(0.0) for m in sums})  # no rounding error is left
    return known.withColumn("requested_change", F.col("dsp_requested") - F.lag("dsp_requested").over(in_order))


def figures_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's platform totals as they were known after every delivery, redeliveries included."""
    lines = conform_feed(_exports(spark, tables_dir), DSP, keep=("load_id", "delivered_at"))
    delivered = sinks.written(export_days(lines), sinks.new_run_folder(spark, "figures_as_known"))
    return as_known(delivered, delivered)


def _exports(spark: SparkSession, tables_dir: str) -> RawTable:
    path = find_table(spark, tables_dir, "dsp_exports")
    if path is None:
        raise InputError(f"table dsp_exports not found in {tables_dir}")
    return read_table(spark, path, "dsp_exports")


def dsp_daily_from_exports(spark: SparkSession, tables_dir: str, cut: str = "2026-09-01 00:00:00") -> DataFrame:
    """Build the stored table from deliveries before ``cut``, apply the later ones, and total the days.

    Undated lines go to the run's quarantine with the number and file of their export.
    """
    raw = _exports(spark, tables_dir)
    folder = sinks.new_run_folder(spark, "dsp_exports")
    sinks.write_table(quarantine_lines(raw, DSP, keep=("load_id", "file_name")), f"{folder}/quarantine")
    lines = conform_feed(raw, DSP, keep=("load_id", "delivered_at"))
    table = StoredTable(spark, f"{folder}/export_days", EXPORT_DAYS, "export_range")
    early = F.col("delivered_at") < F.lit(cut).cast("timestamp_ntz")
    apply_deliveries(table, lines.where(early), f"before-{cut}")
    apply_deliveries(table, lines.where(~early), f"since-{cut}")
    return sinks.written(daily_totals(table.read()), f"{folder}/daily")


def column_history(lines: DataFrame) -> DataFrame:
    """Which fields JSON lines have, with which type of value, and from when to when.

    ``lines`` has one object as text per row, in ``value``; only its ``delivered_at`` must be known. One row
    per field and type (number or string): its lines, the first and last delivery with it, and whether it
    appeared after the first delivery of all or vanished before the last.
    """
    parsed = lines.select(F.parse_json("value").alias("line"))
    parsed = parsed.select("line", F.variant_get("line", "$.delivered_at", "string").cast("timestamp_ntz").alias("delivered_at"))
    fields = parsed.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("line").outer())).select("key", "value", "delivered_at")
    json_type = F.when(F.schema_of_variant("value") == "STRING", "string").otherwise("number")
    found = fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("delivered_at").alias("first_delivered_at"), F.max("delivered_at").alias("last_delivered_at")
    )
    every = Window.partitionBy()  # a row per field and type
    return found.withColumn("appeared", F.col("first_delivered_at") > F.min("first_delivered_at").over(every)).withColumn(
        "vanished", F.col("last_delivered_at") < F.max("last_delivered_at").over(every)
    )
