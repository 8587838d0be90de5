"""Positions of the detail rows in the finished report, computed without a single-task sort.

The rows are range-partitioned and sorted within partitions; each row's
position is its index inside its partition plus the number of rows in all
earlier partitions. Only one row per partition (its count) is combined in a
small window, so the numbering scales with the data instead of funnelling
every row through one task as a global ``row_number()`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.sources import sinks

# Report order: key as text (10 before 9), kind, daily rows before the total,
# rm placement with NULL first, then day.
ORDER_KEYS = ("group_key", "group_kind", "is_total", "rm_id", "date")


def with_positions(df: DataFrame, keys: tuple[str, ...], partitions: int | None = None) -> DataFrame:
    """``df`` with ``position`` = 1-based rank in ascending ``keys`` order (NULLs first).

    ``keys`` must identify rows uniquely for the numbering to be deterministic. The ranged
    rows are written once, since a second evaluation could place its range bounds elsewhere.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    ranged = sinks.written(placed, sinks.new_run_folder(df.sparkSession, "report_order"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + F.col("_index") + 1)
        .drop("_part", "_index", "_offset")
    )


def report_positions(detail: DataFrame) -> DataFrame:
    """Every detail row with its 1-based position in the report."""
    return with_positions(detail.select(*ORDER_KEYS), ORDER_KEYS).select(
        "position", "group_kind", "group_key", "is_total", "rm_id", "date"
    )
