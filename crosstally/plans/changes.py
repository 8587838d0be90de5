"""What changed between two written runs of the reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.plans.inputs import load_inputs
from crosstally.plans.runs import DETAIL_SCHEMA, write_run
from crosstally.sources import sinks

DETAIL_KEY = ("group_kind", "group_key", "is_total", "rm_id", "date")
#: Sums of the same lines may differ by this much, relative to the larger one, when they were added in another order.
ROUNDING = 1e-9


def _differs(before: Column, after: Column, dtype: T.DataType) -> Column:
    same = before.eqNullSafe(after)
    if isinstance(dtype, T.DoubleType):
        near = F.abs(before - after) <= F.greatest(F.abs(before), F.abs(after)) * ROUNDING
        same = same | F.coalesce(near, F.lit(False))
    return ~same


def detail_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per detail row that was added, removed or changed, with the names of the changed columns.

    Keys may be NULL and then match each other. A NULL differs from any value.
    """
    values = sorted(set(earlier.columns) - set(DETAIL_KEY))
    old = earlier.select(*[F.col(c).alias(f"old_{c}") for c in earlier.columns], F.lit(True).alias("in_old"))
    new = later.select(*later.columns, F.lit(True).alias("in_new"))
    both = old.join(new, [F.col(f"old_{c}").eqNullSafe(F.col(c)) for c in DETAIL_KEY], "full")
    names = [F.when(_differs(F.col(f"old_{c}"), F.col(c), earlier.schema[c].dataType), F.lit(c)) for c in values]
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").otherwise("changed")
    keys = [F.when(F.col("in_new").isNull(), F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in DETAIL_KEY]
    compared = both.select(*keys, change.alias("change"), F.array_compact(F.array(*names)).alias("changed_columns"))
    return compared.where("change != 'changed' OR size(changed_columns) > 0").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
    )


def run_changes(spark: SparkSession, earlier: str, later: str, fmt: str = sinks.FORMAT) -> DataFrame:
    """:func:`detail_changes` between any two run folders written as ``fmt``."""
    details = [sinks.read_table_back(spark, f"{folder}/detail", DETAIL_SCHEMA, fmt) for folder in (earlier, later)]
    return detail_changes(*details)


def report_run_changes(spark: SparkSession, tables_dir: str, cut: str = "2026-09-01 00:00:00") -> DataFrame:
    """Write the report as it was before the loads since ``cut`` and as it is now, and list what changed."""
    inputs = load_inputs(spark, tables_dir)
    earlier = write_run(spark, inputs.loaded(before=cut), sinks.new_run_folder(spark, "reconcile"))
    later = write_run(spark, inputs, sinks.new_run_folder(spark, "reconcile"))
    return run_changes(spark, earlier.folder, later.folder)
