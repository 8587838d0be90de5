"""Stored tables that are updated in place, one load at a time, on plain Parquet.

A stored table is a folder with

* ``data/``: the rows, partitioned by one column (a day or a group bucket), so
  an update rewrites only the partitions it touches (dynamic partition
  overwrite) and leaves the others as they are;
* ``ledger/``: one small JSON record per step of each load (``staged``,
  ``applied``), written with Spark so it lives wherever the data does;
* ``staged/``: the new content of the touched partitions, written in full
  before any partition is replaced.

Applying a load is: skip it if the ledger says it was applied; otherwise
reuse its staged content if a previous attempt staged it, else compute and
stage it; then overwrite the touched partitions from the staged copy and
record the load as applied. A stop at any point is safe: a rerun either skips
the load or replays the same staged content, so nothing is lost or counted
twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sources import sinks

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("staged_path", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


class StoredTable:
    """A partitioned Parquet table at ``root`` maintained load by load."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def exists(self) -> bool:
        return sinks.path_exists(self.spark, self.data_path)

    def read(self) -> DataFrame:
        """The current rows, columns in schema order."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return sinks.read_table_back(self.spark, self.data_path, self.schema)

    def ledger(self) -> DataFrame:
        path = f"{self.root}/ledger"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).json(path)

    def _record(self, load_id: str, state: str, staged_path: str | None = None) -> None:
        row = self.spark.createDataFrame(
            [(load_id, state, staged_path)], "load_id string, state string, staged_path string"
        ).withColumn("recorded_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").json(f"{self.root}/ledger")

    def _progress(self) -> tuple[set[str], list[tuple[str, str]]]:
        """The applied loads, and those only staged with their staged paths, in the order of staging."""
        steps = self.ledger().collect()  # two short records per load
        applied = {r.load_id for r in steps if r.state == "applied"}
        staged = [r for r in steps if r.state == "staged" and r.load_id not in applied]
        return applied, [(r.load_id, r.staged_path) for r in sorted(staged, key=lambda r: r.recorded_at)]

    def _replace_partitions(self, load_id: str, staged: str) -> None:
        # Otherwise every task would add a file to nearly every partition.
        (
            sinks.read_table_back(self.spark, staged, self.schema)
            .hint("rebalance", self.partition_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_column)
            .parquet(self.data_path)
        )
        self._record(load_id, "applied", staged)

    def applied_loads(self) -> list[str]:
        return [r.load_id for r in self.ledger().where(F.col("state") == "applied").select("load_id").distinct().collect()]

    def is_applied(self, load_id: str) -> bool:
        return not self.ledger().where((F.col("load_id") == load_id) & (F.col("state") == "applied")).isEmpty()

    def apply(self, load_id: str, new_partitions: Callable[[DataFrame], DataFrame]) -> bool:
        """Apply one load; False when the ledger shows it was applied already.

        ``new_partitions(current)`` returns the complete new content of every
        partition the load touches, computed from the current rows.
        """
        # A load that stopped halfway comes first: its content was computed from the rows as they are now.
        applied, unfinished = self._progress()
        for other, staged in unfinished:
            self._replace_partitions(other, staged)
        if any(other == load_id for other, _ in unfinished):
            return True
        if load_id in applied:
            return False
        name = re.sub(r"[^\w.-]", "_", load_id)  # not every file system takes colons
        staged = f"{self.root}/staged/load={name}/attempt={uuid.uuid4().hex[:12]}"
        sinks.write_table(new_partitions(self.read()).select(*self.schema.fieldNames()), staged)
        self._record(load_id, "staged", staged)
        self._replace_partitions(load_id, staged)
        return True


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run steps that update different tables at the same time, as each is a row of short jobs; their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def touched_partitions(current: DataFrame, updates: DataFrame, partition_column: str) -> DataFrame:
    """Current rows of the partitions that ``updates`` touch (a semi-join, so
    the scan is pruned to those partitions at run time)."""
    touched = updates.select(partition_column).distinct()
    return current.join(touched, partition_column, "left_semi")


def replace_rows(current: DataFrame, updates: DataFrame, keys: list[str], partition_column: str) -> DataFrame:
    """New content of the touched partitions: rows of ``updates`` replace rows with the same keys."""
    kept = touched_partitions(current, updates, partition_column).join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
