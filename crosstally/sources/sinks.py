"""Writing runs: time-stamped run folders in the cluster's shared folder.

Every job writes under a new ``run=<timestamp>-<suffix>`` folder and never
overwrites one: a second write to the same folder fails. The shared folder is
the one the session names in ``spark.checkpoint.dir``, so intermediate tables
and reports survive the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crosstally.sources.tables import CSV_OPTIONS, hadoop_fs

FORMAT = "parquet"
#: A text file is read by a single task, since its values may hold line breaks, so large tables need several.
TEXT_FILE_LINES = 250_000


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder the session names."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, unique run folder for ``job`` under ``root`` (default: the shared folder)."""
    base = (root or shared_folder(spark) + "/crosstally").rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{base}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = FORMAT) -> str:
    """Write ``df`` to a new table at ``path``; fails if the path already exists."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=TEXT_FILE_LINES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = FORMAT) -> DataFrame:
    """A written table read with its declared schema (partition values stay text).

    Columns come back in ``schema`` order, whatever the partition layout.
    """
    reader = spark.read.options(**CSV_OPTIONS) if fmt == "csv" else spark.read
    return reader.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Read tables of very many folders inside: a listing task takes many folders, as starting it costs more than one."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new table at ``path`` and read back, so later steps don't compute it again."""
    return read_table_back(df.sparkSession, write_table(df, path), df.schema)


def write_if_any(df: DataFrame, path: str, fmt: str = FORMAT) -> bool:
    """Write ``df`` only when it has rows; True when it was written."""
    if df.isEmpty():
        return False
    write_table(df, path, fmt=fmt)
    return True
