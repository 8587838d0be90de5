"""Finding and reading the raw input tables with declared schemas.

A bundle is a folder holding the crosswalk and up to three feeds, each a table
named after its role (case does not matter). Only the crosswalk is required;
a feed that is not supplied behaves as an empty feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS
from crosstally.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

_EXTENSIONS = {"parquet": ".parquet", "csv": ".csv", "json": ".json", "orc": ".orc"}


#: Text tables have a header; a quoted value may hold quotes, line breaks and outer spaces.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InputError(ValueError):
    """A required table or column is missing from the input."""


@dataclass(frozen=True)
class RawTable:
    """A raw table read with its declared schema, and the columns its source had."""

    name: str
    df: DataFrame
    present: frozenset[str]

    def dtype(self, column: str) -> T.DataType:
        return self.df.schema[column].dataType


def hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def find_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str | None:
    """Path of table ``name`` inside ``folder``, matched case-insensitively, or None."""
    fs, path = hadoop_fs(spark, folder)
    if not fs.exists(path):
        raise InputError(f"input folder not found: {folder}")
    wanted = name.lower()
    ext = _EXTENSIONS.get(fmt, "")
    for status in fs.listStatus(path):
        entry = status.getPath().getName()
        base = entry[: -len(ext)] if ext and entry.lower().endswith(ext) else entry
        if base.lower() == wanted:
            return status.getPath().toString()
    return None


def source_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The columns a source has, in its order. CSV columns are text, named by the header.

    JSON lines name their own columns, so all of them are read.
    """
    reader = spark.read.format(fmt)
    return (reader.options(**CSV_OPTIONS) if fmt == "csv" else reader).load(path).schema


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> RawTable:
    """Read ``table`` from ``path`` with its declared types; fail on a missing key column.

    Columns are found by name, without regard to case, wherever they stand and whatever
    stands beside them. Columns absent from the source are not invented here; ``present``
    tells the conforming step which optional counters the export carried. A feed without
    its day column keeps the source's first column, which then holds the day. The files of
    a CSV table must share one header; a file with another one fails the read.
    """
    declared = {f.name.lower(): f for f in RAW_SCHEMAS[table].fields}
    source = source_schema(spark, path, fmt)
    available = {f.name.lower() for f in source.fields}
    missing = [c for c in REQUIRED_COLUMNS[table] if c.lower() not in available]
    if missing:
        raise InputError(f"{table} must contain column(s) {', '.join(missing)} (even if values are blank)")
    day = next((spec.date_column for spec in FEEDS.values() if spec.table == table), None)
    undeclared_day = source.fields[:1] if day and day.lower() not in available else []
    kept = [f for f in source.fields if f.name.lower() in declared or f in undeclared_day]
    wanted = [declared.get(f.name.lower(), f) for f in kept]
    if fmt == "csv":
        lines = spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(source).csv(path)
    else:
        typed = T.StructType([T.StructField(f.name, w.dataType) for f, w in zip(kept, wanted)])
        lines = spark.read.format(fmt).schema(typed).load(path)
    df = lines.select(*(F.col(f"`{f.name}`").try_cast(w.dataType).alias(w.name) for f, w in zip(kept, wanted)))
    return RawTable(table, df, frozenset(w.name for w in wanted if w.name.lower() in declared))


def read_bundle(
    spark: SparkSession,
    folder: str,
    feeds: tuple[str, ...] = ("dsp_report", "ads_report", "rm_report"),
    fmt: str = "parquet",
) -> dict[str, RawTable | None]:
    """The crosswalk and the supplied feeds of a bundle folder.

    The crosswalk is required; a feed that is not listed in ``feeds`` or not
    found in the folder is returned as None.
    """
    mapping_path = find_table(spark, folder, "placement_map", fmt)
    if mapping_path is None:
        raise InputError(f"the crosswalk table placement_map is required in {folder}")
    bundle: dict[str, RawTable | None] = {"placement_map": read_table(spark, mapping_path, "placement_map", fmt)}
    for feed in ("dsp_report", "ads_report", "rm_report"):
        path = find_table(spark, folder, feed, fmt) if feed in feeds else None
        bundle[feed] = read_table(spark, path, feed, fmt) if path else None
    return bundle
