"""Exports that keep the column headers of their source.

Each export comes with a list from header to column, so nobody has to rewrite it first. Several exports
can feed one table, each under headers of its own, for instance those of two ad servers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS, MAPPING_TABLE
from crosstally.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from crosstally.sources.tables import CSV_OPTIONS, InputError, RawTable, source_schema


@dataclass(frozen=True)
class Export:
    """One export: the table it feeds, where it is, and which column each of its headers stands for.

    Headers compare exactly, and those that aren't listed are ignored. ``one_line_rows`` says that no value
    of a text export holds a line break, so that Spark can split large files among tasks.
    """

    table: str
    path: str
    columns: dict[str, str]
    fmt: str = "csv"
    one_line_rows: bool = False


def _lines(spark: SparkSession, export: Export, types: dict[str, T.DataType]) -> tuple[DataFrame, list[str]]:
    """The export's rows, and the header of each of their columns."""
    if export.fmt == "csv":
        options = CSV_OPTIONS | {"multiLine": not export.one_line_rows}
        source = source_schema(spark, export.path, "csv")
        return spark.read.options(**options, enforceSchema=False).schema(source).csv(export.path), source.names
    if export.fmt == "json":  # the listed fields are all that is needed, so the lines are read only once
        fields = [T.StructField(header, types[column]) for header, column in export.columns.items()]
        return spark.read.schema(T.StructType(fields)).json(export.path), list(export.columns)
    lines = spark.read.format(export.fmt).load(export.path)
    return lines, lines.columns


def read_export(spark: SparkSession, export: Export) -> RawTable:
    """The export as a raw table with the table's own column names.

    A listed column that the export lacks is left out, which makes a counter 0. Fails if a column that the
    table can't do without isn't there. Days stay as they are written, for the run's date formats.
    """
    days = {spec.date_column for spec in FEEDS.values() if spec.table == export.table}
    types = {f.name: T.StringType() if f.name in days else f.dataType for f in RAW_SCHEMAS[export.table].fields}
    if unknown := sorted(set(export.columns.values()) - set(types)):
        raise InputError(f"{export.table} has no column {', '.join(unknown)}")
    lines, headers = _lines(spark, export, types)
    found = {export.columns[h]: str(i) for i, h in enumerate(headers) if h in export.columns}
    if missing := [c for c in REQUIRED_COLUMNS[export.table] if c not in found]:
        raise InputError(f"{export.path} must have header(s) for {', '.join(missing)}")
    by_place = lines.toDF(*map(str, range(len(headers))))
    kept = [F.col(place).try_cast(types[column]).alias(column) for column, place in found.items()]
    return RawTable(export.table, by_place.select(*kept), frozenset(found))


def read_exports(spark: SparkSession, exports: list[Export]) -> dict[str, RawTable | None]:
    """The crosswalk and the feeds of ``exports``; those of one table are taken together."""
    tables: dict[str, RawTable | None] = {MAPPING_TABLE: None, **{spec.table: None for spec in FEEDS.values()}}
    for export in exports:
        new, known = read_export(spark, export), tables[export.table]
        if known is not None:
            both = known.df.unionByName(new.df, allowMissingColumns=True)
            new = RawTable(export.table, both, known.present | new.present)
        tables[export.table] = new
    if tables[MAPPING_TABLE] is None:
        raise InputError(f"an export of the crosswalk table {MAPPING_TABLE} is required")
    return tables
