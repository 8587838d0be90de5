"""Conforming raw tables: normalized IDs, parsed days, coerced counters.

Each function is one ``select`` over the raw table, so Catalyst prunes the raw
columns it does not use and the whole step stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT_DATE_FORMATS, FEEDS, FeedSpec
from crosstally.functions import coerce_metric, id_text, normalize_id, parse_report_date
from crosstally.sources.schemas import CONFORMED_SCHEMAS
from crosstally.sources.tables import RawTable


def conform_mapping(raw: RawTable) -> DataFrame:
    """The crosswalk with its three IDs normalized; every line, repeats and blanks kept.

    ``row_no`` orders the lines (first line wins). A source without it is
    numbered in file order, which is reliable only for a single-split file.
    """
    df = raw.df
    order = F.col("row_no") if "row_no" in raw.present else F.monotonically_increasing_id() + 1
    ids = [normalize_id(F.col(c)).alias(c) for c in ("creative_id", "rm_id", "ads_id")]
    return df.select(order.cast("bigint").alias("row_no"), *ids)


def date_source(raw: RawTable, spec: FeedSpec) -> Column:
    """The raw column holding a feed line's day."""
    if spec.date_column in raw.present:
        return F.col(spec.date_column)
    # An export without its day column carries the day first, as spreadsheets do.
    return F.col(raw.df.columns[0])


def date_dtype(raw: RawTable, spec: FeedSpec):
    """The declared type of :func:`date_source`."""
    name = spec.date_column if spec.date_column in raw.present else raw.df.columns[0]
    return raw.dtype(name)


def _metric(raw: RawTable, name: str) -> Column:
    if name in raw.present:
        return coerce_metric(F.col(name), raw.dtype(name))
    return F.lit(0.0)


def _day(raw: RawTable, spec: FeedSpec, formats: tuple[str, ...]) -> Column:
    return parse_report_date(date_source(raw, spec), date_dtype(raw, spec), formats)


def conform_feed(
    raw: RawTable, spec: FeedSpec, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every line of a feed with ``date`` (NULL when the day does not parse),
    normalized key, counters as finite doubles and derived gross totals.

    ``formats`` are the day formats of text exports; ``keep`` names raw columns to carry along.
    """
    date = _day(raw, spec, formats)
    key = id_text(F.col(spec.key), raw.dtype(spec.key))
    metrics = {m: _metric(raw, m) for m in spec.metrics}
    derived = [(metrics[a] + metrics[b]).alias(name) for name, (a, b) in spec.derived.items()]
    loaded = F.col("loaded_at") if "loaded_at" in raw.present else F.lit(None).cast("timestamp_ntz")
    return raw.df.select(
        date.alias("date"),
        key.alias(spec.key),
        *[c.alias(m) for m, c in metrics.items()],
        *derived,
        loaded.alias("loaded_at"),
        *keep,
    )


def quarantine_lines(
    raw: RawTable, spec: FeedSpec, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The lines that :func:`conform_feed` finds no day for, with what they would have added."""
    loaded = F.col("loaded_at") if "loaded_at" in raw.present else F.lit(None).cast("timestamp_ntz")
    return raw.df.where(_day(raw, spec, formats).isNull()).select(
        F.lit(spec.name).alias("feed"),
        date_source(raw, spec).cast("string").alias("raw_date"),
        id_text(F.col(spec.key), raw.dtype(spec.key)).alias("id"),
        _metric(raw, spec.impressions).alias("impressions"),
        _metric(raw, spec.clicks).alias("clicks"),
        loaded.alias("loaded_at"),
        *keep,
    )


def dated(conformed: DataFrame) -> DataFrame:
    """Conformed lines that have a day; the others belong to the quarantine."""
    return conformed.where(F.col("date").isNotNull())


def empty_feed(spark, feed: str) -> DataFrame:
    """A feed that was not supplied: no lines, with the conformed schema."""
    return spark.createDataFrame([], CONFORMED_SCHEMAS[feed])


def optional_present(raws: dict[str, RawTable | None]) -> frozenset[str]:
    """Optional counters whose column the supplied feeds carry."""
    present: set[str] = set()
    for spec in FEEDS.values():
        raw = raws.get(spec.table)
        if raw is not None:
            present.update(m for m in spec.optional if m in raw.present)
    return frozenset(present)
