"""From raw tables to the conformed inputs of a reconciliation."""

from __future__ import annotations

from pyspark.sql import SparkSession

from crosstally.config import DEFAULT_DATE_FORMATS, FEEDS
from crosstally.plans.reconcile import Inputs
from crosstally.sources.conform import conform_feed, conform_mapping, optional_present
from crosstally.sources.tables import RawTable, read_bundle

ALL_FEED_TABLES = ("dsp_report", "ads_report", "rm_report")


def inputs_from_raw(
    raws: dict[str, RawTable | None],
    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS,
    keep: dict[str, tuple[str, ...]] | None = None,
) -> Inputs:
    """Conform a bundle of raw tables; a feed that is None stays unsupplied.

    ``keep`` names raw columns that a feed's lines carry along.
    """
    conformed = {}
    for name, spec in FEEDS.items():
        raw = raws.get(spec.table)
        conformed[name] = conform_feed(raw, spec, date_formats, keep=(keep or {}).get(name, ())) if raw is not None else None
    return Inputs(
        mapping=conform_mapping(raws["placement_map"]),
        dsp=conformed["dsp"],
        ads=conformed["ads"],
        rm=conformed["rm"],
        optional_present=optional_present(raws),
    )


def load_inputs(
    spark: SparkSession,
    folder: str,
    feeds: tuple[str, ...] = ALL_FEED_TABLES,
    fmt: str = "parquet",
    keep: dict[str, tuple[str, ...]] | None = None,
) -> Inputs:
    """Read the crosswalk and the feeds listed in ``feeds`` from ``folder``, conformed."""
    return inputs_from_raw(read_bundle(spark, folder, feeds, fmt), keep=keep)
