"""Input audits: what the cleaning did to the raw feeds and the crosswalk.

Each audit aggregates per ID or per value first and only then joins to the
crosswalk, so the join sees one row per distinct ID instead of every line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS, LATENESS_DAYS, FeedSpec
from crosstally.functions import coerce_metric, day_start, id_text, metric_state, normalize_id, parse_report_date
from crosstally.operators.mapping import mapping_warnings
from crosstally.sources.conform import date_dtype, date_source, conform_feed
from crosstally.sources.tables import RawTable

DAY_MICROS = 86_400_000_000


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_id_text(raw: RawTable, column: str) -> Column:
    """A raw ID as text, numbers as their decimal digits, otherwise untouched."""
    dtype = raw.dtype(column)
    return F.col(column) if isinstance(dtype, T.StringType) else id_text(F.col(column), dtype)


def normalized_id_catalog(raws: dict[str, RawTable | None]) -> DataFrame:
    """Every distinct raw ID spelling per table and column, its normal form and line count."""
    columns = [("placement_map", c) for c in ("creative_id", "rm_id", "ads_id")]
    columns += [(spec.table, spec.key) for spec in FEEDS.values()]
    parts = []
    for table, column in columns:
        raw = raws.get(table)
        if raw is None:
            continue
        parts.append(
            raw.df.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                raw_id_text(raw, column).alias("raw_id"),
            )
        )
    counted = union_all(parts).groupBy("table_name", "column_name", "raw_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select(
        "table_name", "column_name", "raw_id", normalize_id("raw_id").alias("normalized_id"), "n_lines"
    )


def report_date_parse_audit(raw: RawTable, spec: FeedSpec = FEEDS["dsp"]) -> DataFrame:
    """Each distinct raw report-day value, how it parses, and its line count."""
    counted = raw.df.groupBy(F.col(spec.date_column).alias("raw_date")).agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select(
        F.col("raw_date").cast("string").alias("raw_date"),
        parse_report_date(F.col("raw_date"), raw.dtype(spec.date_column)).alias("parsed_date"),
        "n_lines",
    )


def metric_coercion_audit(raws: dict[str, RawTable | None]) -> DataFrame:
    """Per feed counter: values that were numbers, missing, unusable or negative."""
    parts = []
    for spec in FEEDS.values():
        raw = raws.get(spec.table)
        if raw is None:
            continue
        stats = []
        for m in spec.metrics:
            if m not in raw.present:
                continue
            state = metric_state(F.col(m), raw.dtype(m))
            value = coerce_metric(F.col(m), raw.dtype(m))
            stats.append(
                F.struct(
                    F.lit(m).alias("column_name"),
                    F.count_if(state == "missing").alias("n_missing"),
                    F.count_if(state == "unusable").alias("n_unusable"),
                    F.count_if(value < 0).alias("n_negative"),
                    F.coalesce(F.sum(value), F.lit(0.0)).alias("coerced_sum"),
                )
            )
        agg = raw.df.agg(F.count(F.lit(1)).alias("n_lines"), F.array(*stats).alias("stats"))
        parts.append(
            agg.select(F.lit(spec.name).alias("feed"), "n_lines", F.explode("stats").alias("s")).select(
                "feed", "s.column_name", "n_lines", "s.n_missing", "s.n_unusable", "s.n_negative", "s.coerced_sum"
            )
        )
    return union_all(parts)


def duplicate_feed_lines(raws: dict[str, RawTable | None]) -> DataFrame:
    """Sets of lines identical in every raw column (NULLs equal), with their copy count."""
    parts = []
    for spec in FEEDS.values():
        raw = raws.get(spec.table)
        if raw is None:
            continue
        copies = raw.df.groupBy(*raw.df.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
        parts.append(
            copies.select(
                F.lit(spec.name).alias("feed"),
                id_text(F.col(spec.key), raw.dtype(spec.key)).alias("id"),
                parse_report_date(date_source(raw, spec), date_dtype(raw, spec)).alias("date"),
                "copies",
            )
        )
    return union_all(parts)


def mapping_ids(mapping: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL normalized IDs of one crosswalk column."""
    return mapping.where(F.col(column).isNotNull()).select(F.col(column).alias("mapped_id")).distinct()


def unmapped_feed_ids(mapping: DataFrame, conformed: dict[str, DataFrame]) -> DataFrame:
    """Feed IDs absent from the crosswalk column of the same name, with their volume."""
    parts = []
    for name, lines in conformed.items():
        spec = FEEDS[name]
        per_id = (
            lines.where(F.col(spec.key).isNotNull())
            .groupBy(F.col(spec.key).alias("id"))
            .agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col(spec.impressions))), F.lit(0.0)).alias(
                    "impressions"
                ),
            )
        )
        unmapped = per_id.join(mapping_ids(mapping, spec.key), F.col("id") == F.col("mapped_id"), "left_anti")
        parts.append(unmapped.select(F.lit(name).alias("feed"), "*"))
    return union_all(parts)


def mapped_ids_without_data(mapping: DataFrame, daily: dict[str, DataFrame]) -> DataFrame:
    """Crosswalk IDs with no dated line in their own feed, and how many crosswalk lines carry them."""
    kinds = {"creative": ("creative_id", "dsp"), "rm": ("rm_id", "rm"), "ads": ("ads_id", "ads")}
    parts = []
    for kind, (column, feed) in kinds.items():
        carried = mapping.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("n_map_lines")
        )
        seen = daily[feed].select(F.col(FEEDS[feed].key).alias("seen_id")).distinct()
        parts.append(
            carried.join(seen, F.col("id") == F.col("seen_id"), "left_anti").select(
                F.lit(kind).alias("id_kind"), "id", "n_map_lines"
            )
        )
    return union_all(parts)


def delay_micros(date: Column | str, loaded_at: Column | str) -> Column:
    """Microseconds from 00:00 of the report day to the load."""
    d = F.col(date) if isinstance(date, str) else date
    loaded = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return F.timestamp_diff("MICROSECOND", day_start(d), loaded)


def is_late(date: Column | str = "date", loaded_at: Column | str = "loaded_at", days: int = LATENESS_DAYS) -> Column:
    return delay_micros(date, loaded_at) > F.lit(days * DAY_MICROS)


def late_lines_by_day(conformed: dict[str, DataFrame], days: int = LATENESS_DAYS) -> DataFrame:
    """Per feed and report day: lines, late lines, their share and the longest delay."""
    parts = []
    for name, lines in conformed.items():
        counts = (
            lines.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.sum(F.when(is_late(days=days), 1).otherwise(0)).cast("bigint").alias("n_late"),
                F.max(F.floor(delay_micros("date", "loaded_at") / F.lit(DAY_MICROS))).cast("bigint").alias(
                    "max_delay_days"
                ),
            )
        )
        parts.append(
            counts.select(
                F.lit(name).alias("feed"),
                "date",
                "n_lines",
                "n_late",
                (F.col("n_late") / F.col("n_lines")).alias("late_share"),
                "max_delay_days",
            )
        )
    return union_all(parts)


def case_mismatch_rm_ids(mapping: DataFrame, rm_lines: DataFrame) -> DataFrame:
    """Feed rm IDs that miss the crosswalk only by letter case, with the ID they would match."""
    per_id = rm_lines.where(F.col("rm_id").isNotNull()).groupBy(F.col("rm_id").alias("feed_rm_id")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    known = mapping_ids(mapping, "rm_id")
    missing = per_id.join(known, F.col("feed_rm_id") == F.col("mapped_id"), "left_anti")
    return missing.join(known, F.lower("feed_rm_id") == F.lower("mapped_id")).select(
        "feed_rm_id", F.col("mapped_id").alias("mapped_rm_id"), "n_lines"
    )


def _checks(table: str, aggregated: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """Turn a one-row aggregate with one column per check into rows (table, check, n)."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_lines"))
                for c in checks
            ]
        )
    )
    return aggregated.select(F.lit(table).alias("table_name"), rows.alias("r")).select(
        "table_name", "r.check_name", "r.n_lines"
    )


def input_quality_report(raws: dict[str, RawTable | None], mapping: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """One row per table and check with the number of failing lines (0 when none)."""
    parts = []
    for spec in FEEDS.values():
        raw = raws.get(spec.table)
        if raw is None:
            continue
        lines = conform_feed(raw, spec)
        key = F.col(spec.key)
        per_line = lines.agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("date").isNull(), 1).otherwise(0)).alias("undated"),
            F.sum(F.when(key.isNull(), 1).otherwise(0)).alias("null_id"),
            F.sum(F.when(F.col("date").isNotNull() & is_late(days=days), 1).otherwise(0)).alias("late"),
        )
        per_id = lines.where(key.isNotNull()).groupBy(key.alias("id")).agg(F.count(F.lit(1)).alias("n"))
        unmapped = per_id.join(mapping_ids(mapping, spec.key), F.col("id") == F.col("mapped_id"), "left_anti").agg(
            F.sum("n").alias("unmapped_id")
        )
        repeated = (
            raw.df.groupBy(*raw.df.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum(F.col("n") - 1).alias("repeated"))
        )
        parts += [
            _checks(spec.table, per_line, ("lines", "undated", "null_id", "late")),
            _checks(spec.table, unmapped, ("unmapped_id",)),
            _checks(spec.table, repeated, ("repeated",)),
        ]
    ids = ("creative_id", "rm_id", "ads_id")
    all_blank = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in ids])
    lines = mapping.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(all_blank, 1).otherwise(0)).alias("blank_lines"),
    )
    repeated = mapping.groupBy(*ids).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1).alias("repeated"))
    conflicts = mapping_warnings(mapping).agg(F.count(F.lit(1)).alias("conflicting_creatives"))
    parts += [
        _checks("placement_map", lines, ("lines", "blank_lines")),
        _checks("placement_map", repeated, ("repeated",)),
        _checks("placement_map", conflicts, ("conflicting_creatives",)),
    ]
    return union_all(parts)
