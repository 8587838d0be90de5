"""Reports over a small hand-worked bundle; every expected row is worked out from the lines.

All IDs and counts are made up for the tests. To the shared case it adds a rich-media
placement under two ad-server placements, an unmapped line sent twice, an ID in the wrong
case, and three lines of 8 October that are loaded on the 20th.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crosstally.config import FEEDS
from crosstally.plans import exports, impact
from crosstally.plans import queries as q
from crosstally.sources.conform import conform_feed, quarantine_lines
from crosstally.sources.schemas import RAW_SCHEMAS
from crosstally.sources.stored import StoredTable
from tests.golden import ADS, DSP, MAPPING, RM, text_table

TABLES = {
    "placement_map": MAPPING + "10,1009,r1,904\n",
    "dsp_report": DSP
    + "2025-10-01 00:00:00,7777,5,5,5,5,5\n"
    + "2025-10-08 00:00:00,1005,100,100,0,0,100\n"
    + "2025-10-08 00:00:00,1008,30,30,0,0,30\n",
    "ads_report": ADS + "2025-10-08,901,50,0,0,0\n",
    "rm_report": RM + "2025-10-01,R1,1,1,1,1\n",
}


def day(n: int) -> dt.date:
    return dt.date(2025, 10, n)


@pytest.fixture(scope="module")
def bundle(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bundle"))
    for table, text in TABLES.items():
        df = text_table(spark, table, text).df
        if "date" in df.columns:
            loaded = F.when(F.col("date").startswith("2025-10-08"), "2025-10-20").otherwise("2025-10-05")
            df = df.withColumn("loaded_at", loaded)
            df = df.withColumnRenamed("date", "report_ts" if table == "rm_report" else "report_date")
        declared = [f for f in RAW_SCHEMAS[table].fields if f.name in df.columns]
        df.select([F.col(f.name).cast(f.dataType) for f in declared]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def ordered(*expected):
    return sorted(expected, key=str)


def test_crosswalk_lookups(spark, bundle):
    assert rows(q.ads_rm_members(spark, bundle)) == ordered(
        ("900", ["r1", "r2"]), ("901", []), ("902", []), ("903", []), ("904", ["r1"])
    )
    assert rows(q.ads_creative_members(spark, bundle)) == ordered(
        ("900", ["1001", "1002", "1003", "1004"]), ("901", ["1005"]), ("902", ["1008"]), ("903", ["1008"]), ("904", ["1009"])
    )
    assert rows(q.rm_creative_members(spark, bundle)) == ordered(
        ("r1", ["1001", "1002", "1009"]), ("r2", ["1003"]), ("r3", ["1006"])
    )
    firsts = {r[0]: r[1:] for r in rows(q.creative_first_placement(spark, bundle), "creative_id", "first_row_no", "rm_id", "ads_id")}
    assert len(firsts) == 9
    assert firsts["1008"] == (8, None, "902") and firsts["1006"] == (6, "r3", None) and firsts["1001"] == (1, "r1", "900")
    assert rows(q.rm_first_ads(spark, bundle)) == ordered(("r1", 1, "900"), ("r2", 3, "900"), ("r3", 6, None))
    keys = {r.row_no: (r.group_kind, r.group_key) for r in q.mapping_group_keys(spark, bundle).collect()}
    assert (keys[4], keys[6], keys[7], len(keys)) == (("ads", "900"), ("rm", "r3"), ("creative", "1007"), 10)
    assert rows(q.shared_rm_placements(spark, bundle), "rm_id", "n_ads_values", "ads_ids") == [("r1", 2, ["900", "904"])]


def test_overlaps(spark, bundle):
    assert rows(q.creatives_in_several_slices(spark, bundle)) == ordered(*[(c, 2, 2) for c in ("1001", "1002", "1008", "1009")])
    assert rows(q.overlapping_groups(spark, bundle)) == ordered(("ads", "900", "ads", "904", 3), ("ads", "902", "ads", "903", 1))
    assert rows(q.fanout_creatives_without_rm(spark, bundle)) == [("900", "1004", 999.0)]


def test_coverage(spark, bundle):
    assert rows(q.feed_day_coverage(spark, bundle)) == ordered(
        ("ads", "900", 3, 3, 2, 2), ("ads", "901", 2, 2, 2, 0), ("ads", "902", 1, 1, 0, 0), ("ads", "903", 1, 1, 0, 0),
        ("ads", "904", 1, 1, 0, 1), ("rm", "r3", 1, 1, 0, 1), ("creative", "1007", 1, 1, 0, 0),
    )
    assert rows(q.missing_feed_days(spark, bundle)) == ordered(
        ("ads", "900", "r1", day(2), "dsp"), ("ads", "900", "r1", day(2), "rm"),
        ("ads", "900", "r2", day(1), "dsp"), ("ads", "900", "r2", day(1), "rm"),
        ("ads", "900", "r2", day(4), "ads"), ("ads", "900", "r2", day(4), "rm"),
        ("ads", "902", None, day(8), "ads"), ("ads", "903", None, day(8), "ads"), ("ads", "904", "r1", day(1), "ads"),
    )
    assert rows(q.source_presence(spark, bundle)) == ordered(
        ("ads", "900", True, True, True), ("ads", "901", True, False, True), ("ads", "902", False, False, True),
        ("ads", "903", False, False, True), ("ads", "904", False, True, True), ("rm", "r3", False, True, True),
        ("creative", "1007", False, False, True),
    )
    assert rows(q.zero_rows_dropped(spark, bundle)) == [("ads", "900", "r2", day(4))]


def test_alerts_and_window(spark, bundle):
    assert q.gap_alerts(spark, bundle).isEmpty()
    assert rows(q.gap_alerts(spark, bundle, threshold=9.0), "group_key", "requested_vs_ads_pct") == [("900", 9.38)]
    assert [r.is_empty for r in q.reconcile_for_window(spark, bundle).collect()] == [True] * 7


def test_input_audits(spark, bundle):
    catalog = {(r.table_name, r.column_name, r.raw_id): (r.normalized_id, r.n_lines) for r in q.normalized_id_catalog(spark, bundle).collect()}
    assert catalog["dsp_report", "creative_id", "1,001"] == ("1001", 1)
    assert catalog["placement_map", "creative_id", " 1002 "] == ("1002", 1)
    assert catalog["placement_map", "ads_id", None] == (None, 2)
    days = {r.raw_date: (r.parsed_date, r.n_lines) for r in q.report_date_parse_audit(spark, bundle).collect()}
    assert days["Total"] == (None, 1) and days["2025-10-01 00:00:00"] == (day(1), 6)
    shown = q.metric_coercion_audit(spark, bundle).where("column_name = 'dsp_shown'")
    assert rows(shown, "n_lines", "n_missing", "n_unusable", "n_negative", "coerced_sum") == [(14, 0, 1, 0, 6473.0)]
    assert rows(q.duplicate_feed_lines(spark, bundle), "feed", "id", "date", "copies") == [("dsp", "7777", day(1), 2)]
    assert rows(q.mapped_ids_without_data(spark, bundle), "id", "n_map_lines") == [("1009", 1), ("902", 1), ("903", 1), ("904", 1)]
    assert rows(q.case_mismatch_rm_ids(spark, bundle)) == [("R1", "r1", 1)]
    assert rows(q.unmapped_feed_ids(spark, bundle), "feed", "id", "n_lines", "impressions") == [("dsp", "7777", 2, 10.0), ("rm", "R1", 1, 1.0)]
    late = q.late_lines_by_day(spark, bundle).where("feed = 'dsp'")
    assert rows(late, "date", "n_lines", "n_late") == [(day(1), 8, 8), (day(2), 1, 1), (day(3), 1, 0), (day(4), 1, 0), (day(8), 2, 2)]


def test_platform_totals_are_explained(spark, bundle):
    assert rows(impact.explain_platform_totals(spark, bundle)) == ordered(
        ("ads", "900", 1319.0, 999.0, 0.0, 0.0, 320.0, 5000.0, 290.0, 9.38, 78.01),
        ("ads", "901", 900.0, 0.0, 0.0, 0.0, 900.0, 0.0, 849.0, 5.67, 5.67),
        ("ads", "902", 30.0, 0.0, 0.0, 0.0, 30.0, 0.0, 0.0, 100.0, 100.0),
        ("ads", "903", 30.0, 0.0, 0.0, 0.0, 30.0, 0.0, 0.0, 100.0, 100.0),
        ("ads", "904", 0.0, 0.0, 200.0, 0.0, 200.0, 0.0, 0.0, 100.0, None),
        ("rm", "r3", 50.0, 0.0, 0.0, 0.0, 50.0, 0.0, 0.0, 100.0, 100.0),
        ("creative", "1007", 10.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 100.0, 100.0),
    )


def test_crosswalk_conflicts(spark, bundle):
    found = {r.group_key: r for r in impact.crosswalk_fix_impact(spark, bundle).collect()}
    assert {k for k, r in found.items() if not r.is_kept} == {"903"}
    assert (found["903"].before_dsp_requested, found["903"].after_dsp_requested) == (30.0, None)
    assert (found["900"].before_requested_vs_ads_pct, found["900"].after_requested_vs_ads_pct) == (9.38, 9.38)
    assert len(found) == 7
    volume = impact.conflicting_creative_volume(spark, bundle)
    assert rows(volume, "creative_id", "n_slices", "mended_slices", "dsp_requested", "conflict_requested") == [("1008", 2, 1, 30.0, 30.0)]


def test_weekly_gaps_and_their_growth(spark, bundle):
    september, october = dt.date(2025, 9, 29), day(6)
    found = [(*r[:-1], r[-1] and round(r[-1], 6)) for r in rows(impact.gap_trend_by_week(spark, bundle).drop("group_kind"))]
    assert found == ordered(
        ("900", september, 320.0, 290.0, 9.38, None), ("901", september, 800.0, 799.0, 0.12, None),
        ("901", october, 100.0, 50.0, 50.0, 49.88), ("902", october, 30.0, 0.0, 100.0, None),
        ("903", october, 30.0, 0.0, 100.0, None), ("904", september, 200.0, 0.0, 100.0, None),
    )


def test_restatement_after_month_close(spark, bundle):
    found = impact.month_close_restatement(spark, bundle, ("2025-10-01", "2025-10-31"), "2025-10-10 00:00:00")
    columns = ["group_key", "late_lines", "closed_dsp_requested", "current_dsp_requested", "closed_ads_imps", "current_ads_imps",
               "closed_requested_vs_ads_pct", "current_requested_vs_ads_pct"]
    assert rows(found, *columns) == ordered(
        ("901", 2, 800.0, 900.0, 799.0, 849.0, 0.12, 5.67),
        ("902", 1, 0.0, 30.0, 0.0, 0.0, None, 100.0), ("903", 1, 0.0, 30.0, 0.0, 0.0, None, 100.0),
    )


def test_redelivered_exports_replace_earlier_ones(spark, tmp_path):
    lines = [  # export, delivery day, day, creative, count: export 1 comes again with other lines, 3 without usable ones
        (1, 1, "2025-10-01", "a", "10"), (1, 1, "2025-10-01", "a", "5"), (2, 1, "2025-10-01", "a", "1"),
        (2, 1, "2025-10-01", "a", "1"), (1, 3, "2025-10-01", "b", "4"), (3, 1, "2025-10-01", "c", "2"), (3, 2, "TBD", "c", "9"),
    ]
    table = [(i, f"{i}.csv", dt.datetime(2025, 11, d), when, c, n, *["0"] * 4) for i, d, when, c, n in lines]
    spark.createDataFrame(table, RAW_SCHEMAS["dsp_exports"]).write.parquet(f"{tmp_path}/dsp_exports.parquet")
    expected = [("a", day(1), 2.0, 2, 1), ("b", day(1), 4.0, 1, 1)]
    columns = ["creative_id", "date", "dsp_requested", "n_lines", "n_exports"]
    assert rows(exports.dsp_daily_from_exports(spark, str(tmp_path), cut="2025-11-02 00:00:00"), *columns) == expected

    conformed = conform_feed(q._raw(spark, str(tmp_path), "dsp_exports"), FEEDS["dsp"], keep=("load_id", "delivered_at"))
    stored = StoredTable(spark, f"{tmp_path}/stored", exports.EXPORT_DAYS, "export_range")
    for n, delivered in enumerate((3, 1, 2, 1)):
        exports.apply_deliveries(stored, conformed.where(F.dayofmonth("delivered_at") == delivered), f"load {n}")
    assert rows(exports.daily_totals(stored.read()), *columns) == expected


def test_declared_date_formats_hold_for_the_quarantine_too(spark):
    raw = text_table(spark, "ads_report", "date,ads_id,ads_imps,ads_clicks\n13/10/2025,1,5,0\n10/13/2025,2,6,0\n")
    formats = ("d/M/yyyy",)
    assert rows(conform_feed(raw, FEEDS["ads"], formats), "ads_id", "date") == [("1", day(13)), ("2", None)]
    assert rows(quarantine_lines(raw, FEEDS["ads"], formats), "id", "raw_date") == [("2", "10/13/2025")]
