"""The same tables read as CSV reconcile exactly like the Parquet originals."""

import os
import tempfile

import pytest

from crosstally.config import FEEDS
from crosstally.plans.inputs import load_inputs
from crosstally.plans.reconcile import reconcile
from crosstally.sources import sinks
from crosstally.sources.conform import conform_feed
from crosstally.sources.headers import Export, read_export, read_exports
from crosstally.sources.tables import InputError, read_table


def test_csv_bundle_matches_parquet(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="crosstally-csv-")
    for table in ("placement_map", "dsp_report", "ads_report", "rm_report"):
        df = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
        df.coalesce(1).write.option("header", True).csv(os.path.join(folder, f"{table}.csv"))
    from_csv = reconcile(spark, load_inputs(spark, folder, fmt="csv")).summary
    from_parquet = reconcile(spark, load_inputs(spark, sf_small)).summary
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_columns_are_found_by_name(spark, fmt):
    # Made-up lines: the counters before the ID, a column of its own, and the day first under another name.
    lines = spark.createDataFrame(
        [("2026-07-01", 5, "note, 1", 2, 77), ("2026-07-02", None, None, 3, 78)],
        "Day string, ads_clicks long, remark string, ads_imps long, ADS_ID long",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="crosstally-columns-"), "ads")
    if fmt == "json":  # whose columns are in order of name
        lines = lines.withColumnRenamed("Day", "1_day")
    lines.coalesce(1).write.format(fmt).option("header", True).save(path)
    rows = conform_feed(read_table(spark, path, "ads_report", fmt), FEEDS["ads"]).orderBy("ads_id").collect()
    assert [(str(r.date), r.ads_id, r.ads_imps, r.ads_clicks, r.ads_invalid_imps) for r in rows] == [
        ("2026-07-01", "77", 2.0, 5.0, 0.0),
        ("2026-07-02", "78", 3.0, 0.0, 0.0),
    ]


def test_a_rare_json_counter_is_read(spark):
    folder = tempfile.mkdtemp(prefix="crosstally-json-")
    with open(os.path.join(folder, "part.json"), "w") as f:  # made-up lines; the last one alone has clicks
        f.writelines('{"report_date": "2026-07-01", "ads_id": 1}\n' for _ in range(500))
        f.write('{"report_date": "2026-07-01", "ads_id": 1, "ads_clicks": 18}\n')
    feed = conform_feed(read_table(spark, folder, "ads_report", "json"), FEEDS["ads"])
    assert feed.groupBy().sum("ads_clicks").first()[0] == 18


PLATFORM = {"Date": "report_date", "Ad ID": "ads_id", "Clicks": "ads_clicks", "Views": "ads_imps"}


@pytest.mark.parametrize("fmt, one_line_rows", [("csv", False), ("csv", True), ("json", False), ("parquet", False)])
def test_exports_with_their_own_headers_feed_one_table(spark, fmt, one_line_rows):
    folder = tempfile.mkdtemp(prefix="crosstally-headers-")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.format(fmt).option("header", True).save(f"{folder}/{name}")
    # Made-up lines: the second server has other headers, no clicks, and a header in another case.
    write([("3/7/2026", 7, 5, "x"), (None, 8, 1, "y")], "`Date` string, `Ad ID` long, `Clicks` long, `Site` string", "first")
    write([(9, 7, "2026-07-03", 4)], "`imps served` long, `Placement` long, `Day` string, `clicks` long", "second")
    write([("c", "r", "7")], "`Creative` string, `RM` string, `Ad` string", "crosswalk")
    other = {"Day": "report_date", "Placement": "ads_id", "imps served": "ads_imps", "Clicks": "ads_clicks"}
    tables = read_exports(
        spark,
        [
            Export("placement_map", f"{folder}/crosswalk", {"Creative": "creative_id", "RM": "rm_id", "Ad": "ads_id"}, fmt, one_line_rows),
            Export("ads_report", f"{folder}/first", PLATFORM, fmt, one_line_rows),
            Export("ads_report", f"{folder}/second", other, fmt, one_line_rows),
        ],
    )
    assert tables["dsp_report"] is None
    lines = conform_feed(tables["ads_report"], FEEDS["ads"], formats=("d/M/yyyy",)).collect()
    assert {(str(r.date), r.ads_id, r.ads_imps, r.ads_clicks) for r in lines} == {
        ("2026-07-03", "7", 0.0, 5.0), ("None", "8", 0.0, 1.0), ("2026-07-03", "7", 9.0, 0.0),
    }


def test_exports_without_a_required_column_fail(spark):
    path = f"{tempfile.mkdtemp(prefix='crosstally-headers-')}/ads"
    spark.createDataFrame([("2026-07-01", 7)], "`Date` string, `ad id` long").write.option("header", True).csv(path)
    for columns in (PLATFORM, {"ad id": "placement"}):
        with pytest.raises(InputError):
            read_export(spark, Export("ads_report", path, columns))
    with pytest.raises(InputError):
        read_exports(spark, [Export("ads_report", path, {"ad id": "ads_id"})])


def test_long_text_tables_have_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "TEXT_FILE_LINES", 10)
    sinks.write_table(spark.range(0, 35, 1, 1), f"{tmp_path}/lines", fmt="csv")
    assert len(list((tmp_path / "lines").glob("*.csv"))) == 4
    assert sinks.read_table_back(spark, f"{tmp_path}/lines", spark.range(1).schema, "csv").count() == 35
