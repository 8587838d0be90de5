"""The hand-worked case: every figure below was computed by hand from the inputs."""

import pytest
from pyspark.sql import functions as F

from crosstally.plans.inputs import inputs_from_raw
from crosstally.plans.reconcile import reconcile
from crosstally.sources.tables import RawTable
from tests import golden


def run(spark, mapping_extra=(), drop_feeds=(), **drop_columns):
    raws = {
        "placement_map": golden.text_table(spark, "placement_map", golden.MAPPING, mapping_extra),
        "dsp_report": golden.text_table(spark, "dsp_report", golden.DSP, drop=drop_columns.get("dsp", ())),
        "ads_report": golden.text_table(spark, "ads_report", golden.ADS, drop=drop_columns.get("ads", ())),
        "rm_report": golden.text_table(spark, "rm_report", golden.RM, drop=drop_columns.get("rm", ())),
    }
    for feed in drop_feeds:
        raws[feed] = None
    return reconcile(spark, inputs_from_raw(raws))


def rows_by(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture(scope="module")
def report(spark):
    return run(spark)


def test_daily_rows(report):
    daily = rows_by(report.detail.where("not is_total"), "group_key", "rm_id", "date")
    assert len(daily) == 7
    import datetime as dt

    d1, d2, d3 = dt.date(2025, 10, 1), dt.date(2025, 10, 2), dt.date(2025, 10, 3)
    r = daily[("900", "r1", d1)]
    assert r.creative_ids == "1001,1002" and r.dsp_requested == 200 and r.ads_imps == 180 and r.rm_loaded == 190
    assert r.requested_vs_ads_pct == pytest.approx(10) and r.requested_vs_rm_pct == pytest.approx(5)
    r = daily[("900", "r1", d2)]
    assert r.dsp_requested == 0 and r.ads_imps == 110 and r.rm_loaded == 0 and r.requested_vs_ads_pct is None
    r = daily[("900", "r2", d1)]
    assert r.creative_ids == "1003" and r.dsp_requested == 0 and r.ads_imps == 180
    r = daily[("900", "r2", d2)]
    assert r.requested_vs_ads_pct == pytest.approx(8.3333, abs=1e-4)
    assert r.requested_vs_rm_pct == pytest.approx(4.1667, abs=1e-4)
    r = daily[("901", None, d1)]
    assert r.dsp_requested == 800 and r.ads_imps == 799 and r.rm_loaded is None
    assert r.requested_vs_ads_pct == pytest.approx(0.125) and r.requested_vs_rm_pct is None
    r = daily[("r3", "r3", d1)]
    assert r.dsp_requested == 50 and r.ads_imps is None and r.rm_loaded == 40 and r.requested_vs_rm_pct == pytest.approx(20)
    r = daily[("1007", None, d3)]
    assert r.dsp_requested == 10 and r.ads_imps is None and r.rm_loaded is None and r.requested_vs_ads_pct is None


def test_total_rows(report):
    totals = rows_by(report.detail.where("is_total"), "group_key")
    assert set(totals) == {"1007", "900", "901", "r3"}
    t = totals["900"]
    assert t.creative_ids == "1001,1002,1003,1004" and t.rm_id is None and t.date is None
    assert t.ads_imps == 290 and t.dsp_requested == 320
    assert t.rm_loaded_vs_ads_pct == 4.92
    assert t.rm_clicks_vs_ads_pct == 0
    assert totals["r3"].rm_id == "r3"
    assert report.detail.count() == 11


def test_summary(report):
    s = rows_by(report.summary, "group_key")
    assert set(s) == {"1007", "900", "901", "902", "903", "r3"}
    g = s["900"]
    assert (g.group_kind, g.is_empty, g.ads_present, g.rm_present, g.dsp_present) == ("ads", False, True, True, True)
    assert (g.dsp_requested, g.ads_imps, g.rm_loaded) == (320, 290, 305)
    gaps = [g[c] for c in ("requested_vs_ads_pct", "shown_vs_ads_pct", "requested_vs_ads_total_pct",
                           "shown_vs_ads_total_pct", "clicks_vs_ads_pct", "raw_clicks_vs_ads_total_pct",
                           "requested_vs_rm_pct", "clicks_vs_rm_pct")]
    assert gaps == [9.38, -3.57, 6.25, -7.14, 7.14, 11.76, 4.69, 7.14]
    g = s["901"]
    assert g.requested_vs_ads_pct == 0.12 and g.shown_vs_ads_pct is None and g.requested_vs_rm_pct == 100
    assert g.rm_present is False and g.ads_present is True
    for key in ("902", "903"):
        assert s[key].is_empty and s[key].dsp_present and s[key].dsp_requested == 0
        assert s[key].requested_vs_ads_pct is None
    g = s["1007"]
    assert g.group_kind == "creative" and g.requested_vs_ads_pct == 100 and g.clicks_vs_rm_pct == 100
    g = s["r3"]
    assert g.group_kind == "rm" and g.requested_vs_rm_pct == 20 and g.clicks_vs_rm_pct == 50


def test_warnings(report):
    rows = [tuple(r) for r in report.warnings.collect()]
    assert rows == [("1008", 1, 2)]


def test_without_rm_feed(spark):
    rep = run(spark, drop_feeds=("rm_report",))
    t = rows_by(rep.detail.where("is_total"), "group_key")
    assert t["900"].dsp_requested == 1319 and t["900"].rm_loaded is None
    assert "r3" in {r.group_key for r in rep.summary.collect()}
    assert "rm_loaded" not in rep.summary_view().columns


def test_without_ads_feed(spark):
    rep = run(spark, drop_feeds=("ads_report",))
    s = rows_by(rep.summary, "group_key")
    assert s["900"].requested_vs_ads_pct == 100 and s["900"].ads_present is False


def test_without_dsp_feed(spark):
    rep = run(spark, drop_feeds=("dsp_report",))
    s = rows_by(rep.summary, "group_key")
    assert s["900"].dsp_requested == 0 and s["900"].requested_vs_ads_pct is None
    assert s["1007"].is_empty


def test_creative_under_two_rm(spark):
    rep = run(spark, mapping_extra=[["10", "1001", "r2", "900"]])
    t = rows_by(rep.detail.where("is_total"), "group_key")
    assert t["900"].dsp_requested == 420
    assert "1001" in {r.creative_id for r in rep.warnings.collect()}


def test_new_rm_group_takes_first_ads(spark):
    rep = run(spark, mapping_extra=[["10", "1009", "r1", None]])
    t = rows_by(rep.detail.where("is_total"), "group_kind", "group_key")
    r1 = t[("rm", "r1")]
    assert r1.dsp_requested == 200 and r1.ads_imps == 290 and r1.ads_id == "900"


def test_kind_is_part_of_identity(spark):
    rep = run(spark, mapping_extra=[["10", "900", None, None]])
    s = rows_by(rep.summary, "group_kind", "group_key")
    assert s[("creative", "900")].is_empty and not s[("ads", "900")].is_empty


def test_all_blank_line_forms_no_group(spark):
    rep = run(spark, mapping_extra=[["10", None, None, None]])
    assert rep.summary.count() == 6


def test_optional_column_hidden(spark):
    rep = run(spark, ads=("ads_invalid_clicks",))
    t = rows_by(rep.detail.where("is_total"), "group_key")
    assert t["900"].ads_invalid_clicks is None and t["900"].ads_total_clicks == 13


def test_rm_columns_dropped_when_no_group_has_rm(spark):
    raws = {
        "placement_map": golden.text_table(spark, "placement_map", golden.MAPPING, drop=()),
        "dsp_report": golden.text_table(spark, "dsp_report", golden.DSP),
        "ads_report": golden.text_table(spark, "ads_report", golden.ADS),
        "rm_report": golden.text_table(spark, "rm_report", golden.RM),
    }
    no_rm = raws["placement_map"].df.withColumn("rm_id", F.lit(None).cast("string"))
    raws["placement_map"] = RawTable("placement_map", no_rm, raws["placement_map"].present)
    rep = reconcile(spark, inputs_from_raw(raws))
    assert "rm_loaded" not in rep.summary_view().columns
    assert "rm_loaded" in run(spark).summary_view().columns
