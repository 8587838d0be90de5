"""Column functions on small hand-made values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions import (
    coerce_metric,
    discrepancy_pct,
    group_key,
    group_kind,
    id_label,
    id_text,
    normalize_id,
    parse_report_date,
    rounded_pct,
)


def one_column(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_normalize_id(spark):
    values = ["1,613,502", "007", " 1002 ", "\t9,999,993 ", "", "   ", "nan", "NaN", None, "Ab-1"]
    out = [r[0] for r in one_column(spark, values).select(normalize_id("x")).collect()]
    assert out == ["1613502", "007", "1002", "9999993", None, None, None, None, None, "Ab-1"]


def test_normalize_id_is_idempotent(spark):
    values = ["1,613,502", " 007 ", "　x ", "nan", None]
    df = one_column(spark, values).select(normalize_id("x").alias("once"))
    assert all(r[0] == r[1] for r in df.select("once", normalize_id("once")).collect())


def test_numeric_ids_lose_no_digits(spark):
    out = one_column(spark, [426439118.0, None], T.DoubleType()).select(id_text(F.col("x"), T.DoubleType())).collect()
    assert [r[0] for r in out] == ["426439118", None]
    out = one_column(spark, [399999001], T.LongType()).select(id_text(F.col("x"), T.LongType())).collect()
    assert out[0][0] == "399999001"


def test_parse_report_date(spark):
    values = [
        "2025-10-01T23:30:00-05:00",
        "10/02/2025",
        "7/3/2026",
        "2026-07-03 00:00:00",
        "2025-02-30",
        "Total",
        "2025",
        "TBD",
        "",
        None,
    ]
    out = [r[0] for r in one_column(spark, values).select(parse_report_date("x")).collect()]
    assert out == [
        dt.date(2025, 10, 1),
        dt.date(2025, 10, 2),
        dt.date(2026, 7, 3),
        dt.date(2026, 7, 3),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_coerce_metric(spark):
    values = ["1e3", "-2.5", " 100 ", ".5", "5.", "1,234", "junk", "NaN", "inf", "-inf", "12d", "0x1p3", "", "  ", None]
    out = [r[0] for r in one_column(spark, values).select(coerce_metric("x")).collect()]
    assert out == [1000.0, -2.5, 100.0, 0.5, 5.0] + [0.0] * 10


def test_coerce_typed_metric(spark):
    values = [1.5, float("nan"), float("inf"), -3.0, None]
    out = one_column(spark, values, T.DoubleType()).select(coerce_metric(F.col("x"), T.DoubleType())).collect()
    assert [r[0] for r in out] == [1.5, 0.0, 0.0, -3.0, 0.0]


@pytest.mark.parametrize(
    "base,other,gap,rounded",
    [(200, 180, 10.0, 10.0), (100, 150, -50.0, -50.0), (5, 0, 100.0, 100.0), (0, 5, None, None),
     (800, 799, 0.125, 0.12), (320, 290, 9.375, 9.38)],
)
def test_gaps(spark, base, other, gap, rounded):
    df = spark.createDataFrame([(float(base), float(other))], "b double, o double")
    row = df.select(discrepancy_pct("b", "o"), rounded_pct("b", "o")).collect()[0]
    assert row[0] == (pytest.approx(gap) if gap is not None else None)
    assert row[1] == rounded


def test_group_key_and_label(spark):
    df = spark.createDataFrame(
        [("900", "r1", "1"), (None, "r1", "1"), (None, None, "1"), (None, None, None)], "a string, r string, c string"
    )
    rows = df.select(group_kind("a", "r", "c"), group_key("a", "r", "c")).collect()
    assert [tuple(r) for r in rows] == [("ads", "900"), ("rm", "r1"), ("creative", "1"), (None, None)]
    labels = spark.createDataFrame([(["1001", "1002"],), ([],)], "ids array<string>").select(id_label("ids")).collect()
    assert [r[0] for r in labels] == ["1001,1002", None]
