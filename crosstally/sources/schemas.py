"""Declared schemas of the four raw inputs, as their exports write them.

IDs are read as they were exported and never through type inference, because
placement IDs look like hex or decimal numbers and would lose characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()

PLACEMENT_MAP = T.StructType(
    [
        T.StructField("row_no", _L),
        T.StructField("creative_id", _S),
        T.StructField("rm_id", _S),
        T.StructField("ads_id", _S),
    ]
)

# The platform export is all text: days and counts arrive as written.
DSP_REPORT = T.StructType(
    [
        T.StructField("report_date", _S),
        T.StructField("creative_id", _S),
        T.StructField("creative_name", _S),
        T.StructField("exchange", _S),
        T.StructField("dsp_requested", _S),
        T.StructField("dsp_shown", _S),
        T.StructField("dsp_clicks", _S),
        T.StructField("dsp_raw_clicks", _S),
        T.StructField("dsp_wins", _S),
        T.StructField("loaded_at", _NTZ),
    ]
)

ADS_REPORT = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("ads_id", _L),
        T.StructField("site", _S),
        T.StructField("ads_imps", _L),
        T.StructField("ads_invalid_imps", _L),
        T.StructField("ads_clicks", _L),
        T.StructField("ads_invalid_clicks", _L),
        T.StructField("loaded_at", _NTZ),
    ]
)

RM_REPORT = T.StructType(
    [
        T.StructField("report_ts", _NTZ),
        T.StructField("rm_id", _S),
        T.StructField("rm_requested", _D),
        T.StructField("rm_loaded", _D),
        T.StructField("rm_rendered", _D),
        T.StructField("rm_clicks", _D),
        T.StructField("loaded_at", _NTZ),
    ]
)

# The platform's lines by export: a delivery of an export carries its number and time on every line.
DSP_EXPORTS = T.StructType(
    [T.StructField("load_id", _L), T.StructField("file_name", _S), T.StructField("delivered_at", _NTZ)]
    + [f for f in DSP_REPORT.fields if f.name not in ("creative_name", "exchange", "loaded_at")]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "placement_map": PLACEMENT_MAP,
    "dsp_report": DSP_REPORT,
    "ads_report": ADS_REPORT,
    "rm_report": RM_REPORT,
    "dsp_exports": DSP_EXPORTS,
}

# Columns without which a table cannot be used at all.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "placement_map": ("creative_id", "rm_id", "ads_id"),
    "dsp_report": ("creative_id",),
    "ads_report": ("ads_id",),
    "rm_report": ("rm_id",),
    "dsp_exports": ("load_id", "delivered_at", "creative_id"),
}

CONFORMED_DSP = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("creative_id", _S)]
    + [T.StructField(m, _D) for m in ("dsp_requested", "dsp_shown", "dsp_clicks", "dsp_raw_clicks", "dsp_wins")]
    + [T.StructField("loaded_at", _NTZ)]
)

CONFORMED_ADS = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("ads_id", _S)]
    + [
        T.StructField(m, _D)
        for m in (
            "ads_imps",
            "ads_invalid_imps",
            "ads_clicks",
            "ads_invalid_clicks",
            "ads_total_imps",
            "ads_total_clicks",
        )
    ]
    + [T.StructField("loaded_at", _NTZ)]
)

CONFORMED_RM = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("rm_id", _S)]
    + [T.StructField(m, _D) for m in ("rm_requested", "rm_loaded", "rm_rendered", "rm_clicks")]
    + [T.StructField("loaded_at", _NTZ)]
)

CONFORMED_SCHEMAS = {"dsp": CONFORMED_DSP, "ads": CONFORMED_ADS, "rm": CONFORMED_RM}

QUARANTINE = T.StructType(
    [
        T.StructField("feed", _S),
        T.StructField("raw_date", _S),
        T.StructField("id", _S),
        T.StructField("impressions", _D),
        T.StructField("clicks", _D),
        T.StructField("loaded_at", _NTZ),
    ]
)
