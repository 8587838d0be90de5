"""Static description of the three delivery feeds and the ten feed comparisons.

Feeds and comparisons are data, so the whole reconciliation is driven from these
tables: a new counter or a new comparison is one more entry, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Role prefixes of the three feeds.
DSP = "dsp"  # demand-side platform, keyed by creative
ADS = "ads"  # ad server, keyed by placement
RM = "rm"  # rich-media server, keyed by placement

FEED_NAMES = (DSP, ADS, RM)


@dataclass(frozen=True)
class FeedSpec:
    """One delivery feed.

    ``metrics`` are the raw counters (conformed names), ``derived`` the columns
    computed from them per line, and ``optional`` the counters that show in the
    detail only when the input carries their column.
    """

    name: str
    table: str
    key: str
    date_column: str
    metrics: tuple[str, ...]
    derived: dict[str, tuple[str, str]] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    impressions: str = ""
    clicks: str = ""

    @property
    def output_metrics(self) -> tuple[str, ...]:
        return self.metrics + tuple(self.derived)


DSP_FEED = FeedSpec(
    name=DSP,
    table="dsp_report",
    key="creative_id",
    date_column="report_date",
    metrics=("dsp_requested", "dsp_shown", "dsp_clicks", "dsp_raw_clicks", "dsp_wins"),
    impressions="dsp_requested",
    clicks="dsp_clicks",
)

ADS_FEED = FeedSpec(
    name=ADS,
    table="ads_report",
    key="ads_id",
    date_column="report_date",
    metrics=("ads_imps", "ads_invalid_imps", "ads_clicks", "ads_invalid_clicks"),
    derived={
        "ads_total_imps": ("ads_imps", "ads_invalid_imps"),
        "ads_total_clicks": ("ads_clicks", "ads_invalid_clicks"),
    },
    optional=("ads_invalid_imps", "ads_invalid_clicks"),
    impressions="ads_imps",
    clicks="ads_clicks",
)

RM_FEED = FeedSpec(
    name=RM,
    table="rm_report",
    key="rm_id",
    date_column="report_ts",
    metrics=("rm_requested", "rm_loaded", "rm_rendered", "rm_clicks"),
    optional=("rm_clicks",),
    impressions="rm_loaded",
    clicks="rm_clicks",
)

FEEDS: dict[str, FeedSpec] = {DSP: DSP_FEED, ADS: ADS_FEED, RM: RM_FEED}

MAPPING_TABLE = "placement_map"
MAPPING_IDS = ("creative_id", "rm_id", "ads_id")
ORDER_COLUMN = "row_no"

# All fifteen metrics in report order: dsp block, ads block, rm block.
ALL_METRICS: tuple[str, ...] = (
    "dsp_requested",
    "dsp_shown",
    "dsp_clicks",
    "dsp_raw_clicks",
    "dsp_wins",
    "ads_imps",
    "ads_invalid_imps",
    "ads_clicks",
    "ads_invalid_clicks",
    "ads_total_imps",
    "ads_total_clicks",
    "rm_requested",
    "rm_loaded",
    "rm_rendered",
    "rm_clicks",
)

BLOCK_OF_METRIC = {m: m.split("_", 1)[0] for m in ALL_METRICS}


@dataclass(frozen=True)
class Comparison:
    """A signed gap ``(base - other) / base * 100`` between two metrics."""

    name: str
    base: str
    other: str
    in_summary: bool = True

    @property
    def blocks(self) -> tuple[str, str]:
        return BLOCK_OF_METRIC[self.base], BLOCK_OF_METRIC[self.other]


# The ten comparisons, in report order. Positive means ``base`` counted more.
COMPARISONS: tuple[Comparison, ...] = (
    Comparison("requested_vs_ads_pct", "dsp_requested", "ads_imps"),
    Comparison("shown_vs_ads_pct", "dsp_shown", "ads_imps"),
    Comparison("requested_vs_ads_total_pct", "dsp_requested", "ads_total_imps"),
    Comparison("shown_vs_ads_total_pct", "dsp_shown", "ads_total_imps"),
    Comparison("clicks_vs_ads_pct", "dsp_clicks", "ads_clicks"),
    Comparison("raw_clicks_vs_ads_total_pct", "dsp_raw_clicks", "ads_total_clicks"),
    Comparison("requested_vs_rm_pct", "dsp_requested", "rm_loaded"),
    Comparison("clicks_vs_rm_pct", "dsp_clicks", "rm_clicks"),
    Comparison("rm_loaded_vs_ads_pct", "rm_loaded", "ads_imps", in_summary=False),
    Comparison("rm_clicks_vs_ads_pct", "rm_clicks", "ads_clicks", in_summary=False),
)

GAP_COLUMNS = tuple(c.name for c in COMPARISONS)
SUMMARY_GAPS = tuple(c.name for c in COMPARISONS if c.in_summary)

# Totals shown in the summary: every metric except dsp_wins and rm_requested.
SUMMARY_TOTALS: tuple[str, ...] = (
    "dsp_requested",
    "dsp_shown",
    "dsp_clicks",
    "dsp_raw_clicks",
    "ads_imps",
    "ads_invalid_imps",
    "ads_total_imps",
    "ads_clicks",
    "ads_invalid_clicks",
    "ads_total_clicks",
    "rm_loaded",
    "rm_rendered",
    "rm_clicks",
)

# Summary columns that exist only when the rich-media feed takes part.
RM_SUMMARY_COLUMNS = (
    "rm_present",
    "rm_loaded",
    "rm_rendered",
    "rm_clicks",
    "requested_vs_rm_pct",
    "clicks_vs_rm_pct",
)

GROUP_KINDS = ("ads", "rm", "creative")

# Text formats accepted for a report day besides a leading ISO yyyy-MM-dd.
DEFAULT_DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy",)

# Lines loaded more than this many days after the start of their day are late.
LATENESS_DAYS = 2
