"""Column functions: IDs, report days, counters and gaps. All run JVM-side."""

from crosstally.functions.dates import day_start, parse_report_date
from crosstally.functions.ids import group_key, group_kind, id_label, id_text, normalize_id
from crosstally.functions.metrics import (
    coerce_metric,
    discrepancy_pct,
    discrepancy_pct_sql,
    metric_state,
    rounded_pct,
    rounded_pct_sql,
)

__all__ = [
    "coerce_metric",
    "day_start",
    "discrepancy_pct",
    "discrepancy_pct_sql",
    "group_key",
    "group_kind",
    "id_label",
    "id_text",
    "metric_state",
    "normalize_id",
    "parse_report_date",
    "rounded_pct",
    "rounded_pct_sql",
]
