"""Reference SQL (DuckDB dialect) for testing the reconciliation queries.

Each statement reads the four raw tables registered as views under their own
names and states what a query returns in plain SQL, written independently of
the DataFrame plan: a date spine with left joins instead of one stacked
aggregate, ads totals straight from the feed instead of a primary slice, and
regular expressions instead of character-set checks.
"""

from __future__ import annotations

from importlib import resources

from crosstally.config import ALL_METRICS, COMPARISONS, SUMMARY_GAPS, SUMMARY_TOTALS
from crosstally.functions.ids import WHITE_SPACE

_NUMBER = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _white_space() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE) + ")"


def _number(col: str) -> str:
    value = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_matches({col}, {_NUMBER}) AND NOT isinf({value}) "
        f"THEN {value} ELSE 0 END)"
    )


def _finite(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) OR isinf({col}) THEN 0 ELSE {col} END)"


def _prelude(rm_enabled: bool) -> str:
    fields = {"ws": _white_space(), "rm_enabled": "true" if rm_enabled else "false"}
    for m in ("dsp_requested", "dsp_shown", "dsp_clicks", "dsp_raw_clicks", "dsp_wins"):
        fields[f"num_{m}"] = _number(m)
    for m in ("rm_requested", "rm_loaded", "rm_rendered", "rm_clicks"):
        fields[f"fin_{m}"] = _finite(m)
    return "WITH\n" + _text("conformed_inputs.sql").format(**fields) + ",\n" + _text("reconciliation.sql").format(
        **fields
    )


def _gap(base: str, other: str, rounded: bool) -> str:
    pct = f"({base} - {other}) / {base} * 100"
    if rounded:
        pct = f"round_even({pct} * 100, 0) / 100"
    return f"CASE WHEN {base} <> 0 THEN {pct} END"


def _block(metric: str) -> str:
    return "show_" + metric.split("_", 1)[0]


def _masked(prefix: str, rounded: bool) -> str:
    cols = [f"CASE WHEN f.{_block(m)} THEN {prefix}{m} END AS {m}" for m in ALL_METRICS]
    for c in COMPARISONS:
        a, b = _block(c.base), _block(c.other)
        gap = _gap(prefix + c.base, prefix + c.other, rounded)
        cols.append(f"CASE WHEN f.{a} AND f.{b} THEN {gap} END AS {c.name}")
    return ",\n       ".join(cols)


_FLAGS = """,
flags AS (
  SELECT group_kind, group_key, ads_id, rm_ids, creative_ids,
         len(creative_ids) > 0 AS show_dsp, ads_id IS NOT NULL AS show_ads, len(rm_ids) > 0 AS show_rm
  FROM groups
)
"""


def _detail_body() -> str:
    shown = " OR ".join(f"(f.{_block(m)} AND a.{m} <> 0)" for m in ALL_METRICS)
    return (
        _FLAGS
        + f"""SELECT a.group_kind, a.group_key, false AS is_total, a.date,
       nullif(array_to_string(s.creative_ids, ','), '') AS creative_ids, s.ads_id, a.rm_id,
       {_masked("a.", False)}
FROM aligned a
JOIN slices s ON s.group_kind = a.group_kind AND s.group_key = a.group_key AND s.rm_id IS NOT DISTINCT FROM a.rm_id
JOIN flags f ON f.group_kind = a.group_kind AND f.group_key = a.group_key
WHERE {shown}
UNION ALL
SELECT t.group_kind, t.group_key, true, CAST(NULL AS DATE),
       nullif(array_to_string(f.creative_ids, ','), ''), f.ads_id,
       CASE WHEN t.group_kind = 'ads' THEN NULL ELSE f.rm_ids[1] END,
       {_masked("t.", True)}
FROM totals t JOIN flags f ON f.group_kind = t.group_kind AND f.group_key = t.group_key
"""
    )


def _summary_body() -> str:
    totals = ",\n       ".join(f"coalesce(t.{m}, 0) AS {m}" for m in SUMMARY_TOTALS)
    gaps = ",\n       ".join(
        f"{_gap('t.' + c.base, 't.' + c.other, True)} AS {c.name}" for c in COMPARISONS if c.name in SUMMARY_GAPS
    )
    return f"""
SELECT g.group_kind, g.group_key, t.group_key IS NULL AS is_empty,
       g.ads_id IS NOT NULL AND g.ads_id IN (SELECT ads_id FROM ads_d) AS ads_present,
       len(g.rm_ids) > 0 AS rm_present, len(g.creative_ids) > 0 AS dsp_present,
       {totals},
       {gaps}
FROM groups g LEFT JOIN totals t ON t.group_kind = g.group_kind AND t.group_key = g.group_key
"""


def _totals_body() -> str:
    gaps = ",\n       ".join(f"{_gap(c.base, c.other, True)} AS {c.name}" for c in COMPARISONS)
    return f"\nSELECT group_kind, group_key, {', '.join(ALL_METRICS)},\n       {gaps}\nFROM totals\n"


def _daily_gaps_body() -> str:
    gaps = ",\n       ".join(f"{_gap(c.base, c.other, False)} AS {c.name}" for c in COMPARISONS)
    return f"\nSELECT group_kind, group_key, rm_id, date,\n       {gaps}\nFROM aligned\n"


_BODIES = {
    "dsp_daily": lambda: "\nSELECT * FROM dsp_d\n",
    "ads_daily": lambda: "\nSELECT * FROM ads_d\n",
    "rm_daily": lambda: "\nSELECT * FROM rm_d\n",
    "resolve_groups": lambda: "\nSELECT group_kind, group_key, ads_id, rm_ids, creative_ids FROM groups\n",
    "expand_slices": lambda: "\nSELECT group_kind, group_key, rm_id, ads_id, is_primary, creative_ids FROM slices\n",
    "slice_date_spine": lambda: "\nSELECT group_kind, group_key, rm_id, date FROM spine\n",
    "aligned_slices": lambda: "\nSELECT * FROM aligned\n",
    "daily_comparisons": _daily_gaps_body,
    "group_totals": _totals_body,
    "empty_groups": lambda: (
        "\nSELECT group_kind, group_key FROM groups\n"
        "EXCEPT SELECT group_kind, group_key FROM spine\n"
    ),
}

# Queries whose reference has a file of its own, named like the query.
_FILES = ("feed_day_shift", "feed_outages", "volume_subtotals")

# Queries whose reference runs without the rich-media feed.
_WITHOUT_RM = {}


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` (see :data:`REFERENCE_QUERIES`)."""
    if name in _WITHOUT_RM:
        return _prelude(rm_enabled=False) + _BODIES[_WITHOUT_RM[name]]()
    if name in _FILES:
        return _prelude(rm_enabled=True) + ",\n" + _text(f"{name}.sql")
    return _prelude(rm_enabled=True) + _BODIES[name]()


REFERENCE_QUERIES = tuple(_BODIES) + tuple(_WITHOUT_RM) + _FILES
