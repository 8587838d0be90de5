-- Every line with its creative's first kind of group, summed over all subsets of the three columns.
kinds AS (
  SELECT creative_id, arg_min(CASE WHEN ads_id IS NOT NULL THEN 'ads' WHEN rm_id IS NOT NULL THEN 'rm' ELSE 'creative' END, row_no) AS group_kind
  FROM m WHERE creative_id IS NOT NULL GROUP BY creative_id
),
lines AS (
  SELECT d.*, r.exchange, CAST(date_trunc('week', d.date) AS DATE) AS week_start, coalesce(k.group_kind, 'unmapped') AS group_kind
  FROM (SELECT *, row_number() OVER () AS line FROM dsp) d
  JOIN (SELECT exchange, row_number() OVER () AS line FROM dsp_report) r ON r.line = d.line
  LEFT JOIN kinds k ON k.creative_id = d.creative_id
  WHERE d.date IS NOT NULL
)
SELECT exchange, week_start, group_kind, sum(dsp_requested) AS dsp_requested, sum(dsp_shown) AS dsp_shown,
       sum(dsp_clicks) AS dsp_clicks, count(DISTINCT creative_id) AS n_creatives
FROM lines GROUP BY CUBE (exchange, week_start, group_kind)
