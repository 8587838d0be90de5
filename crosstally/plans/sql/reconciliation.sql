-- Groups, slices, the slice-day spine and the aligned feeds, as a date spine
-- with left joins (a different shape from the stacked aggregate of the plan).
keyed AS (
  SELECT *, coalesce(ads_id, rm_id, creative_id) AS group_key,
         CASE WHEN ads_id IS NOT NULL THEN 'ads' WHEN rm_id IS NOT NULL THEN 'rm'
              WHEN creative_id IS NOT NULL THEN 'creative' END AS group_kind
  FROM m
),
ads_lists AS (
  SELECT ads_id,
         coalesce(list_sort(list_distinct(list(rm_id) FILTER (WHERE rm_id IS NOT NULL))), []) AS rm_ids,
         coalesce(list_sort(list_distinct(list(creative_id) FILTER (WHERE creative_id IS NOT NULL))), []) AS creative_ids
  FROM m WHERE ads_id IS NOT NULL GROUP BY ads_id
),
rm_lists AS (
  SELECT rm_id, arg_min_null(ads_id, row_no) AS first_ads,
         coalesce(list_sort(list_distinct(list(creative_id) FILTER (WHERE creative_id IS NOT NULL))), []) AS creative_ids
  FROM m WHERE rm_id IS NOT NULL GROUP BY rm_id
),
cr_first AS (
  SELECT creative_id, arg_min_null(rm_id, row_no) AS first_rm, arg_min_null(ads_id, row_no) AS first_ads
  FROM m WHERE creative_id IS NOT NULL GROUP BY creative_id
),
groups AS (
  SELECT 'ads' AS group_kind, ads_id AS group_key, ads_id,
         CASE WHEN {rm_enabled} THEN rm_ids ELSE [] END AS rm_ids, creative_ids
  FROM ads_lists
  UNION ALL
  SELECT 'rm', rm_id, first_ads, CASE WHEN {rm_enabled} THEN [rm_id] ELSE [] END, creative_ids
  FROM rm_lists WHERE rm_id IN (SELECT group_key FROM keyed WHERE group_kind = 'rm')
  UNION ALL
  SELECT 'creative', creative_id, first_ads,
         CASE WHEN {rm_enabled} AND first_rm IS NOT NULL THEN [first_rm] ELSE [] END, [creative_id]
  FROM cr_first WHERE creative_id IN (SELECT group_key FROM keyed WHERE group_kind = 'creative')
),
fan AS (
  SELECT group_kind, group_key, ads_id, rm_ids[1] AS first_rm, unnest(rm_ids) AS rm_id
  FROM groups WHERE group_kind = 'ads' AND len(rm_ids) > 0
),
slices AS (
  SELECT f.group_kind, f.group_key, f.rm_id, f.ads_id, f.rm_id = f.first_rm AS is_primary, r.creative_ids
  FROM fan f JOIN rm_lists r ON r.rm_id = f.rm_id
  UNION ALL
  SELECT group_kind, group_key, CASE WHEN len(rm_ids) > 0 THEN rm_ids[1] END, ads_id, true, creative_ids
  FROM groups WHERE NOT (group_kind = 'ads' AND len(rm_ids) > 0)
),
slice_creatives AS (
  SELECT group_kind, group_key, rm_id, unnest(creative_ids) AS creative_id FROM slices
),
dsp_s AS (
  SELECT c.group_kind, c.group_key, c.rm_id, d.date,
         sum(d.dsp_requested) AS dsp_requested, sum(d.dsp_shown) AS dsp_shown, sum(d.dsp_clicks) AS dsp_clicks,
         sum(d.dsp_raw_clicks) AS dsp_raw_clicks, sum(d.dsp_wins) AS dsp_wins
  FROM slice_creatives c JOIN dsp_d d ON d.creative_id = c.creative_id
  GROUP BY c.group_kind, c.group_key, c.rm_id, d.date
),
ads_s AS (
  SELECT s.group_kind, s.group_key, s.rm_id, a.*
  FROM slices s JOIN ads_d a ON a.ads_id = s.ads_id
),
rm_s AS (
  SELECT s.group_kind, s.group_key, s.rm_id AS slice_rm, r.*
  FROM slices s JOIN rm_d r ON r.rm_id = s.rm_id
),
spine AS (
  SELECT group_kind, group_key, rm_id, date FROM dsp_s
  UNION SELECT group_kind, group_key, rm_id, date FROM ads_s
  UNION SELECT group_kind, group_key, slice_rm, date FROM rm_s
),
aligned AS (
  SELECT p.group_kind, p.group_key, p.rm_id, p.date,
         coalesce(d.dsp_requested, 0) AS dsp_requested, coalesce(d.dsp_shown, 0) AS dsp_shown,
         coalesce(d.dsp_clicks, 0) AS dsp_clicks, coalesce(d.dsp_raw_clicks, 0) AS dsp_raw_clicks,
         coalesce(d.dsp_wins, 0) AS dsp_wins,
         coalesce(a.ads_imps, 0) AS ads_imps, coalesce(a.ads_invalid_imps, 0) AS ads_invalid_imps,
         coalesce(a.ads_clicks, 0) AS ads_clicks, coalesce(a.ads_invalid_clicks, 0) AS ads_invalid_clicks,
         coalesce(a.ads_total_imps, 0) AS ads_total_imps, coalesce(a.ads_total_clicks, 0) AS ads_total_clicks,
         coalesce(r.rm_requested, 0) AS rm_requested, coalesce(r.rm_loaded, 0) AS rm_loaded,
         coalesce(r.rm_rendered, 0) AS rm_rendered, coalesce(r.rm_clicks, 0) AS rm_clicks
  FROM spine p
  LEFT JOIN dsp_s d ON d.group_kind = p.group_kind AND d.group_key = p.group_key
       AND d.rm_id IS NOT DISTINCT FROM p.rm_id AND d.date = p.date
  LEFT JOIN ads_s a ON a.group_kind = p.group_kind AND a.group_key = p.group_key
       AND a.rm_id IS NOT DISTINCT FROM p.rm_id AND a.date = p.date
  LEFT JOIN rm_s r ON r.group_kind = p.group_kind AND r.group_key = p.group_key
       AND r.slice_rm IS NOT DISTINCT FROM p.rm_id AND r.date = p.date
),
ads_once AS (
  SELECT ads_id, sum(ads_imps) AS ads_imps, sum(ads_invalid_imps) AS ads_invalid_imps,
         sum(ads_clicks) AS ads_clicks, sum(ads_invalid_clicks) AS ads_invalid_clicks,
         sum(ads_total_imps) AS ads_total_imps, sum(ads_total_clicks) AS ads_total_clicks
  FROM ads_d GROUP BY ads_id
),
sums AS (
  SELECT a.group_kind, a.group_key,
         sum(dsp_requested) AS dsp_requested, sum(dsp_shown) AS dsp_shown, sum(dsp_clicks) AS dsp_clicks,
         sum(dsp_raw_clicks) AS dsp_raw_clicks, sum(dsp_wins) AS dsp_wins,
         sum(rm_requested) AS rm_requested, sum(rm_loaded) AS rm_loaded, sum(rm_rendered) AS rm_rendered,
         sum(rm_clicks) AS rm_clicks
  FROM aligned a GROUP BY a.group_kind, a.group_key
),
totals AS (
  SELECT s.group_kind, s.group_key, s.dsp_requested, s.dsp_shown, s.dsp_clicks, s.dsp_raw_clicks, s.dsp_wins,
         coalesce(o.ads_imps, 0) AS ads_imps, coalesce(o.ads_invalid_imps, 0) AS ads_invalid_imps,
         coalesce(o.ads_clicks, 0) AS ads_clicks, coalesce(o.ads_invalid_clicks, 0) AS ads_invalid_clicks,
         coalesce(o.ads_total_imps, 0) AS ads_total_imps, coalesce(o.ads_total_clicks, 0) AS ads_total_clicks,
         s.rm_requested, s.rm_loaded, s.rm_rendered, s.rm_clicks
  FROM sums s JOIN groups g USING (group_kind, group_key) LEFT JOIN ads_once o ON o.ads_id = g.ads_id
)
