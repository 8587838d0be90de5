-- Conformed inputs, as common table expressions over the four raw tables.
-- Reference formulation for tests: regular expressions and a per-row CASE,
-- written independently of the DataFrame functions it checks.
m AS (
  SELECT row_no,
         CASE WHEN lower(trim(replace(creative_id, ',', ''), {ws})) IN ('', 'nan') THEN NULL
              ELSE trim(replace(creative_id, ',', ''), {ws}) END AS creative_id,
         CASE WHEN lower(trim(replace(rm_id, ',', ''), {ws})) IN ('', 'nan') THEN NULL
              ELSE trim(replace(rm_id, ',', ''), {ws}) END AS rm_id,
         CASE WHEN lower(trim(replace(ads_id, ',', ''), {ws})) IN ('', 'nan') THEN NULL
              ELSE trim(replace(ads_id, ',', ''), {ws}) END AS ads_id
  FROM placement_map
),
dsp AS (
  SELECT CASE
           WHEN regexp_matches(report_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?$')
             THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE)
           WHEN regexp_matches(report_date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
             THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE)
         END AS date,
         CASE WHEN lower(trim(replace(creative_id, ',', ''), {ws})) IN ('', 'nan') THEN NULL
              ELSE trim(replace(creative_id, ',', ''), {ws}) END AS creative_id,
         {num_dsp_requested} AS dsp_requested,
         {num_dsp_shown} AS dsp_shown,
         {num_dsp_clicks} AS dsp_clicks,
         {num_dsp_raw_clicks} AS dsp_raw_clicks,
         {num_dsp_wins} AS dsp_wins,
         loaded_at
  FROM dsp_report
),
ads AS (
  SELECT report_date AS date,
         CAST(ads_id AS VARCHAR) AS ads_id,
         CAST(coalesce(ads_imps, 0) AS DOUBLE) AS ads_imps,
         CAST(coalesce(ads_invalid_imps, 0) AS DOUBLE) AS ads_invalid_imps,
         CAST(coalesce(ads_clicks, 0) AS DOUBLE) AS ads_clicks,
         CAST(coalesce(ads_invalid_clicks, 0) AS DOUBLE) AS ads_invalid_clicks,
         CAST(coalesce(ads_imps, 0) + coalesce(ads_invalid_imps, 0) AS DOUBLE) AS ads_total_imps,
         CAST(coalesce(ads_clicks, 0) + coalesce(ads_invalid_clicks, 0) AS DOUBLE) AS ads_total_clicks,
         loaded_at
  FROM ads_report
),
rm AS (
  SELECT CAST(report_ts AS DATE) AS date,
         CASE WHEN lower(trim(replace(rm_id, ',', ''), {ws})) IN ('', 'nan') THEN NULL
              ELSE trim(replace(rm_id, ',', ''), {ws}) END AS rm_id,
         {fin_rm_requested} AS rm_requested,
         {fin_rm_loaded} AS rm_loaded,
         {fin_rm_rendered} AS rm_rendered,
         {fin_rm_clicks} AS rm_clicks,
         loaded_at
  FROM rm_report
),
dsp_d AS (
  SELECT creative_id, date, sum(dsp_requested) AS dsp_requested, sum(dsp_shown) AS dsp_shown,
         sum(dsp_clicks) AS dsp_clicks, sum(dsp_raw_clicks) AS dsp_raw_clicks, sum(dsp_wins) AS dsp_wins
  FROM dsp WHERE date IS NOT NULL AND creative_id IS NOT NULL GROUP BY creative_id, date
),
ads_d AS (
  SELECT ads_id, date, sum(ads_imps) AS ads_imps, sum(ads_invalid_imps) AS ads_invalid_imps,
         sum(ads_clicks) AS ads_clicks, sum(ads_invalid_clicks) AS ads_invalid_clicks,
         sum(ads_total_imps) AS ads_total_imps, sum(ads_total_clicks) AS ads_total_clicks
  FROM ads WHERE date IS NOT NULL AND ads_id IS NOT NULL GROUP BY ads_id, date
),
rm_d AS (
  SELECT rm_id, date, sum(rm_requested) AS rm_requested, sum(rm_loaded) AS rm_loaded,
         sum(rm_rendered) AS rm_rendered, sum(rm_clicks) AS rm_clicks
  FROM rm WHERE date IS NOT NULL AND rm_id IS NOT NULL GROUP BY rm_id, date
)
