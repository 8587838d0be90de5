-- Calendar days of every slice without a line, as runs, for each feed that has one there.
seen AS (
  SELECT DISTINCT 'dsp' AS feed, group_kind, group_key, rm_id, date FROM dsp_s
  UNION ALL SELECT DISTINCT 'ads', group_kind, group_key, rm_id, date FROM ads_s
  UNION ALL SELECT DISTINCT 'rm', group_kind, group_key, slice_rm, date FROM rm_s
),
calendar AS (
  SELECT f.feed, f.group_kind, f.group_key, f.rm_id, CAST(unnest(generate_series(s.first, s.last, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT feed, group_kind, group_key, rm_id FROM seen) f
  JOIN (SELECT group_kind, group_key, rm_id, min(date) AS first, max(date) AS last FROM spine GROUP BY ALL) s
    ON s.group_kind = f.group_kind AND s.group_key = f.group_key AND s.rm_id IS NOT DISTINCT FROM f.rm_id
),
silent AS (
  SELECT * FROM calendar EXCEPT SELECT feed, group_kind, group_key, rm_id, date FROM seen
),
outages AS (
  SELECT group_kind, group_key, rm_id, feed, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days
  FROM (SELECT *, date_diff('day', DATE '2000-01-01', date) - row_number() OVER (PARTITION BY feed, group_kind, group_key, rm_id ORDER BY date) AS run FROM silent)
  GROUP BY group_kind, group_key, rm_id, feed, run
)
SELECT a.*, b.feed AS other_feed, b.first_day AS other_first_day, b.last_day AS other_last_day,
       CASE WHEN b.feed IS NULL THEN 0 ELSE date_diff('day', greatest(a.first_day, b.first_day), least(a.last_day, b.last_day)) + 1 END AS shared_days
FROM outages a
LEFT JOIN outages b ON b.group_kind = a.group_kind AND b.group_key = a.group_key AND b.rm_id IS NOT DISTINCT FROM a.rm_id
  AND b.feed <> a.feed AND a.first_day <= b.last_day AND b.first_day <= a.last_day
