-- Cosine of each placement's two daily series at every shift, by a join on all pairs of days.
days AS (
  SELECT ads_id, date, sum(x) AS x, sum(y) AS y
  FROM (
    SELECT l.ads_id, d.date, d.dsp_requested AS x, 0 AS y
    FROM (SELECT DISTINCT ads_id, creative_id FROM m WHERE ads_id IS NOT NULL) l JOIN dsp_d d ON d.creative_id = l.creative_id
    UNION ALL
    SELECT ads_id, date, 0, ads_imps FROM ads_d WHERE ads_id IN (SELECT ads_id FROM m)
  )
  GROUP BY ads_id, date
),
lengths AS (
  SELECT ads_id, sqrt(sum(x * x)) * sqrt(sum(y * y)) AS length FROM days GROUP BY ads_id HAVING sum(x * x) > 0 AND sum(y * y) > 0
),
cosines AS (
  SELECT l.ads_id, k.shift, coalesce(sum(a.x * b.y), 0) / any_value(l.length) AS cosine
  FROM lengths l
  CROSS JOIN (SELECT unnest(range(-7, 8)) AS shift) k
  LEFT JOIN days a ON a.ads_id = l.ads_id
  LEFT JOIN days b ON b.ads_id = l.ads_id AND date_diff('day', a.date, b.date) = k.shift
  GROUP BY l.ads_id, k.shift
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ads_id ORDER BY abs(shift), shift) AS place
  FROM (SELECT *, max(cosine) OVER (PARTITION BY ads_id) AS best FROM cosines)
  WHERE cosine >= best - 1e-9
)
SELECT r.ads_id, CAST(r.shift AS INTEGER) AS shift_days, r.cosine AS best_similarity, c.cosine AS unshifted_similarity
FROM ranked r JOIN cosines c ON c.ads_id = r.ads_id AND c.shift = 0
WHERE r.place = 1
