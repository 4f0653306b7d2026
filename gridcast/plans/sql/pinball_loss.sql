-- Pinball loss of stored predictions per plant at q = 0.1, 0.5, 0.9.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND actual_kw IS NOT NULL AND predicted_kw IS NOT NULL
), q AS (SELECT unnest([0.1, 0.5, 0.9]) AS quantile)
SELECT plant_id, q.quantile,
       avg(CASE WHEN actual_kw - predicted_kw >= 0 THEN q.quantile * (actual_kw - predicted_kw)
                ELSE (q.quantile - 1) * (actual_kw - predicted_kw) END) AS pinball,
       count(*) AS n
FROM cur, q GROUP BY plant_id, q.quantile
