-- Exponentially smoothed GHI per site (span 3, alpha 0.5): a recursive walk in time order; NULL holds.
WITH RECURSIVE a AS (
  SELECT plant_id, make_timestamp("year", "month", "day", "hour", "minute", 0) AS "timestamp", ghi,
         row_number() OVER (PARTITION BY plant_id ORDER BY make_timestamp("year", "month", "day", "hour", "minute", 0)) AS k
  FROM irradiance_archive WHERE fill_flag IN (0, 2)
), walk(plant_id, k, "timestamp", y) AS (
  SELECT plant_id, k, "timestamp", ghi FROM a WHERE k = 1
  UNION ALL
  SELECT n.plant_id, n.k, n."timestamp",
         CASE WHEN n.ghi IS NULL THEN w.y WHEN w.y IS NULL THEN n.ghi ELSE 0.5 * n.ghi + 0.5 * w.y END
  FROM walk w JOIN a n ON n.plant_id = w.plant_id AND n.k = w.k + 1
)
SELECT plant_id, "timestamp", y AS ghi_smooth FROM walk
