-- Energy, accuracy and peak from midnight to 2025-09-30 12:00 per plant.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
), today AS (
  SELECT plant_id, "timestamp", actual_kw AS a, coalesce(predicted_kw, 0) AS p FROM cur
  WHERE "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
    AND actual_kw IS NOT NULL
), agg AS (
  SELECT plant_id, sum(a * 0.25) AS energy_kwh,
         avg(CASE WHEN greatest(a, p) > 0 THEN abs(a - p) / greatest(a, p) END) AS err,
         max(a) AS peak_kw,
         arg_min("timestamp", (-a, "timestamp")) AS peak_time
  FROM today GROUP BY plant_id
), plants AS (
  SELECT plant_id FROM plant_registry UNION SELECT plant_id FROM generation_data
)
SELECT pl.plant_id, coalesce(energy_kwh, 0) AS energy_kwh,
       CASE WHEN err IS NULL THEN 100 ELSE greatest(0, 100 * (1 - err)) END AS accuracy,
       coalesce(peak_kw, 0) AS peak_kw, peak_time
FROM plants pl LEFT JOIN agg USING (plant_id)
