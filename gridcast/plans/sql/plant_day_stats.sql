-- Peak, mean and energy of measured output on 2025-09-30 within 12 hours of noon.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
)
SELECT plant_id, max(actual_kw) / 1000 AS peak_mw, avg(actual_kw) / 1000 AS mean_mw,
       sum(actual_kw * 0.25 / 1000) AS energy_mwh
FROM cur
WHERE CAST("timestamp" AS DATE) = DATE '2025-09-30'
  AND "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'
  AND actual_kw IS NOT NULL
GROUP BY plant_id
