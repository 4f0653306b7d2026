-- Rows within 24 hours of 2025-09-30 12:00 relabelled past/future; future actuals hidden.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
)
SELECT plant_id, "timestamp",
       CASE WHEN "timestamp" < TIMESTAMP '2025-09-30 12:00:00' THEN 'zone2' ELSE 'zone3' END AS zone_label,
       CASE WHEN "timestamp" <= TIMESTAMP '2025-09-30 12:00:00' THEN actual_kw END AS actual_kw,
       predicted_kw
FROM cur
WHERE "timestamp" BETWEEN TIMESTAMP '2025-09-29 12:00:00' AND TIMESTAMP '2025-10-01 12:00:00'
