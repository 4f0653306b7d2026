-- Measured MWh today (midnight to 2025-09-30 12:00) per registry type.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
), reg AS (SELECT plant_id, lower(trim("type")) AS plant_type FROM plant_registry),
sums AS (
  SELECT reg.plant_type, sum(actual_kw * 0.25 / 1000) AS mwh
  FROM cur JOIN reg USING (plant_id)
  WHERE "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
    AND actual_kw IS NOT NULL
  GROUP BY reg.plant_type
)
SELECT t.plant_type, round(coalesce(s.mwh, 0), 2) AS energy_mwh
FROM (SELECT DISTINCT plant_type FROM reg) t LEFT JOIN sums s USING (plant_type)
