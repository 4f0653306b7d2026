-- Fleet kW by type per time from midnight of 2025-09-30 to noon; unknown plants count as solar.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
), typed AS (
  SELECT c."timestamp", CASE WHEN lower(trim(r."type")) = 'wind' THEN 'wind' ELSE 'solar' END AS t,
         coalesce(c.actual_kw, 0) AS a, coalesce(c.predicted_kw, 0) AS p
  FROM cur c LEFT JOIN plant_registry r USING (plant_id)
  WHERE c."timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
)
SELECT "timestamp",
       sum(CASE WHEN t = 'solar' THEN a ELSE 0 END) AS solar_actual_kw,
       sum(CASE WHEN t = 'solar' THEN p ELSE 0 END) AS solar_predicted_kw,
       sum(CASE WHEN t = 'wind' THEN a ELSE 0 END) AS wind_actual_kw,
       sum(CASE WHEN t = 'wind' THEN p ELSE 0 END) AS wind_predicted_kw,
       sum(a) / 1000 AS total_actual_mw,
       sum(p) / 1000 AS total_predicted_mw
FROM typed GROUP BY "timestamp"
