-- Running fleet MWh by type from midnight of 2025-09-30 to noon; unknown plants count as solar.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
), typed AS (
  SELECT c."timestamp", CASE WHEN lower(trim(r."type")) = 'wind' THEN 'wind' ELSE 'solar' END AS t,
         coalesce(c.actual_kw, 0) AS a, coalesce(c.predicted_kw, 0) AS p
  FROM cur c LEFT JOIN plant_registry r USING (plant_id)
), piv AS (
  SELECT "timestamp", sum(CASE WHEN t = 'solar' THEN a ELSE 0 END) AS sa, sum(CASE WHEN t = 'solar' THEN p ELSE 0 END) AS sp,
         sum(CASE WHEN t = 'wind' THEN a ELSE 0 END) AS wa, sum(CASE WHEN t = 'wind' THEN p ELSE 0 END) AS wp
  FROM typed GROUP BY "timestamp"
)
SELECT "timestamp",
       sum(sa * 0.25 / 1000) OVER w AS solar_actual_mwh, sum(sp * 0.25 / 1000) OVER w AS solar_forecast_mwh,
       sum(wa * 0.25 / 1000) OVER w AS wind_actual_mwh, sum(wp * 0.25 / 1000) OVER w AS wind_forecast_mwh
FROM piv
WINDOW w AS (ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
