-- Fleet status per block from midnight of 2025-09-30 to noon: relative error, status, condition and cause.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
), piv AS (
  SELECT "timestamp", sum(coalesce(actual_kw, 0)) / 1000 AS a, sum(coalesce(predicted_kw, 0)) / 1000 AS p
  FROM cur GROUP BY "timestamp"
), dev AS (
  SELECT "timestamp", arg_min(coalesce(reasons, 'Unexplained variance'), plant_id) AS first_cause
  FROM cur
  WHERE predicted_kw > 10 AND actual_kw IS NOT NULL AND abs(actual_kw - predicted_kw) / predicted_kw > 0.10
  GROUP BY "timestamp"
), rsn AS (
  SELECT "timestamp", string_agg(DISTINCT reasons, '. ' ORDER BY reasons) AS txt FROM cur GROUP BY "timestamp"
), wx AS (
  SELECT "timestamp", arg_max(weather_data, plant_id) AS w FROM cur GROUP BY "timestamp"
)
SELECT piv."timestamp",
       CASE WHEN p = 0 THEN 0 ELSE abs(a - p) / p END AS rel_error,
       CASE WHEN p = 0 THEN 'Nominal' WHEN abs(a - p) / p < 0.02 THEN 'On Track'
            WHEN abs(a - p) / p < 0.10 THEN 'Variance' ELSE 'Anomaly' END AS status,
       CASE WHEN wx.w.ghi > 500 THEN 'sun' WHEN wx.w.wind_speed > 10 THEN 'wind' ELSE 'cloud' END AS condition,
       coalesce(dev.first_cause, rsn.txt, 'Normal operating conditions.') AS cause
FROM piv LEFT JOIN dev USING ("timestamp") LEFT JOIN rsn USING ("timestamp") LEFT JOIN wx USING ("timestamp")
