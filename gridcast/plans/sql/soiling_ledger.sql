-- Daily soiling per site from measured rain: a recursive walk over each site's ledger days.
WITH RECURSIVE span AS (
  SELECT plant_id, min(obs_date) AS a, max(obs_date) AS b FROM rain_gauge GROUP BY plant_id
), days AS (
  SELECT s.plant_id, CAST(g.d AS DATE) AS "date"
  FROM span s, LATERAL (SELECT unnest(generate_series(s.a::TIMESTAMP, s.b::TIMESTAMP, INTERVAL 1 DAY)) AS d) g
), rain AS (
  SELECT plant_id, obs_date AS "date", max(rain_mm) AS r FROM rain_gauge GROUP BY plant_id, obs_date
), d AS (
  SELECT days.plant_id, days."date", coalesce(rain.r, 0.0) AS rain_mm,
         row_number() OVER (PARTITION BY days.plant_id ORDER BY days."date") AS k
  FROM days LEFT JOIN rain ON rain.plant_id = days.plant_id AND rain."date" = days."date"
), step AS (
  SELECT *, CASE WHEN month("date") IN (6, 7, 8, 9) THEN 0.0025 ELSE 0.0015 END AS dry FROM d
), walk(plant_id, k, "date", rain_mm, s) AS (
  SELECT plant_id, k, "date", rain_mm,
         least(0.25, greatest(0.0,
           CASE WHEN rain_mm >= 5 THEN 0.003 WHEN rain_mm >= 2 THEN greatest(0.005, 0.02 - 0.03)
                WHEN rain_mm >= 0.5 THEN 0.02 + 0.0005 ELSE 0.02 + dry END
           - CASE WHEN k % 45 = 0 THEN 0.05 ELSE 0 END))
  FROM step WHERE k = 1
  UNION ALL
  SELECT n.plant_id, n.k, n."date", n.rain_mm,
         least(0.25, greatest(0.0,
           CASE WHEN n.rain_mm >= 5 THEN 0.003 WHEN n.rain_mm >= 2 THEN greatest(0.005, w.s - 0.03)
                WHEN n.rain_mm >= 0.5 THEN w.s + 0.0005 ELSE w.s + n.dry END
           - CASE WHEN n.k % 45 = 0 THEN 0.05 ELSE 0 END))
  FROM walk w JOIN step n ON n.plant_id = w.plant_id AND n.k = w.k + 1
)
SELECT plant_id, "date", rain_mm, s AS soiling,
       coalesce(lag(s) OVER (PARTITION BY plant_id ORDER BY k), 0.02) AS soiling_seen
FROM walk
