-- Stability, deviation and compliance over the newest 24 blocks of the latest day (range as fleet_block_status).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND "timestamp" BETWEEN TIMESTAMP '2025-09-30 00:00:00' AND TIMESTAMP '2025-09-30 12:00:00'
), piv AS (
  SELECT "timestamp", sum(coalesce(actual_kw, 0)) / 1000 AS a, sum(coalesce(predicted_kw, 0)) / 1000 AS p
  FROM cur GROUP BY "timestamp"
), st AS (
  SELECT "timestamp", CASE WHEN p = 0 THEN 0 ELSE abs(a - p) / p END AS e,
         CASE WHEN p <> 0 AND abs(a - p) / p >= 0.10 THEN 1 ELSE 0 END AS anomaly
  FROM piv
), recent AS (
  SELECT * FROM st WHERE CAST("timestamp" AS DATE) = (SELECT CAST(max("timestamp") AS DATE) FROM st)
  ORDER BY "timestamp" DESC LIMIT 24
)
SELECT 100 - 10 * coalesce(avg(e), 0) AS stability, 100 * coalesce(avg(e), 0) AS deviation,
       coalesce(100 * avg(1 - anomaly), 100) AS compliance, count(*) AS blocks
FROM recent
