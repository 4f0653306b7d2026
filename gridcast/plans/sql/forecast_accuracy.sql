-- Load-factor MAPE and accuracy per registry plant over rows with load factor above 0.05.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND actual_kw IS NOT NULL AND predicted_kw IS NOT NULL
), y AS (
  SELECT c.plant_id, c.actual_kw / r.capacity_kw AS y, c.predicted_kw / r.capacity_kw AS yh
  FROM cur c JOIN plant_registry r USING (plant_id)
), agg AS (
  SELECT plant_id, count(*) AS total_rows, count(*) FILTER (WHERE y > 0.05) AS filtered_rows,
         100 * avg(CASE WHEN y > 0.05 THEN abs(y - yh) / y END) AS mape
  FROM y GROUP BY plant_id
)
SELECT plant_id, total_rows, filtered_rows, mape,
       CASE WHEN mape IS NOT NULL THEN greatest(0, 100 - mape) END AS accuracy
FROM agg
