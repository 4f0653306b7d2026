-- Error of stored predictions against actuals per plant.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND actual_kw IS NOT NULL AND predicted_kw IS NOT NULL
)
SELECT plant_id, count(*) AS n,
       sqrt(avg((actual_kw - predicted_kw) ^ 2)) AS rmse,
       avg(abs(actual_kw - predicted_kw)) AS mae,
       100 * avg(CASE WHEN actual_kw > 0.001 THEN abs(actual_kw - predicted_kw) / actual_kw END) AS mape,
       CASE WHEN var_pop(actual_kw) > 0
            THEN 1 - sum((actual_kw - predicted_kw) ^ 2) / (var_pop(actual_kw) * count(*)) END AS r2
FROM cur GROUP BY plant_id
