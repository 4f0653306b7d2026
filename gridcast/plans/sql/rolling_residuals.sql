-- Three-day rolling bias per plant against a tenth of the deviation of its actual output.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1 AND actual_kw IS NOT NULL AND predicted_kw IS NOT NULL
), r AS (
  SELECT plant_id, "timestamp", actual_kw - predicted_kw AS residual,
         avg(actual_kw - predicted_kw) OVER w AS m, count(*) OVER w AS c,
         0.1 * stddev_samp(actual_kw) OVER (PARTITION BY plant_id) AS thr
  FROM cur
  WINDOW w AS (PARTITION BY plant_id ORDER BY "timestamp" ROWS BETWEEN 287 PRECEDING AND CURRENT ROW)
)
SELECT plant_id, "timestamp", residual, CASE WHEN c >= 144 THEN m END AS mean_residual,
       CASE WHEN c < 144 THEN NULL WHEN m > thr THEN 'UNDER_FORECASTING' WHEN m < -thr THEN 'OVER_FORECASTING'
            ELSE 'STABLE' END AS status
FROM r
