-- Latest measured row of every registry plant.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
), last AS (
  SELECT plant_id, "timestamp", actual_kw, predicted_kw FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY "timestamp" DESC) AS k
    FROM cur WHERE actual_kw IS NOT NULL
  ) WHERE k = 1
)
SELECT r.plant_id, l."timestamp", coalesce(l.actual_kw, 0) AS actual_kw, coalesce(l.predicted_kw, 0) AS predicted_kw
FROM plant_registry r LEFT JOIN last l USING (plant_id)
