-- Modal step in whole minutes between consecutive distinct forecast times per plant (smallest on ties).
WITH t AS (SELECT DISTINCT plant_id, "timestamp" FROM nwp),
s AS (
  SELECT plant_id,
         CAST(floor(epoch("timestamp" - lag("timestamp") OVER (PARTITION BY plant_id ORDER BY "timestamp")) / 60)
              AS INTEGER) AS step
  FROM t
), c AS (
  SELECT plant_id, step, count(*) AS n FROM s WHERE step IS NOT NULL GROUP BY plant_id, step
), m AS (
  SELECT plant_id, step FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY n DESC, step) AS k FROM c
  ) WHERE k = 1
)
SELECT p.plant_id, CAST(coalesce(m.step, 15) AS INTEGER) AS step_minutes
FROM (SELECT DISTINCT plant_id FROM t) p LEFT JOIN m USING (plant_id)
