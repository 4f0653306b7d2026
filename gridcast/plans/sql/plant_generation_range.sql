-- Stored rows of PV-PARK-01, oldest first (no time bounds).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn FROM generation_data
  ) WHERE rn = 1
)
SELECT "timestamp", actual_kw, predicted_kw, zone_label FROM cur WHERE plant_id = 'PV-PARK-01' ORDER BY "timestamp"
