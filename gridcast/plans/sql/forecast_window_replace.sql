-- One row per (plant, time): the row with the greatest id (the latest write).
SELECT id, plant_id, "timestamp", actual_kw, predicted_kw, zone_label, reasons
FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id, "timestamp" ORDER BY id DESC) AS rn
  FROM generation_data
) WHERE rn = 1
