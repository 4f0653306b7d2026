-- Registry plants with at most 100 settled rows (every stored row counts).
SELECT r.plant_id, coalesce(c.n, 0) AS zone1_rows
FROM plant_registry r
LEFT JOIN (SELECT plant_id, count(*) AS n FROM generation_data WHERE zone_label = 'zone1' GROUP BY plant_id) c
  ON r.plant_id = c.plant_id
WHERE coalesce(c.n, 0) <= 100
