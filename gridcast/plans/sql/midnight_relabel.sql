-- Live and future rows before midnight of 2025-09-30 become settled history.
SELECT id, plant_id, "timestamp",
       CASE WHEN zone_label IN ('zone2', 'zone3') AND "timestamp" < TIMESTAMP '2025-09-30 00:00:00'
            THEN 'zone1' ELSE zone_label END AS zone_label
FROM generation_data
