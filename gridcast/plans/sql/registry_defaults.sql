-- Registry with capacity in MW and panel defaults.
SELECT plant_id, lower(trim("type")) AS "type", status, capacity_kw / 1000 AS capacity_mw,
       coalesce(ac_capacity_mw, capacity_kw / 1000) AS ac_mw,
       coalesce(dc_capacity_mw, 1.2 * capacity_kw / 1000) AS dc_mw,
       coalesce(tilt, 15) AS tilt, coalesce(azimuth, 180) AS azimuth, hub_height_m, latitude, longitude,
       "cluster", hover_info.developer AS developer
FROM plant_registry
