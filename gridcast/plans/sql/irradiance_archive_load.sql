-- Trusted archive samples with wall-clock time and site constants.
SELECT a.plant_id, make_timestamp(a."year", a."month", a."day", a."hour", a."minute", 0) AS "timestamp",
       a.fill_flag, a.cloud_type, a.ghi, a.dni, a.dhi, a.temperature, a.dew_point, a.relative_humidity,
       a.pressure, a.wind_speed, r.latitude, r.longitude,
       CASE WHEN r.plant_id IS NOT NULL THEN coalesce(r.tilt, 15) END AS tilt,
       CASE WHEN r.plant_id IS NOT NULL THEN coalesce(r.azimuth, 180) END AS azimuth
FROM irradiance_archive a LEFT JOIN plant_registry r USING (plant_id)
WHERE a.fill_flag IN (0, 2)
