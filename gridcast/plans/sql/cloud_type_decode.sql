-- Cloud type codes to cloud fractions and transmittance.
WITH codes(code, tcc, low_cloud, mid_cloud, high_cloud) AS (VALUES
  (0, 0.0, 0.0, 0.0, 0.0), (1, 0.10, 0.05, 0.03, 0.02), (2, 1.0, 1.0, 0.0, 0.0), (3, 1.0, 1.0, 0.0, 0.0),
  (4, 1.0, 0.8, 0.2, 0.0), (5, 1.0, 0.3, 0.4, 0.3), (6, 1.0, 0.0, 0.0, 1.0), (7, 0.4, 0.0, 0.0, 0.4),
  (8, 1.0, 0.3, 0.3, 0.4), (9, 1.0, 0.2, 0.3, 0.5), (10, 0.5, 0.2, 0.15, 0.15), (11, 0.0, 0.0, 0.0, 0.0),
  (12, 0.0, 0.0, 0.0, 0.0), (-15, 0.0, 0.0, 0.0, 0.0))
SELECT a.plant_id, make_timestamp(a."year", a."month", a."day", a."hour", a."minute", 0) AS "timestamp",
       a.cloud_type, c.tcc, c.low_cloud, c.mid_cloud, c.high_cloud,
       1 - 0.75 * power(c.tcc, 3.4) AS transmittance
FROM irradiance_archive a LEFT JOIN codes c ON a.cloud_type = c.code
WHERE a.fill_flag IN (0, 2)
