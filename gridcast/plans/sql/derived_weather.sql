-- Dew point estimate, heat penalty and aerosol optical depth per trusted archive sample.
WITH a AS (
  SELECT plant_id, make_timestamp("year", "month", "day", "hour", "minute", 0) AS "timestamp", "month",
         "hour" + "minute" / 60.0 AS h, temperature AS t, relative_humidity AS rh
  FROM irradiance_archive WHERE fill_flag IN (0, 2)
)
SELECT plant_id, "timestamp", t - (100 - rh) / 5 AS dew_point_est,
       CASE WHEN t IS NOT NULL THEN 0.004 * greatest(0, t - 25) END AS heat_penalty,
       (0.15 + 0.15 * exp(-0.5 * ((h - 7) / 2.5) ^ 2) + 0.10 * exp(-0.5 * ((h - 17) / 2) ^ 2))
         * [2.5, 2.5, 3.5, 3.8, 3.8, 4.5, 4.5, 4.5, 4.2, 3.2, 3.0, 2.7]["month"] / 3.5 AS aerosol_depth
FROM a
