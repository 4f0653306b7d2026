-- Rolling GHI means over (t − 45 min, t], (t − 1 h, t], (t − 3 h, t] and the 1-hour sample deviation.
WITH a AS (
  SELECT plant_id, make_timestamp("year", "month", "day", "hour", "minute", 0) AS "timestamp", ghi
  FROM irradiance_archive WHERE fill_flag IN (0, 2)
)
SELECT plant_id, "timestamp",
       avg(ghi) OVER (PARTITION BY plant_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 2699 SECOND PRECEDING AND CURRENT ROW) AS ghi_mean_45m,
       avg(ghi) OVER (PARTITION BY plant_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW) AS ghi_mean_1h,
       avg(ghi) OVER (PARTITION BY plant_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 10799 SECOND PRECEDING AND CURRENT ROW) AS ghi_mean_3h,
       stddev_samp(ghi) OVER (PARTITION BY plant_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW) AS ghi_std_1h
FROM a
