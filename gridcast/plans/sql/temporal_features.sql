-- Calendar and cyclic features per telemetry key.
WITH k AS (SELECT DISTINCT plant_id, "timestamp" FROM scada)
SELECT plant_id, "timestamp", CAST(hour("timestamp") AS INTEGER) AS "hour", CAST(month("timestamp") AS INTEGER) AS "month",
       CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday, CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       CAST(quarter("timestamp") AS INTEGER) AS "quarter", isodow("timestamp") >= 6 AS is_weekend,
       sin(2 * pi() * hour("timestamp") / 24) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24) AS hour_cos,
       sin(2 * pi() * month("timestamp") / 12) AS month_sin, cos(2 * pi() * month("timestamp") / 12) AS month_cos,
       sin(2 * pi() * dayofyear("timestamp") / 365) AS doy_sin, cos(2 * pi() * dayofyear("timestamp") / 365) AS doy_cos,
       CAST(4 * hour("timestamp") + floor(minute("timestamp") / 15) AS INTEGER) AS block_of_day
FROM k
