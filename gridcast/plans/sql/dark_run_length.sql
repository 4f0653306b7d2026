-- Current run of dark samples (GHI below 5, or missing) per site, reset by light.
WITH a AS (
  SELECT plant_id, make_timestamp("year", "month", "day", "hour", "minute", 0) AS "timestamp",
         coalesce(ghi >= 5, false) AS light
  FROM irradiance_archive WHERE fill_flag IN (0, 2)
), g AS (
  SELECT *, sum(CASE WHEN light THEN 1 ELSE 0 END) OVER (PARTITION BY plant_id ORDER BY "timestamp"
                                                          ROWS UNBOUNDED PRECEDING) AS grp
  FROM a
)
SELECT plant_id, "timestamp",
       CAST(CASE WHEN light THEN 0
                 ELSE row_number() OVER (PARTITION BY plant_id, grp ORDER BY "timestamp") - CASE WHEN grp > 0 THEN 1 ELSE 0 END
            END AS INTEGER) AS dark_steps
FROM g
