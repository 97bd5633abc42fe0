WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM mem WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
)
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CAST("total" AS DOUBLE)) AS "total",
       avg(CAST("available" AS DOUBLE)) AS "available",
       avg(CAST("used" AS DOUBLE)) AS "used",
       avg(CAST("free" AS DOUBLE)) AS "free",
       avg(CAST("cached" AS DOUBLE)) AS "cached",
       avg(CAST("buffered" AS DOUBLE)) AS "buffered",
       avg(CASE WHEN isnan("used_percent") THEN NULL ELSE "used_percent" END) AS "used_percent",
       avg(CASE WHEN isnan("available_percent") THEN NULL ELSE "available_percent" END) AS "available_percent",
       avg(CAST("swap_total" AS DOUBLE)) AS "swap_total",
       avg(CAST("swap_free" AS DOUBLE)) AS "swap_free"
FROM kept
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
