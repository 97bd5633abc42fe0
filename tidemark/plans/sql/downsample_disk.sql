WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM disk WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
)
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CAST("total" AS DOUBLE)) AS "total",
       avg(CAST("free" AS DOUBLE)) AS "free",
       avg(CAST("used" AS DOUBLE)) AS "used",
       avg(CASE WHEN isnan("used_percent") THEN NULL ELSE "used_percent" END) AS "used_percent",
       avg(CAST("inodes_total" AS DOUBLE)) AS "inodes_total",
       avg(CAST("inodes_used" AS DOUBLE)) AS "inodes_used"
FROM kept
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CAST("total" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("free" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("used" AS DOUBLE)) IS NOT NULL
   AND avg(CASE WHEN isnan("used_percent") THEN NULL ELSE "used_percent" END) IS NOT NULL
   AND avg(CAST("inodes_total" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("inodes_used" AS DOUBLE)) IS NOT NULL
