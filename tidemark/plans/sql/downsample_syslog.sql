WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM syslog WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
)
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CAST("facility_code" AS DOUBLE)) AS "facility_code",
       avg(CAST("severity_code" AS DOUBLE)) AS "severity_code",
       avg(CAST("version" AS DOUBLE)) AS "version",
       avg(CAST("timestamp" AS DOUBLE)) AS "timestamp"
FROM kept
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CAST("facility_code" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("severity_code" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("version" AS DOUBLE)) IS NOT NULL
   AND avg(CAST("timestamp" AS DOUBLE)) IS NOT NULL
