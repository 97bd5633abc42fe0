WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM cpu WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
),
origins AS (
  SELECT *, date_trunc('day', min(time) OVER (PARTITION BY host)) AS origin FROM kept
)
SELECT host, time_bucket(INTERVAL 7 MINUTE, time, origin) AS time,
       avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) AS "usage_user",
       avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) AS "usage_system",
       avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) AS "usage_idle",
       avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) AS "usage_iowait",
       avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) AS "usage_steal",
       avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) AS "usage_guest"
FROM origins
GROUP BY host, time_bucket(INTERVAL 7 MINUTE, time, origin)
HAVING avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) IS NOT NULL
