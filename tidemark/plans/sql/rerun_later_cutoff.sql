WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM cpu WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
),
kept2 AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM cpu WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-22 06:00:00'
),
new1 AS (
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) AS "usage_user",
       avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) AS "usage_system",
       avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) AS "usage_idle",
       avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) AS "usage_iowait",
       avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) AS "usage_steal",
       avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) AS "usage_guest"
FROM kept
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) IS NOT NULL
),
new2 AS (
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) AS "usage_user",
       avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) AS "usage_system",
       avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) AS "usage_idle",
       avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) AS "usage_iowait",
       avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) AS "usage_steal",
       avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) AS "usage_guest"
FROM kept2
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) IS NOT NULL
),
first AS (
SELECT s.* FROM cpu_mean_downsampled s
WHERE NOT EXISTS (SELECT 1 FROM new1 n WHERE n.host = s.host AND n.time = s.time)
UNION ALL
SELECT * FROM new1
)
SELECT f.* FROM first f
WHERE NOT EXISTS (SELECT 1 FROM new2 n WHERE n.host = f.host AND n.time = f.time)
UNION ALL
SELECT * FROM new2
