WITH kept AS (SELECT * FROM cpu_mean_downsampled WHERE host IS NOT NULL)
SELECT host, time_bucket(INTERVAL 1 HOUR, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) AS "usage_user",
       avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) AS "usage_system",
       avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) AS "usage_idle",
       avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) AS "usage_iowait",
       avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) AS "usage_steal",
       avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) AS "usage_guest"
FROM kept
GROUP BY host, time_bucket(INTERVAL 1 HOUR, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) IS NOT NULL
   AND avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) IS NOT NULL
