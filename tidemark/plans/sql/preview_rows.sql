WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM cpu WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
),
rollup AS (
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
first_in AS (
  SELECT 'input' AS part, time, host, cpu, usage_user, usage_system, usage_idle, usage_iowait, usage_steal, usage_guest FROM kept
  ORDER BY time, host NULLS FIRST, cpu NULLS FIRST, usage_user NULLS FIRST, usage_system NULLS FIRST, usage_idle NULLS FIRST, usage_iowait NULLS FIRST, usage_steal NULLS FIRST, usage_guest NULLS FIRST
  LIMIT 7
),
first_out AS (
  SELECT 'rollup' AS part, time, host, CAST(NULL AS VARCHAR) AS cpu, usage_user, usage_system, usage_idle, usage_iowait, usage_steal, usage_guest FROM rollup
  ORDER BY time, host
  LIMIT 5
)
SELECT * FROM first_in
UNION ALL
SELECT * FROM first_out
