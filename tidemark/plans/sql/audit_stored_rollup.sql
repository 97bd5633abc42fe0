WITH fresh AS (
  WITH kept AS (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM cpu WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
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
bins AS (
  SELECT coalesce(f.host, s.host) AS host, coalesce(f.time, s.time) AS time,
         f.host IS NOT NULL AS is_fresh, s.host IS NOT NULL AS is_stored,
         list_filter([
    CASE WHEN isnan(f.usage_user) <> isnan(s.usage_user) OR (NOT isnan(f.usage_user) AND abs(f.usage_user - s.usage_user) > 1e-6 * greatest(abs(f.usage_user), abs(s.usage_user))) THEN 'usage_user' END,
    CASE WHEN isnan(f.usage_system) <> isnan(s.usage_system) OR (NOT isnan(f.usage_system) AND abs(f.usage_system - s.usage_system) > 1e-6 * greatest(abs(f.usage_system), abs(s.usage_system))) THEN 'usage_system' END,
    CASE WHEN isnan(f.usage_idle) <> isnan(s.usage_idle) OR (NOT isnan(f.usage_idle) AND abs(f.usage_idle - s.usage_idle) > 1e-6 * greatest(abs(f.usage_idle), abs(s.usage_idle))) THEN 'usage_idle' END,
    CASE WHEN isnan(f.usage_iowait) <> isnan(s.usage_iowait) OR (NOT isnan(f.usage_iowait) AND abs(f.usage_iowait - s.usage_iowait) > 1e-6 * greatest(abs(f.usage_iowait), abs(s.usage_iowait))) THEN 'usage_iowait' END,
    CASE WHEN isnan(f.usage_steal) <> isnan(s.usage_steal) OR (NOT isnan(f.usage_steal) AND abs(f.usage_steal - s.usage_steal) > 1e-6 * greatest(abs(f.usage_steal), abs(s.usage_steal))) THEN 'usage_steal' END,
    CASE WHEN isnan(f.usage_guest) <> isnan(s.usage_guest) OR (NOT isnan(f.usage_guest) AND abs(f.usage_guest - s.usage_guest) > 1e-6 * greatest(abs(f.usage_guest), abs(s.usage_guest))) THEN 'usage_guest' END
         ], lambda x: x IS NOT NULL) AS differing
  FROM (SELECT * FROM fresh WHERE time > TIMESTAMP '2026-11-21 06:00:00') f
  FULL JOIN (SELECT * FROM cpu_mean_downsampled WHERE time > TIMESTAMP '2026-11-21 06:00:00') s
    ON f.host = s.host AND f.time = s.time
)
SELECT host, time,
       CASE WHEN NOT is_stored THEN 'missing' WHEN NOT is_fresh THEN 'unbacked' ELSE 'differs' END AS finding,
       CASE WHEN is_stored AND is_fresh THEN differing ELSE [] END AS fields
FROM bins
WHERE NOT is_stored OR NOT is_fresh OR len(differing) > 0
