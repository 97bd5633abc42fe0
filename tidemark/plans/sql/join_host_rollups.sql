WITH cpu_bins AS (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
    avg(CASE WHEN isnan(usage_user) THEN NULL ELSE usage_user END) AS cpu_user,
    avg(CASE WHEN isnan(usage_system) THEN NULL ELSE usage_system END) AS cpu_system,
    avg(CASE WHEN isnan(usage_iowait) THEN NULL ELSE usage_iowait END) AS cpu_iowait
  FROM (
    SELECT * FROM cpu WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
  )
  WHERE time > TIMESTAMP '2026-11-21 06:00:00'
  GROUP BY 1, 2
),
mem_bins AS (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
    avg(CASE WHEN isnan(used_percent) THEN NULL ELSE used_percent END) AS mem_used_percent
  FROM (
    SELECT * FROM mem WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
  )
  WHERE time > TIMESTAMP '2026-11-21 06:00:00'
  GROUP BY 1, 2
),
disk_bins AS (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
    avg(CASE WHEN isnan(used_percent) THEN NULL ELSE used_percent END) AS disk_used_percent
  FROM (
    SELECT * FROM disk WHERE host IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY host, date_trunc('minute', time))
  )
  WHERE time > TIMESTAMP '2026-11-21 06:00:00'
  GROUP BY 1, 2
)
SELECT host, time, cpu_user, cpu_system, cpu_iowait, mem_used_percent, disk_used_percent
FROM cpu_bins FULL JOIN mem_bins USING (host, time) FULL JOIN disk_bins USING (host, time)
