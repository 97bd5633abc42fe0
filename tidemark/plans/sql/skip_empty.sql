SELECT 'cpu' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM cpu WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'mem' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM mem WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'disk' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM disk WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'win_cpu' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM win_cpu WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'syslog' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM syslog WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'service_status' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM service_status WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
UNION ALL
SELECT 'kernel' AS measurement, count(*) AS retained_rows, count(*) = 0 AS empty
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM kernel WHERE host IS NOT NULL
) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
