SELECT 'cpu' AS measurement,
       (SELECT count(*) FROM cpu) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM cpu WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'mem' AS measurement,
       (SELECT count(*) FROM mem) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM mem WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'disk' AS measurement,
       (SELECT count(*) FROM disk) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM disk WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'win_cpu' AS measurement,
       (SELECT count(*) FROM win_cpu) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM win_cpu WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'syslog' AS measurement,
       (SELECT count(*) FROM syslog) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM syslog WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'service_status' AS measurement,
       (SELECT count(*) FROM service_status) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM service_status WHERE host IS NOT NULL
) WHERE time = latest
UNION ALL
SELECT 'kernel' AS measurement,
       (SELECT count(*) FROM kernel) AS raw_rows,
       count(*) AS thinned_rows,
       count(*) FILTER (WHERE time > TIMESTAMP '2026-11-21 06:00:00') AS retained_rows
FROM (
  SELECT time, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM kernel WHERE host IS NOT NULL
) WHERE time = latest
