SELECT 'cpu' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM cpu WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'mem' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM mem WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'disk' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM disk WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'win_cpu' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM win_cpu WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'syslog' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM syslog WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'service_status' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM service_status WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT 'kernel' AS measurement, host, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
       max(time) > TIMESTAMP '2026-11-21 06:00:00' AS active
FROM kernel WHERE host IS NOT NULL GROUP BY host
