SELECT 'cpu' AS measurement, (SELECT count(*) FROM cpu) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu)) AS distinct_rows,
       (SELECT count(*) FROM cpu) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu)) AS repeated_rows
UNION ALL
SELECT 'mem' AS measurement, (SELECT count(*) FROM mem) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM mem)) AS distinct_rows,
       (SELECT count(*) FROM mem) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mem)) AS repeated_rows
UNION ALL
SELECT 'disk' AS measurement, (SELECT count(*) FROM disk) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM disk)) AS distinct_rows,
       (SELECT count(*) FROM disk) - (SELECT count(*) FROM (SELECT DISTINCT * FROM disk)) AS repeated_rows
UNION ALL
SELECT 'win_cpu' AS measurement, (SELECT count(*) FROM win_cpu) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM win_cpu)) AS distinct_rows,
       (SELECT count(*) FROM win_cpu) - (SELECT count(*) FROM (SELECT DISTINCT * FROM win_cpu)) AS repeated_rows
UNION ALL
SELECT 'syslog' AS measurement, (SELECT count(*) FROM syslog) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM syslog)) AS distinct_rows,
       (SELECT count(*) FROM syslog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM syslog)) AS repeated_rows
UNION ALL
SELECT 'service_status' AS measurement, (SELECT count(*) FROM service_status) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM service_status)) AS distinct_rows,
       (SELECT count(*) FROM service_status) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_status)) AS repeated_rows
UNION ALL
SELECT 'kernel' AS measurement, (SELECT count(*) FROM kernel) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM kernel)) AS distinct_rows,
       (SELECT count(*) FROM kernel) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kernel)) AS repeated_rows
