WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM service_status WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
)
SELECT * FROM kept
