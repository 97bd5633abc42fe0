WITH checked AS (
  SELECT host, service, time, max(lower(trim(state, ' '))) AS state
  FROM service_status WHERE host IS NOT NULL AND service IS NOT NULL AND state IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY host, service ORDER BY time) AS changed FROM checked
), numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY host, service ORDER BY time) AS run FROM marked
), spans AS (
  SELECT host, service, run, min(time) AS start_time, any_value(state) AS state, count(*) AS checks
  FROM numbered GROUP BY host, service, run
)
SELECT host, service, start_time, state,
       lead(start_time) OVER (PARTITION BY host, service ORDER BY start_time) AS end_time, checks
FROM spans
