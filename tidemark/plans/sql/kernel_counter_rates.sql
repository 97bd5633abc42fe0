WITH long AS (
  UNPIVOT (SELECT host, time, context_switches, interrupts, processes_forked FROM kernel WHERE host IS NOT NULL)
  ON context_switches, interrupts, processes_forked INTO NAME counter VALUE value
), points AS (
  SELECT host, counter, time, max(value) AS value FROM long GROUP BY ALL
), steps AS (
  SELECT *, value - lag(value) OVER w AS growth, (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 AS seconds
  FROM points WINDOW w AS (PARTITION BY host, counter ORDER BY time)
)
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(growth / seconds) FILTER (counter = 'context_switches') AS context_switches_per_second,
       avg(growth / seconds) FILTER (counter = 'interrupts') AS interrupts_per_second,
       avg(growth / seconds) FILTER (counter = 'processes_forked') AS processes_forked_per_second
FROM steps WHERE growth >= 0
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
