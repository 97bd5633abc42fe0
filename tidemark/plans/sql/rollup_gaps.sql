SELECT host,
       prev + INTERVAL 10 MINUTE AS gap_start,
       time AS gap_end,
       CAST((epoch_us(time) - epoch_us(prev)) // 600000000 - 1 AS BIGINT) AS missing_bins
FROM (
  SELECT host, time, lag(time) OVER (PARTITION BY host ORDER BY time) AS prev
  FROM cpu_mean_downsampled WHERE host IS NOT NULL
)
WHERE (epoch_us(time) - epoch_us(prev)) // 600000000 > 1
