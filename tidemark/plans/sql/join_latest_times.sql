SELECT *
FROM cpu
WHERE host IS NOT NULL AND (host, time) IN (
  SELECT (host, max(time)) FROM cpu GROUP BY host, epoch_us(time) // 60000000
)
