WITH kept AS (
  SELECT * FROM ping WHERE host IS NOT NULL
  QUALIFY time = max(time) OVER (PARTITION BY host, time // 60000000000)
)
SELECT host, make_timestamp(time // 600000000000 * 600000000) AS time,
       avg(CASE WHEN isnan(rtt_ms) THEN NULL ELSE rtt_ms END) AS rtt_ms,
       avg(CASE WHEN isnan(loss_percent) THEN NULL ELSE loss_percent END) AS loss_percent,
       avg(CAST(ttl AS DOUBLE)) AS ttl
FROM kept
WHERE time > epoch_ns(TIMESTAMP '2026-11-21 06:00:00')
GROUP BY host, time // 600000000000
HAVING count(CASE WHEN isnan(rtt_ms) THEN NULL ELSE rtt_ms END) > 0
   AND count(CASE WHEN isnan(loss_percent) THEN NULL ELSE loss_percent END) > 0
   AND count(ttl) > 0
