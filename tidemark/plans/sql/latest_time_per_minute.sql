SELECT host, max(time) AS time FROM cpu WHERE host IS NOT NULL
GROUP BY host, date_trunc('minute', time)
