SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
  FROM cpu WHERE host IS NOT NULL
) WHERE time = latest
