WITH kept AS (
  SELECT host, path, time, CAST(used AS DOUBLE) AS used, CAST(total AS DOUBLE) AS total,
         CAST(epoch_us(time) - epoch_us(TIMESTAMP '2026-12-20 06:00:00') AS DOUBLE) AS micros
  FROM (SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest FROM disk WHERE host IS NOT NULL)
  WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00' AND path IS NOT NULL AND used IS NOT NULL
), lines AS (
  SELECT host, path, count(*) AS samples, max(time) AS last_time, max(total) AS total,
         CASE WHEN min(used) = max(used) THEN 0 ELSE regr_slope(used, micros) END AS slope,
         CASE WHEN min(used) = max(used) THEN min(used) ELSE avg(used) + regr_slope(used, micros) * (max(micros) - avg(micros)) END AS reached
  FROM kept GROUP BY host, path HAVING min(time) < max(time)
)
SELECT host, path, samples, last_time, slope * 86400e6 AS bytes_per_day,
       CASE WHEN reached >= total THEN 0 WHEN slope > 0 THEN (total - reached) / (slope * 86400e6) END AS days_left
FROM lines
