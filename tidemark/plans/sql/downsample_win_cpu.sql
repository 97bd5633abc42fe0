WITH kept AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
    FROM win_cpu WHERE host IS NOT NULL
  ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
)
SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
       avg(CASE WHEN isnan("Percent_Idle_Time") THEN NULL ELSE "Percent_Idle_Time" END) AS "Percent_Idle_Time",
       avg(CASE WHEN isnan("Percent_Interrupt_Time") THEN NULL ELSE "Percent_Interrupt_Time" END) AS "Percent_Interrupt_Time",
       avg(CASE WHEN isnan("Percent_Privileged_Time") THEN NULL ELSE "Percent_Privileged_Time" END) AS "Percent_Privileged_Time",
       avg(CASE WHEN isnan("Percent_Processor_Time") THEN NULL ELSE "Percent_Processor_Time" END) AS "Percent_Processor_Time",
       avg(CASE WHEN isnan("Percent_User_Time") THEN NULL ELSE "Percent_User_Time" END) AS "Percent_User_Time",
       avg(CASE WHEN isnan("Percent_DPC_Time") THEN NULL ELSE "Percent_DPC_Time" END) AS "Percent_DPC_Time"
FROM kept
GROUP BY host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00')
HAVING avg(CASE WHEN isnan("Percent_Idle_Time") THEN NULL ELSE "Percent_Idle_Time" END) IS NOT NULL
   AND avg(CASE WHEN isnan("Percent_Interrupt_Time") THEN NULL ELSE "Percent_Interrupt_Time" END) IS NOT NULL
   AND avg(CASE WHEN isnan("Percent_Privileged_Time") THEN NULL ELSE "Percent_Privileged_Time" END) IS NOT NULL
   AND avg(CASE WHEN isnan("Percent_Processor_Time") THEN NULL ELSE "Percent_Processor_Time" END) IS NOT NULL
   AND avg(CASE WHEN isnan("Percent_User_Time") THEN NULL ELSE "Percent_User_Time" END) IS NOT NULL
   AND avg(CASE WHEN isnan("Percent_DPC_Time") THEN NULL ELSE "Percent_DPC_Time" END) IS NOT NULL
