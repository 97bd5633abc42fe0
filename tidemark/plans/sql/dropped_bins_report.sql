SELECT 'cpu' AS measurement, host, time, list_filter([CASE WHEN "usage_user" IS NULL THEN 'usage_user' END, CASE WHEN "usage_system" IS NULL THEN 'usage_system' END, CASE WHEN "usage_idle" IS NULL THEN 'usage_idle' END, CASE WHEN "usage_iowait" IS NULL THEN 'usage_iowait' END, CASE WHEN "usage_steal" IS NULL THEN 'usage_steal' END, CASE WHEN "usage_guest" IS NULL THEN 'usage_guest' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CASE WHEN isnan("usage_user") THEN NULL ELSE "usage_user" END) AS "usage_user",
         avg(CASE WHEN isnan("usage_system") THEN NULL ELSE "usage_system" END) AS "usage_system",
         avg(CASE WHEN isnan("usage_idle") THEN NULL ELSE "usage_idle" END) AS "usage_idle",
         avg(CASE WHEN isnan("usage_iowait") THEN NULL ELSE "usage_iowait" END) AS "usage_iowait",
         avg(CASE WHEN isnan("usage_steal") THEN NULL ELSE "usage_steal" END) AS "usage_steal",
         avg(CASE WHEN isnan("usage_guest") THEN NULL ELSE "usage_guest" END) AS "usage_guest"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM cpu WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "usage_user" IS NULL THEN 'usage_user' END, CASE WHEN "usage_system" IS NULL THEN 'usage_system' END, CASE WHEN "usage_idle" IS NULL THEN 'usage_idle' END, CASE WHEN "usage_iowait" IS NULL THEN 'usage_iowait' END, CASE WHEN "usage_steal" IS NULL THEN 'usage_steal' END, CASE WHEN "usage_guest" IS NULL THEN 'usage_guest' END], lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT 'mem' AS measurement, host, time, list_filter([CASE WHEN "total" IS NULL THEN 'total' END, CASE WHEN "available" IS NULL THEN 'available' END, CASE WHEN "used" IS NULL THEN 'used' END, CASE WHEN "free" IS NULL THEN 'free' END, CASE WHEN "cached" IS NULL THEN 'cached' END, CASE WHEN "buffered" IS NULL THEN 'buffered' END, CASE WHEN "used_percent" IS NULL THEN 'used_percent' END, CASE WHEN "available_percent" IS NULL THEN 'available_percent' END, CASE WHEN "swap_total" IS NULL THEN 'swap_total' END, CASE WHEN "swap_free" IS NULL THEN 'swap_free' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CAST("total" AS DOUBLE)) AS "total",
         avg(CAST("available" AS DOUBLE)) AS "available",
         avg(CAST("used" AS DOUBLE)) AS "used",
         avg(CAST("free" AS DOUBLE)) AS "free",
         avg(CAST("cached" AS DOUBLE)) AS "cached",
         avg(CAST("buffered" AS DOUBLE)) AS "buffered",
         avg(CASE WHEN isnan("used_percent") THEN NULL ELSE "used_percent" END) AS "used_percent",
         avg(CASE WHEN isnan("available_percent") THEN NULL ELSE "available_percent" END) AS "available_percent",
         avg(CAST("swap_total" AS DOUBLE)) AS "swap_total",
         avg(CAST("swap_free" AS DOUBLE)) AS "swap_free"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM mem WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "total" IS NULL THEN 'total' END, CASE WHEN "available" IS NULL THEN 'available' END, CASE WHEN "used" IS NULL THEN 'used' END, CASE WHEN "free" IS NULL THEN 'free' END, CASE WHEN "cached" IS NULL THEN 'cached' END, CASE WHEN "buffered" IS NULL THEN 'buffered' END, CASE WHEN "used_percent" IS NULL THEN 'used_percent' END, CASE WHEN "available_percent" IS NULL THEN 'available_percent' END, CASE WHEN "swap_total" IS NULL THEN 'swap_total' END, CASE WHEN "swap_free" IS NULL THEN 'swap_free' END], lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT 'disk' AS measurement, host, time, list_filter([CASE WHEN "total" IS NULL THEN 'total' END, CASE WHEN "free" IS NULL THEN 'free' END, CASE WHEN "used" IS NULL THEN 'used' END, CASE WHEN "used_percent" IS NULL THEN 'used_percent' END, CASE WHEN "inodes_total" IS NULL THEN 'inodes_total' END, CASE WHEN "inodes_used" IS NULL THEN 'inodes_used' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CAST("total" AS DOUBLE)) AS "total",
         avg(CAST("free" AS DOUBLE)) AS "free",
         avg(CAST("used" AS DOUBLE)) AS "used",
         avg(CASE WHEN isnan("used_percent") THEN NULL ELSE "used_percent" END) AS "used_percent",
         avg(CAST("inodes_total" AS DOUBLE)) AS "inodes_total",
         avg(CAST("inodes_used" AS DOUBLE)) AS "inodes_used"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM disk WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "total" IS NULL THEN 'total' END, CASE WHEN "free" IS NULL THEN 'free' END, CASE WHEN "used" IS NULL THEN 'used' END, CASE WHEN "used_percent" IS NULL THEN 'used_percent' END, CASE WHEN "inodes_total" IS NULL THEN 'inodes_total' END, CASE WHEN "inodes_used" IS NULL THEN 'inodes_used' END], lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT 'win_cpu' AS measurement, host, time, list_filter([CASE WHEN "Percent_Idle_Time" IS NULL THEN 'Percent_Idle_Time' END, CASE WHEN "Percent_Interrupt_Time" IS NULL THEN 'Percent_Interrupt_Time' END, CASE WHEN "Percent_Privileged_Time" IS NULL THEN 'Percent_Privileged_Time' END, CASE WHEN "Percent_Processor_Time" IS NULL THEN 'Percent_Processor_Time' END, CASE WHEN "Percent_User_Time" IS NULL THEN 'Percent_User_Time' END, CASE WHEN "Percent_DPC_Time" IS NULL THEN 'Percent_DPC_Time' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CASE WHEN isnan("Percent_Idle_Time") THEN NULL ELSE "Percent_Idle_Time" END) AS "Percent_Idle_Time",
         avg(CASE WHEN isnan("Percent_Interrupt_Time") THEN NULL ELSE "Percent_Interrupt_Time" END) AS "Percent_Interrupt_Time",
         avg(CASE WHEN isnan("Percent_Privileged_Time") THEN NULL ELSE "Percent_Privileged_Time" END) AS "Percent_Privileged_Time",
         avg(CASE WHEN isnan("Percent_Processor_Time") THEN NULL ELSE "Percent_Processor_Time" END) AS "Percent_Processor_Time",
         avg(CASE WHEN isnan("Percent_User_Time") THEN NULL ELSE "Percent_User_Time" END) AS "Percent_User_Time",
         avg(CASE WHEN isnan("Percent_DPC_Time") THEN NULL ELSE "Percent_DPC_Time" END) AS "Percent_DPC_Time"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM win_cpu WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "Percent_Idle_Time" IS NULL THEN 'Percent_Idle_Time' END, CASE WHEN "Percent_Interrupt_Time" IS NULL THEN 'Percent_Interrupt_Time' END, CASE WHEN "Percent_Privileged_Time" IS NULL THEN 'Percent_Privileged_Time' END, CASE WHEN "Percent_Processor_Time" IS NULL THEN 'Percent_Processor_Time' END, CASE WHEN "Percent_User_Time" IS NULL THEN 'Percent_User_Time' END, CASE WHEN "Percent_DPC_Time" IS NULL THEN 'Percent_DPC_Time' END], lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT 'syslog' AS measurement, host, time, list_filter([CASE WHEN "facility_code" IS NULL THEN 'facility_code' END, CASE WHEN "severity_code" IS NULL THEN 'severity_code' END, CASE WHEN "version" IS NULL THEN 'version' END, CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CAST("facility_code" AS DOUBLE)) AS "facility_code",
         avg(CAST("severity_code" AS DOUBLE)) AS "severity_code",
         avg(CAST("version" AS DOUBLE)) AS "version",
         avg(CAST("timestamp" AS DOUBLE)) AS "timestamp"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM syslog WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "facility_code" IS NULL THEN 'facility_code' END, CASE WHEN "severity_code" IS NULL THEN 'severity_code' END, CASE WHEN "version" IS NULL THEN 'version' END, CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL)) > 0
UNION ALL
SELECT 'kernel' AS measurement, host, time, list_filter([CASE WHEN "boot_time" IS NULL THEN 'boot_time' END, CASE WHEN "context_switches" IS NULL THEN 'context_switches' END, CASE WHEN "interrupts" IS NULL THEN 'interrupts' END, CASE WHEN "processes_forked" IS NULL THEN 'processes_forked' END, CASE WHEN "entropy_avail" IS NULL THEN 'entropy_avail' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT host, time_bucket(INTERVAL 10 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time,
         avg(CAST("boot_time" AS DOUBLE)) AS "boot_time",
         avg(CAST("context_switches" AS DOUBLE)) AS "context_switches",
         avg(CAST("interrupts" AS DOUBLE)) AS "interrupts",
         avg(CAST("processes_forked" AS DOUBLE)) AS "processes_forked",
         avg(CAST("entropy_avail" AS DOUBLE)) AS "entropy_avail"
  FROM (
    SELECT * EXCLUDE (latest) FROM (
      SELECT *, max(time) OVER (PARTITION BY host, date_trunc('minute', time)) AS latest
      FROM kernel WHERE host IS NOT NULL
    ) WHERE time = latest AND time > TIMESTAMP '2026-11-21 06:00:00'
  )
  GROUP BY 1, 2
)
WHERE len(list_filter([CASE WHEN "boot_time" IS NULL THEN 'boot_time' END, CASE WHEN "context_switches" IS NULL THEN 'context_switches' END, CASE WHEN "interrupts" IS NULL THEN 'interrupts' END, CASE WHEN "processes_forked" IS NULL THEN 'processes_forked' END, CASE WHEN "entropy_avail" IS NULL THEN 'entropy_avail' END], lambda x: x IS NOT NULL)) > 0
