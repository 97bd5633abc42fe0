SELECT time_bucket(INTERVAL 1 MINUTE, time, TIMESTAMP '1970-01-01 00:00:00') AS time, host,
       max(CASE WHEN isnan(Percent_User_Time) THEN NULL ELSE Percent_User_Time END) AS max_user_time,
       max(CASE WHEN isnan(Percent_Privileged_Time) THEN NULL ELSE Percent_Privileged_Time END) AS max_priviliged_time,
       max(CASE WHEN isnan(Percent_DPC_Time) THEN NULL ELSE Percent_DPC_Time END) AS max_dpc_time,
       max(CASE WHEN isnan(Percent_Interrupt_Time) THEN NULL ELSE Percent_Interrupt_Time END) AS max_interrupt_time
FROM win_cpu
GROUP BY 1, 2
ORDER BY time
