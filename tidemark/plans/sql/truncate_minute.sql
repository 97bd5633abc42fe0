SELECT time, date_trunc('minute', time) AS minute FROM cpu
