SELECT * FROM cpu WHERE time > TIMESTAMP '2026-12-20 06:00:00' - INTERVAL 29 DAY
