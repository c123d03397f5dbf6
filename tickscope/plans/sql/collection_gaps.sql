-- Runs of clock hours without a tick, between the first hour with one and the last.
WITH h AS (SELECT DISTINCT date_trunc('hour', "timestamp") AS t FROM price_ticks),
     p AS (SELECT t, lag(t) OVER (ORDER BY t) AS b FROM h)
SELECT CAST(b + INTERVAL 1 HOUR AS TIMESTAMP) AS gap_start, CAST(t AS TIMESTAMP) AS gap_end,
       date_diff('hour', b, t) - 1 AS missed_hours
FROM p WHERE date_diff('hour', b, t) > 1
