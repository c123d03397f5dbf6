-- Price against epoch seconds (wall-clock UTC+8) for the last 7 days, in (timestamp, id) order.
SELECT id, price_usd, CAST(epoch("timestamp") AS BIGINT) - 28800 AS time_indicator
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-24 12:00:00'
ORDER BY "timestamp", id
