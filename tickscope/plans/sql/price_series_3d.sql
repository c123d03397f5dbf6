-- Epoch seconds (wall-clock UTC+8) and price of every tick in the last 3 days, in (timestamp, id) order.
SELECT id, CAST(epoch("timestamp") AS BIGINT) - 28800 AS time, price_usd
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-28 12:00:00'
ORDER BY "timestamp", id
