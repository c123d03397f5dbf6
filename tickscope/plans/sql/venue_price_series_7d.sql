-- Per venue: epoch seconds (wall-clock UTC+8) and price of every tick in the last 7 days, in order.
SELECT id, exchange_id, CAST(epoch("timestamp") AS BIGINT) - 28800 AS time, price_usd
FROM venue_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-24 12:00:00'
ORDER BY exchange_id, "timestamp", id
