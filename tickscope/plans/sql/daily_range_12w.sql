-- High and low per date for ticks at or after 2025-12-31 12:00:00 minus 84 days.
SELECT CAST("timestamp" AS DATE) AS date, max(price_usd) AS highest_price, min(price_usd) AS lowest_price
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-10-08 12:00:00' GROUP BY 1 ORDER BY 1
