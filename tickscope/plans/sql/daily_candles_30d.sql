-- Candles for the 30 days before 2025-12-31 12:00:00: low/high/mean inside the window,
-- open/close over the whole date.
WITH w AS (SELECT * FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-01 00:00:00'),
g AS (
  SELECT CAST("timestamp" AS DATE) AS date,
         min(price_usd) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00') AS lowest_price,
         max(price_usd) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00') AS highest_price,
         arg_min(price_usd, {'t': "timestamp", 'i': id}) AS opening_price,
         arg_max(price_usd, {'t': "timestamp", 'i': id}) AS closing_price,
         sum(CAST(price_usd * 100000000 AS HUGEINT)) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00') AS s,
         count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00') AS n
  FROM w GROUP BY 1
)
SELECT date, lowest_price, highest_price, opening_price, closing_price,
       CAST(CAST((2 * s * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000000000001::DECIMAL(12,12) AS DECIMAL(24,12)) AS average_price
FROM g WHERE n > 0 ORDER BY date
