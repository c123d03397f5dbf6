-- Exact mean price and tick count per hour of day for the last 7 days.
SELECT CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(CAST((2 * sum(CAST(price_usd * 100000000 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * 0.000000000001::DECIMAL(12,12) AS DECIMAL(24,12)) AS avg_price,
       count(*) AS count
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-24 12:00:00' GROUP BY 1 ORDER BY 1
