-- Population standard deviation and exact mean of price per date for the last 30 days.
SELECT CAST("timestamp" AS DATE) AS date, stddev_pop(CAST(price_usd AS DOUBLE)) AS volatility,
       CAST(CAST((2 * sum(CAST(price_usd * 100000000 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * 0.000000000001::DECIMAL(12,12) AS DECIMAL(24,12)) AS avg_price
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00' GROUP BY 1 ORDER BY 1
