-- Daily exact mean of price times a supply of 19,000,000, rounded to 12 places, for the last 7 days.
SELECT CAST("timestamp" AS DATE) AS date,
       CAST(CAST((2 * sum(CAST(price_usd * 100000000 AS HUGEINT)) * 19000000 * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * 0.000000000001::DECIMAL(12,12) AS DECIMAL(33,12)) AS daily_avg_market_cap
FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-24 12:00:00' GROUP BY 1 ORDER BY 1
