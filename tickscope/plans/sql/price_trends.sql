-- Daily low, high, exact mean (12 places), open and close; newest date first.
SELECT CAST("timestamp" AS DATE) AS date, min(price_usd) AS daily_low, max(price_usd) AS daily_high,
       CAST(CAST((2 * sum(CAST(price_usd * 100000000 AS HUGEINT)) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * 0.000000000001::DECIMAL(12,12) AS DECIMAL(24,12)) AS daily_average,
       arg_min(price_usd, {'t': "timestamp", 'i': id}) AS opening_price,
       arg_max(price_usd, {'t': "timestamp", 'i': id}) AS closing_price
FROM price_ticks GROUP BY 1 ORDER BY 1 DESC
