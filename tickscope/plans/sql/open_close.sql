-- First and last price of each date by (timestamp, id).
SELECT CAST("timestamp" AS DATE) AS date,
       arg_min(price_usd, {'t': "timestamp", 'i': id}) AS opening_price,
       arg_max(price_usd, {'t': "timestamp", 'i': id}) AS closing_price
FROM price_ticks GROUP BY 1 ORDER BY 1
