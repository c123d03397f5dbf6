-- First and last price of each venue on each date by (timestamp, id).
SELECT exchange_id, CAST("timestamp" AS DATE) AS date,
       arg_min(price_usd, {'t': "timestamp", 'i': id}) AS opening_price,
       arg_max(price_usd, {'t': "timestamp", 'i': id}) AS closing_price
FROM venue_ticks GROUP BY 1, 2
