-- Timestamp and price of each venue's tick with the greatest (timestamp, id).
SELECT exchange_id, arg_max("timestamp", {'t': "timestamp", 'i': id}) AS "timestamp",
       arg_max(price_usd, {'t': "timestamp", 'i': id}) AS price_usd
FROM venue_ticks GROUP BY 1
