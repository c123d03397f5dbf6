-- Price of the tick with the greatest (timestamp, id).
SELECT price_usd FROM price_ticks ORDER BY "timestamp" DESC, id DESC LIMIT 1
