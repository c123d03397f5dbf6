-- The stored summary row of 2025-11-03, without id, volume and creation time.
SELECT date, opening_price, closing_price, highest_price, lowest_price, average_price, price_change,
       price_change_percent
FROM daily_summaries WHERE date = DATE '2025-11-03'
