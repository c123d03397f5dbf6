-- Stored summary rows from 2025-12-24 to 2025-12-31, both inclusive, ascending.
SELECT date, opening_price, closing_price, highest_price, lowest_price, price_change_percent
FROM daily_summaries WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31' ORDER BY date
