-- Ticks at or after 2025-12-31 12:00:00 minus 7 days.
SELECT * FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-24 12:00:00'
