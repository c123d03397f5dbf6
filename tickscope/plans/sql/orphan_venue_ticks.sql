-- Venue ticks whose exchange id names no venue.
SELECT v.* FROM venue_ticks v WHERE NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.id = v.exchange_id)
