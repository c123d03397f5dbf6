-- Per venue: every tick at its venue-day's greatest timestamp (ties kept), with its date.
SELECT t.*, CAST(t."timestamp" AS DATE) AS date_only
FROM venue_ticks t
WHERE t."timestamp" = (SELECT max(u."timestamp") FROM venue_ticks u
                       WHERE u.exchange_id = t.exchange_id
                         AND CAST(u."timestamp" AS DATE) = CAST(t."timestamp" AS DATE))
