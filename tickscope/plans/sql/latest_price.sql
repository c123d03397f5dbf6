-- Every tick at its own day's greatest timestamp (ties kept), with its date.
SELECT t.*, CAST(t."timestamp" AS DATE) AS date_only
FROM price_ticks t
WHERE t."timestamp" = (SELECT max(u."timestamp") FROM price_ticks u
                       WHERE CAST(u."timestamp" AS DATE) = CAST(t."timestamp" AS DATE))
