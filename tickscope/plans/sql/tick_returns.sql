-- Percent change from the previous tick in (timestamp, id) order: 100 * r, r rounded half away from
-- zero to 14 places; NULL for the first tick and after a zero price.
WITH l AS (
  SELECT id, "timestamp", price_usd,
         lag(price_usd) OVER (ORDER BY "timestamp", id) AS prev
  FROM price_ticks
), u AS (
  SELECT *, CAST((price_usd - prev) * 100000000 AS HUGEINT) AS dn, CAST(prev * 100000000 AS HUGEINT) AS pd FROM l
)
SELECT id, "timestamp", price_usd,
       CASE WHEN pd > 0 THEN TRY_CAST(CAST(sign(dn) * ((2 * abs(dn) * 100000000000000 + pd) // (2 * pd)) AS DECIMAL(38,0))
            * 0.000000000001::DECIMAL(12,12) AS DECIMAL(30,12)) END AS price_change
FROM u
