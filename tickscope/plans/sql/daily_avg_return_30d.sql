-- Mean tick-to-tick percent return per date among ticks of the last 30 days, rounded half away from
-- zero to 16 places; returns are computed only among the window's ticks.
WITH w AS (SELECT * FROM price_ticks WHERE "timestamp" >= TIMESTAMP '2025-12-01 12:00:00'),
l AS (SELECT "timestamp", price_usd, lag(price_usd) OVER (ORDER BY "timestamp", id) AS prev FROM w),
u AS (SELECT *, CAST((price_usd - prev) * 100000000 AS HUGEINT) AS dn, CAST(prev * 100000000 AS HUGEINT) AS pd FROM l),
r AS (SELECT "timestamp", sign(dn) * ((2 * abs(dn) * 100000000000000 + pd) // (2 * pd)) AS r14 FROM u WHERE pd > 0),
g AS (SELECT CAST("timestamp" AS DATE) AS date, sum(r14) AS s, count(*) AS n FROM r GROUP BY 1)
SELECT date, CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
       * 0.0000000000000001::DECIMAL(16,16) AS DECIMAL(34,16)) AS avg_change
FROM g ORDER BY date
