-- Daily summary per date: open/close by (timestamp, id), exact mean rounded to 12 then 8 places,
-- volume sum (0 when all NULL), change and percent change rounded half away from zero to 4 places.
WITH g AS (
  SELECT CAST("timestamp" AS DATE) AS date,
         arg_min(price_usd, {'t': "timestamp", 'i': id}) AS o,
         arg_max(price_usd, {'t': "timestamp", 'i': id}) AS c,
         max(price_usd) AS h, min(price_usd) AS l,
         sum(CAST(price_usd * 100000000 AS HUGEINT)) AS s, count(*) AS n,
         coalesce(sum(volume_24h), 0) AS v
  FROM price_ticks GROUP BY 1
), d AS (
  SELECT *, CAST((c - o) * 100000000 AS HUGEINT) AS dn, CAST(o * 100000000 AS HUGEINT) AS od FROM g
)
SELECT date, o AS opening_price, c AS closing_price, h AS highest_price, l AS lowest_price,
       CAST(CAST(CAST((2 * s * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000000000001::DECIMAL(12,12)
            AS DECIMAL(24,12)) AS DECIMAL(20,8)) AS average_price,
       CAST(v AS BIGINT) AS total_volume,
       TRY_CAST(round(c - o, 4) AS DECIMAL(10,4)) AS price_change,
       CASE WHEN od <> 0 THEN TRY_CAST(CAST(sign(dn) * ((2 * abs(dn) * 1000000 + od) // (2 * od)) AS DECIMAL(38,0))
            * 0.0001::DECIMAL(4,4) AS DECIMAL(10,4)) END AS price_change_percent
FROM d ORDER BY date
