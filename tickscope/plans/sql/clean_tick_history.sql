-- What every date loses to prices over 20 percent off the hour's venue median and to repeated ticks, and the
-- summary of its remaining ticks, in integer arithmetic.
WITH l AS (
  SELECT date_trunc('hour', "timestamp") AS hour, exchange_id, arg_max(price_usd, {'t': "timestamp", 'i': id}) AS p
  FROM venue_ticks WHERE exchange_id IN (SELECT id FROM exchanges) GROUP BY 1, 2
), m AS (
  SELECT hour, list_sort(list(CAST(p * 100000000 AS HUGEINT))) AS p FROM l GROUP BY 1
), t AS (
  SELECT t.*, coalesce(twice > 0 AND abs(2 * CAST(price_usd * 100000000 AS HUGEINT) - twice) * 100 > 20 * twice, false) AS far
  FROM price_ticks t LEFT JOIN (SELECT hour, p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] AS twice FROM m) m
    ON m.hour = date_trunc('hour', t."timestamp")
), j AS (
  SELECT *, CAST("timestamp" AS DATE) AS date, NOT far AND row_number() OVER (
    PARTITION BY far, "timestamp", price_usd, change_24h, market_cap, volume_24h ORDER BY id) > 1 AS again
  FROM t
), lost AS (
  SELECT date, count(*) FILTER (far) AS off_market, count(*) FILTER (again) AS repeats
  FROM j WHERE far OR again GROUP BY 1
), g AS (
  SELECT date, arg_min(price_usd, {'t': "timestamp", 'i': id}) AS o, arg_max(price_usd, {'t': "timestamp", 'i': id}) AS c,
         max(price_usd) AS h, min(price_usd) AS l, sum(CAST(price_usd * 100000000 AS HUGEINT)) AS s, count(*) AS n,
         coalesce(sum(volume_24h), 0) AS v
  FROM j WHERE NOT far AND NOT again GROUP BY 1
), d AS (
  SELECT *, CAST((c - o) * 100000000 AS HUGEINT) AS dn, CAST(o * 100000000 AS HUGEINT) AS od FROM g
)
SELECT date, off_market, repeats, o AS opening_price, c AS closing_price, h AS highest_price, l AS lowest_price,
       CAST(CAST(CAST((2 * s * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000000000001::DECIMAL(12,12)
            AS DECIMAL(24,12)) AS DECIMAL(20,8)) AS average_price,
       CAST(v AS BIGINT) AS total_volume,
       TRY_CAST(round(c - o, 4) AS DECIMAL(10,4)) AS price_change,
       CASE WHEN od <> 0 THEN TRY_CAST(CAST(sign(dn) * ((2 * abs(dn) * 1000000 + od) // (2 * od)) AS DECIMAL(38,0))
            * 0.0001::DECIMAL(4,4) AS DECIMAL(10,4)) END AS price_change_percent
FROM lost LEFT JOIN d USING (date)
