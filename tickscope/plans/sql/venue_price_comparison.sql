-- Last price per venue and hour against the hour's exact median over venues, in integer arithmetic.
WITH l AS (
  SELECT date_trunc('hour', t."timestamp") AS hour, t.exchange_id, any_value(e.name) AS name,
         arg_max(t.price_usd, {'t': t."timestamp", 'i': t.id}) AS price_usd
  FROM venue_ticks t JOIN exchanges e ON e.id = t.exchange_id GROUP BY 1, 2
), m AS (
  SELECT hour, list_sort(list(CAST(price_usd * 100000000 AS HUGEINT))) AS p FROM l GROUP BY 1
), d AS (
  SELECT hour, p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] AS twice FROM m
), j AS (
  SELECT l.*, twice, 2 * CAST(price_usd * 100000000 AS HUGEINT) - twice AS off FROM l JOIN d USING (hour)
)
SELECT CAST(hour AS TIMESTAMP) AS hour, exchange_id, name, price_usd,
       CAST(CAST(twice * 5 AS DECIMAL(38,0)) * 0.000000001::DECIMAL(9,9) AS DECIMAL(24,12)) AS market_price,
       CASE WHEN twice <> 0 THEN TRY_CAST(CAST(sign(off) * ((2 * abs(off) * 1000000 + twice) // (2 * twice)) AS DECIMAL(38,0))
            * 0.0001::DECIMAL(4,4) AS DECIMAL(10,4)) END AS deviation_percent
FROM j
