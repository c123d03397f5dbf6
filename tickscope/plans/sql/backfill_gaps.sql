-- Median of the venues' last prices in every hour without a tick between the first tick and the last.
WITH l AS (
  SELECT date_trunc('hour', "timestamp") AS h, exchange_id,
         CAST(arg_max(price_usd, {'t': "timestamp", 'i': id}) * 100000000 AS HUGEINT) AS p
  FROM venue_ticks WHERE exchange_id IN (SELECT id FROM exchanges) GROUP BY ALL
), m AS (
  SELECT h, list_sort(list(p)) AS p FROM l GROUP BY h
), b AS (
  SELECT min("timestamp") AS first, max("timestamp") AS last FROM price_ticks
)
SELECT h AS "timestamp", CAST(CAST((p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] + 1) // 2 AS DECIMAL(38,0)) * 0.00000001::DECIMAL(8,8)
       AS DECIMAL(20,8)) AS price_usd
FROM m, b WHERE h BETWEEN first AND last AND h NOT IN (SELECT date_trunc('hour', "timestamp") FROM price_ticks)
