-- Runs of ticks below the running high: every tick at the high opens a group, which the next such tick ends.
WITH t AS (
  SELECT id, "timestamp", price_usd, max(price_usd) OVER (ORDER BY "timestamp", id) AS high FROM price_ticks WHERE price_usd > 0
), g AS (
  SELECT *, count(*) FILTER (price_usd = high) OVER (ORDER BY "timestamp", id) AS run FROM t
), r AS (
  SELECT run, arg_min(id, {'t': "timestamp", 'i': id}) AS peak_id, min("timestamp") AS peak_time, max(price_usd) AS peak_price,
         arg_min("timestamp", {'p': price_usd, 't': "timestamp", 'i': id}) AS trough_time, min(price_usd) AS trough_price
  FROM g GROUP BY run
), n AS (
  SELECT *, lead(peak_time) OVER (ORDER BY run) AS recovery_time,
         CAST((peak_price - trough_price) * 100000000 AS HUGEINT) AS fall, CAST(peak_price * 100000000 AS HUGEINT) AS top FROM r
)
SELECT peak_id, peak_time, peak_price, trough_time, trough_price, recovery_time,
       CAST(CAST((2 * fall * 1000000 + top) // (2 * top) AS DECIMAL(38,0)) * 0.0001::DECIMAL(4,4) AS DECIMAL(10,4)) AS drawdown_percent
FROM n WHERE trough_price < peak_price
