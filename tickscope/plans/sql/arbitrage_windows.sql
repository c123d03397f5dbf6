-- Lowest and highest quote at every moment at which a quote begins or ends; neighbouring moments make a window.
WITH c AS (
  SELECT exchange_id, "timestamp" AS a, arg_max(price_usd, id) AS price FROM venue_ticks
  WHERE price_usd > 0 AND exchange_id IN (SELECT id FROM exchanges) GROUP BY ALL
), q AS (
  SELECT *, least(a + INTERVAL 300 SECOND, coalesce(lead(a) OVER (PARTITION BY exchange_id ORDER BY a), a + INTERVAL 300 SECOND)) AS b FROM c
), m AS (
  SELECT m, lead(m) OVER (ORDER BY m) AS until FROM (SELECT a AS m FROM q UNION SELECT b FROM q)
), s AS (
  SELECT m, any_value(until) AS until, min({'p': price, 'e': exchange_id}) AS low, max({'p': price, 'e': -exchange_id}) AS high
  FROM m JOIN q ON a <= m AND m < b GROUP BY m
), d AS (
  SELECT *, 100 * CAST(high.p - low.p AS DOUBLE) / CAST(low.p AS DOUBLE) AS spread FROM s WHERE 100 * (high.p - low.p) >= low.p
), w AS (
  SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END) OVER (ORDER BY m) AS w
  FROM (SELECT *, m IS DISTINCT FROM lag(until) OVER (ORDER BY m) AS gap FROM d)
), f AS (
  SELECT min(m) AS window_start, max(until) AS window_end,
         arg_max({'l': low, 'h': high, 's': spread}, {'s': round(spread, 9), 'm': -epoch_us(m)}) AS best FROM w GROUP BY w
)
SELECT window_start, window_end, best.l.e AS buy_exchange_id, best.l.p AS buy_price, -best.h.e AS sell_exchange_id,
       best.h.p AS sell_price, best.s AS spread_percent
FROM f
