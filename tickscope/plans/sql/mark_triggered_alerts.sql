WITH reached AS (
  SELECT a.id, a.alert_type, a.target_price, t.price_usd, t.id AS tick_id,
         epoch_us(t.timestamp) - 8 * 3600000000 AS instant
  FROM price_alerts a JOIN price_ticks t
    ON CASE a.alert_type WHEN 'ABOVE' THEN t.price_usd >= a.target_price
                         WHEN 'BELOW' THEN t.price_usd <= a.target_price ELSE false END
   AND (a.created_at IS NULL OR epoch_us(t.timestamp) - 8 * 3600000000 >= epoch_us(a.created_at))
  WHERE a.is_active AND a.triggered_at IS NULL
)
SELECT id, alert_type, target_price, make_timestamptz(instant) AS triggered_at, price_usd
FROM reached
QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant, tick_id) = 1
