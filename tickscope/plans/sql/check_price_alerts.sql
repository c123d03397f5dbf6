-- Active alerts reached by the newest price: ABOVE when target <= price, BELOW when target >= price.
WITH p AS (SELECT price_usd FROM price_ticks ORDER BY "timestamp" DESC, id DESC LIMIT 1)
SELECT a.id, a.alert_type, a.target_price FROM price_alerts a, p
WHERE a.is_active AND ((a.alert_type = 'ABOVE' AND a.target_price <= p.price_usd)
                    OR (a.alert_type = 'BELOW' AND a.target_price >= p.price_usd))
