-- Active venue alerts reached by their venue's newest price.
WITH n AS (SELECT exchange_id, arg_max(price_usd, {'t': "timestamp", 'i': id}) AS price_usd FROM venue_ticks GROUP BY 1)
SELECT a.id, a.exchange_id, a.alert_type, a.target_price, n.price_usd
FROM venue_alerts a JOIN n USING (exchange_id)
WHERE a.is_active AND ((a.alert_type = 'ABOVE' AND a.target_price <= n.price_usd)
                    OR (a.alert_type = 'BELOW' AND a.target_price >= n.price_usd))
