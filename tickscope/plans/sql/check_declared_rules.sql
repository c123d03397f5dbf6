SELECT 'price_ticks' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) AS rows_checked, count(*) FILTER (id IS NULL) AS violations FROM price_ticks
UNION ALL SELECT 'price_ticks', 'timestamp', 'not_null', count(*), count(*) FILTER (timestamp IS NULL) FROM price_ticks
UNION ALL SELECT 'price_ticks', 'price_usd', 'not_null', count(*), count(*) FILTER (price_usd IS NULL) FROM price_ticks
UNION ALL SELECT 'daily_summaries', 'id', 'not_null', count(*), count(*) FILTER (id IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'date', 'not_null', count(*), count(*) FILTER (date IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'opening_price', 'not_null', count(*), count(*) FILTER (opening_price IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'closing_price', 'not_null', count(*), count(*) FILTER (closing_price IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'highest_price', 'not_null', count(*), count(*) FILTER (highest_price IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'lowest_price', 'not_null', count(*), count(*) FILTER (lowest_price IS NULL) FROM daily_summaries
UNION ALL SELECT 'daily_summaries', 'average_price', 'not_null', count(*), count(*) FILTER (average_price IS NULL) FROM daily_summaries
UNION ALL SELECT 'price_alerts', 'id', 'not_null', count(*), count(*) FILTER (id IS NULL) FROM price_alerts
UNION ALL SELECT 'price_alerts', 'alert_type', 'not_null', count(*), count(*) FILTER (alert_type IS NULL) FROM price_alerts
UNION ALL SELECT 'price_alerts', 'target_price', 'not_null', count(*), count(*) FILTER (target_price IS NULL) FROM price_alerts
UNION ALL SELECT 'exchanges', 'id', 'not_null', count(*), count(*) FILTER (id IS NULL) FROM exchanges
UNION ALL SELECT 'exchanges', 'name', 'not_null', count(*), count(*) FILTER (name IS NULL) FROM exchanges
UNION ALL SELECT 'venue_ticks', 'id', 'not_null', count(*), count(*) FILTER (id IS NULL) FROM venue_ticks
UNION ALL SELECT 'venue_ticks', 'exchange_id', 'not_null', count(*), count(*) FILTER (exchange_id IS NULL) FROM venue_ticks
UNION ALL SELECT 'venue_ticks', 'timestamp', 'not_null', count(*), count(*) FILTER (timestamp IS NULL) FROM venue_ticks
UNION ALL SELECT 'venue_ticks', 'price_usd', 'not_null', count(*), count(*) FILTER (price_usd IS NULL) FROM venue_ticks
UNION ALL SELECT 'price_ticks', 'id', 'unique', (SELECT count(*) FROM price_ticks), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM price_ticks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'daily_summaries', 'id', 'unique', (SELECT count(*) FROM daily_summaries), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM daily_summaries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'price_alerts', 'id', 'unique', (SELECT count(*) FROM price_alerts), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM price_alerts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'exchanges', 'id', 'unique', (SELECT count(*) FROM exchanges), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM exchanges WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'venue_ticks', 'id', 'unique', (SELECT count(*) FROM venue_ticks), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM venue_ticks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'daily_summaries', 'date', 'unique', (SELECT count(*) FROM daily_summaries), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM daily_summaries WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)
UNION ALL SELECT 'exchanges', 'name', 'unique', (SELECT count(*) FROM exchanges), coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM exchanges WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'price_alerts', 'alert_type', 'domain', count(*), count(*) FILTER (alert_type NOT IN ('ABOVE', 'BELOW')) FROM price_alerts
UNION ALL SELECT 'exchanges', 'name', 'length', count(*), count(*) FILTER (length(name) > 100) FROM exchanges
UNION ALL SELECT 'exchanges', 'website_url', 'length', count(*), count(*) FILTER (length(website_url) > 255) FROM exchanges
UNION ALL SELECT 'exchanges', 'api_endpoint', 'length', count(*), count(*) FILTER (length(api_endpoint) > 255) FROM exchanges
UNION ALL SELECT 'venue_ticks', 'exchange_id', 'foreign_key', count(*), count(*) FILTER (exchange_id IS NOT NULL AND exchange_id NOT IN (SELECT id FROM exchanges WHERE id IS NOT NULL)) FROM venue_ticks
